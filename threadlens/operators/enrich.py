"""Enrichment of decoded comments and posts into the stored row shapes.

Both enrichments share one plan idea: the only shuffle is the one that keeps
the latest version per ``(id, api_timestamp)``.  Scoring then groups by the
same key (or a superset of it), so Spark reuses that partitioning and adds no
exchange; a post's title, comments and legacy thread text are scored in one
pass and the post row rides along, so nothing is joined back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.config import THREAD_DELIMITER
from threadlens.functions.ids import row_uuid, time_key
from threadlens.functions.text import clean_stream_text
from threadlens.functions.times import event_time, ingest_time, legacy_event_time
from threadlens.operators.scoring import score_tone
from threadlens.schemas import COMMENTS_TABLE_COLUMNS, SUBMISSIONS_TABLE_COLUMNS

VERSION_KEY = ["id", "api_timestamp"]
RECORD_KEY = ["topic", "partition", "offset"]
# Of no use once a record is decoded; they stay out of every shuffle.
RAW_COLUMNS = ["value", "corrupt", "unparsable"]
APPEND_ORDER = ["kafka_timestamp", "partition", "offset"]


def latest_per_key(df: DataFrame, keys: list[str], order: list[str] = APPEND_ORDER) -> DataFrame:
    """Keep, per key, the row greatest in ``order`` (last write wins).

    ``row_number() == 1`` lets Spark insert a partial per-key limit before the
    shuffle, so a key with millions of byte-identical resends ships one row per
    map task instead of all of them.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_version", F.row_number().over(w)).filter(F.col("_version") == 1).drop("_version")


def with_event_time(valid: DataFrame, legacy: bool = False) -> DataFrame:
    """Add ``api_timestamp``: the exact instant, or with ``legacy`` the old 32-bit-float rounding."""
    return valid.withColumn("api_timestamp", legacy_event_time("timestamp") if legacy else event_time("timestamp"))


def enrich_comments(valid: DataFrame, lexicon: DataFrame, *, latest_only: bool = True,
                    clock: Column | None = None, toxicity=None, legacy: bool = False) -> DataFrame:
    """Valid decoded comment records to enriched comment rows.

    ``latest_only`` keeps one row per ``(id, api_timestamp)`` (the stored
    table); otherwise every record is enriched (the alert routes).  ``body``
    becomes the cleaned body, the three scores are computed on it, ``uuid``
    is derived from the version key, ``is_toxic`` comes from ``toxicity``
    (a callable adding ``prob_toxic`` from the raw ``body``) on the raw body.
    ``legacy`` stores the old float-rounded event time instead of the exact one.
    """
    df = with_event_time(valid.drop(*RAW_COLUMNS), legacy)
    if latest_only:
        df = latest_per_key(df, VERSION_KEY)
        keys = VERSION_KEY
    else:
        keys = RECORD_KEY
    if toxicity is not None:
        df = toxicity(df, "body")
        is_toxic = F.col("prob_toxic") > F.lit(0.5)
    else:
        is_toxic = F.lit(None).cast("boolean")
    df = df.withColumn("is_toxic", F.when(F.col("body").isNotNull(), is_toxic))
    df = df.withColumn("body", clean_stream_text("body"))
    scored = score_tone(df, "body", lexicon, keys,
                        names=("sentiment_score_compound", "sentiment_score_polarity",
                               "sentiment_score_subjectivity"))
    out = scored.withColumns({
        "uuid": row_uuid("id", time_key("api_timestamp")),
        "ingest_timestamp": ingest_time(clock),
    })
    extra = [] if latest_only else ["topic", "partition", "offset", "kafka_timestamp"]
    return out.select(*COMMENTS_TABLE_COLUMNS, *extra)


TITLE_SLOT = -1
THREAD_SLOT = 0


def scored_post_texts(posts: DataFrame, lexicon: DataFrame, keys: list[str], carry: list[str] | None = None):
    """Score every text of each post in one pass: its title, its comments and the legacy thread text.

    One ``posexplode`` per post gives slot -1 (the title, cleaned), slot 0
    (the non-null comments joined by the old delimiter and cleaned twice) and
    slots 1.. (each non-null comment, cleaned); all are scored by one
    ``score_tone`` keyed by (post key, slot).  ``carry`` columns ride on the
    title slot as one struct ``_post``, so no join back to the posts is needed.
    """
    staged = posts.select(*keys, "title", "comments",
                          *([F.struct(*carry).alias("_post")] if carry else []))
    empty = F.array().cast("array<string>")
    raw = F.concat(F.array(F.col("title"), F.concat_ws(THREAD_DELIMITER, F.col("comments"))),
                   F.coalesce(F.col("comments"), empty))
    exploded = staged.select(*keys, *(["_post"] if carry else []),
                             F.posexplode(raw).alias("_slot", "_raw"))
    slot = (F.col("_slot") - 1).alias("_elem")
    texts = exploded.select(*keys, slot, "_raw", *(["_post"] if carry else []))
    texts = texts.filter((F.col("_elem") <= THREAD_SLOT) | F.col("_raw").isNotNull())
    cleaned = F.when(F.col("_elem") == THREAD_SLOT, clean_stream_text(clean_stream_text("_raw"))) \
               .otherwise(clean_stream_text("_raw"))
    columns = [*keys, "_elem", cleaned.alias("_text")]
    if carry:
        columns.append(F.when(F.col("_elem") == TITLE_SLOT, F.col("_post")).alias("_post"))
    return score_tone(texts.select(*columns), "_text", lexicon, keys + ["_elem"])


def post_aggregates(scored: DataFrame, keys: list[str], carry: bool = False) -> DataFrame:
    """Per post: title scores, thread share and means over comment slots, and the legacy rate."""
    elem = F.col("_elem")
    comment = elem >= 1
    title = elem == TITLE_SLOT
    aggs = [
        F.first(F.when(title, F.col("_text")), ignorenulls=True).alias("title_clean"),
        F.first(F.when(title, F.col("compound")), ignorenulls=True).alias("title_compound"),
        F.first(F.when(title, F.col("polarity")), ignorenulls=True).alias("title_polarity"),
        F.first(F.when(title, F.col("subjectivity")), ignorenulls=True).alias("title_subjectivity"),
        F.count(F.when(comment, F.lit(1))).cast("int").alias("scored_comments"),
        F.count(F.when(comment & (F.col("compound") < 0), F.lit(1))).alias("_negative"),
        F.avg(F.when(comment, F.col("compound"))).alias("compound_of_comments"),
        F.avg(F.when(comment, F.col("polarity"))).alias("polarity_of_comments"),
        F.avg(F.when(comment, F.col("subjectivity"))).alias("subjectivity_of_comments"),
        F.max(F.when(elem == THREAD_SLOT, F.col("compound") < 0)).alias("_legacy_negative"),
    ]
    if carry:
        aggs.append(F.first(F.col("_post"), ignorenulls=True).alias("_post"))
    grouped = scored.groupBy(*keys).agg(*aggs)
    rate = F.when(F.col("scored_comments") > 0, F.col("_negative") / F.col("scored_comments")).otherwise(F.lit(0.0))
    legacy = F.when(F.coalesce(F.col("_legacy_negative"), F.lit(False)), F.lit(1.0)).otherwise(F.lit(0.0))
    return grouped.withColumn("negative_comment_rate", rate).withColumn("legacy_rate", legacy) \
                  .drop("_negative", "_legacy_negative")


def thread_scores(posts: DataFrame, lexicon: DataFrame, keys: list[str]) -> DataFrame:
    """Per post: scored comment count, negative share and mean scores of its cleaned comments, legacy rate.

    The share of compound < 0 is 0 without comments, the means are null; the
    legacy rate is 1.0 when the joined thread, cleaned twice, scores below 0.
    """
    aggregated = post_aggregates(scored_post_texts(posts, lexicon, keys), keys)
    return aggregated.select(*keys, "scored_comments", "negative_comment_rate", "compound_of_comments",
                             "polarity_of_comments", "subjectivity_of_comments", "legacy_rate")


def legacy_thread_text(comments: Column) -> Column:
    """Non-null elements joined by the old delimiter, then cleaned once by the stream rule."""
    joined = F.coalesce(F.concat_ws(THREAD_DELIMITER, comments), F.lit(""))
    return clean_stream_text(joined)


def enrich_submissions(valid: DataFrame, lexicon: DataFrame, *, latest_only: bool = True,
                       clock: Column | None = None, legacy: bool = False) -> DataFrame:
    """Valid decoded post records to enriched post rows, in one pass over the posts.

    Title cleaned and scored; thread share and means over the cleaned
    comments; ``comments`` keeps each element cleaned, in order, nulls kept.
    ``legacy`` stores the old float-rounded event time and the old whole-thread
    rate (0 or 1) as ``negative_comment_rate``.
    """
    posts = with_event_time(valid.drop(*RAW_COLUMNS), legacy)
    if latest_only:
        posts = latest_per_key(posts, VERSION_KEY)
        keys = VERSION_KEY
    else:
        keys = RECORD_KEY
    posts = posts.withColumn("_clean_comments", F.transform("comments", lambda c: clean_stream_text(c)))
    carry = [c for c in posts.columns if c not in keys and c not in ("title", "comments")]
    per_post = post_aggregates(scored_post_texts(posts, lexicon, keys, carry=carry), keys, carry=True)
    out = per_post.select(*keys, *[F.col("_post")[c].alias(c) for c in carry],
                          F.col("title_clean").alias("title"),
                          F.col("title_compound").alias("sentiment_score_compound"),
                          F.col("title_polarity").alias("sentiment_score_polarity"),
                          F.col("title_subjectivity").alias("sentiment_score_subjectivity"),
                          F.col("compound_of_comments").alias("sentiment_score_compound_of_comments"),
                          F.col("polarity_of_comments").alias("sentiment_score_polarity_of_comments"),
                          F.col("subjectivity_of_comments").alias("sentiment_score_subjectivity_of_comments"),
                          F.col("legacy_rate" if legacy else "negative_comment_rate").alias("negative_comment_rate"))
    out = out.withColumnRenamed("_clean_comments", "comments").withColumns({
        "uuid": row_uuid("id", time_key("api_timestamp")),
        "ingest_timestamp": ingest_time(clock),
    })
    extra = [] if latest_only else ["topic", "partition", "offset", "kafka_timestamp"]
    return out.select(*SUBMISSIONS_TABLE_COLUMNS, *extra)
