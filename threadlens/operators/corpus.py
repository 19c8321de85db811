"""Preparing labelled corpora for training: cleaning, stop words, tokens, counts, histograms.

Per-row work is native column expressions; corpus-wide results (word counts,
vocabulary, histograms) are aggregations with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.text import (
    char_length,
    clean_training_text,
    drop_words,
    split_single_spaces,
    split_words,
)
from threadlens.operators.columns import with_columns_once
from threadlens.operators.lookup import word_list
from threadlens.operators.sampling import ordered_positions


def cleaned_text(corpus: DataFrame) -> DataFrame:
    """``row_id, comment_clean, label``: the training cleaning rule on ``comment``, evaluated once per row."""
    cleaned = with_columns_once(corpus.select("row_id", "comment", "label"),
                                {"comment_clean": clean_training_text("comment")})
    return cleaned.select("row_id", "comment_clean", "label")


def without_stop_words(cleaned: DataFrame, stop_words) -> DataFrame:
    """``row_id, text, label`` for rows with text: stop words dropped ignoring case, single spaces.

    ``stop_words`` is a list or a one-column DataFrame of words.  The words
    are tested as a hash set inside the expression, whatever their number: a
    stop-word list is a part of a language's vocabulary.
    """
    rows = cleaned.filter(F.col("comment_clean").isNotNull())
    if isinstance(stop_words, DataFrame):
        stop_words = word_list(stop_words)
    words = drop_words(split_words("comment_clean"), stop_words)
    return with_columns_once(rows.select("row_id", "comment_clean", "label"),
                             {"text": F.array_join(words, " ")}).select("row_id", "text", "label")


def words_and_lengths(cleaned: DataFrame) -> DataFrame:
    """``row_id, words, n_words, n_chars`` of the cleaned text; null text gives nulls."""
    words = F.when(F.col("comment_clean").isNotNull(), split_words("comment_clean"))
    return cleaned.select("row_id", words.alias("words"),
                          F.when(F.col("comment_clean").isNotNull(), F.size(words)).cast("int").alias("n_words"),
                          char_length("comment_clean").cast("int").alias("n_chars"))


def word_counts(words: DataFrame, column: str = "words") -> DataFrame:
    """``word, n``: occurrences of each word across all rows."""
    return (words.select(F.explode(column).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def ranked_words(counts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most frequent words, ties by word, with ``rank`` from 1.

    A top-k (each task keeps its best ``k``); only the ``k`` survivors are ranked.
    """
    order = [F.col("n").desc(), F.col("word").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def term_weights(texts: DataFrame, k: int = 200) -> DataFrame:
    """Top ``k`` words of space-separated ``text`` with ``weight = n / top n``."""
    counts = word_counts(texts.select(split_single_spaces("text").alias("words")))
    top = ranked_words(counts, k)
    top_n = F.max("n").over(Window.partitionBy())
    return top.select("rank", "word", "n", (F.col("n") / top_n).alias("weight"))


def short_texts(prepared: DataFrame, max_len: int = 200) -> DataFrame:
    """Prepared rows with a label whose text has fewer than ``max_len`` code points."""
    n_chars = char_length("text").cast("int")
    return (prepared.filter(F.col("label").isNotNull())
            .withColumn("n_chars", n_chars).filter(F.col("n_chars") < F.lit(max_len)))


def length_histogram(lengths: DataFrame, series: str, bins: int) -> DataFrame:
    """Equal-width histogram of column ``n_chars``: ``series, bin, lower, upper, rows``.

    Bin ``i`` covers ``[mn + i*w, mn + (i+1)*w)``, the last one also ``mx``;
    with ``mx == mn`` everything is in bin 0.  Empty bins are listed.  The
    minimum and maximum are scalar subqueries, so no row is joined to them.
    """
    values = lengths.filter(F.col("n_chars").isNotNull()).select(F.col("n_chars").cast("double").alias("x"))
    mn = values.agg(F.min("x")).scalar()
    mx = values.agg(F.max("x")).scalar()
    w = (mx - mn) / F.lit(bins)
    spark = lengths.sparkSession
    edges = (spark.range(bins).select(F.lit(series).alias("series"), F.col("id").cast("int").alias("bin"))
             .filter(mn.isNotNull())
             .select("series", "bin", (mn + F.col("bin") * w).alias("lower"),
                     (mn + (F.col("bin") + 1) * w).alias("upper")))
    x = F.col("x")
    raw = F.when(w > 0, F.floor((x - mn) / w)).otherwise(F.lit(0))
    guess = F.least(F.greatest(raw, F.lit(0)), F.lit(bins - 1)).cast("int")
    located = values.withColumn("_g", guess)
    # Settle values that floating point put next to an edge, by the listed edges themselves.
    low = mn + F.col("_g") * w
    high = mn + (F.col("_g") + 1) * w
    settled = (F.when(w == 0, F.lit(0))
               .when((F.col("_g") > 0) & (x < low), F.col("_g") - 1)
               .when((F.col("_g") < bins - 1) & (x >= high), F.col("_g") + 1)
               .otherwise(F.col("_g")))
    counts = located.select(settled.alias("bin")).groupBy("bin").agg(F.count("*").alias("rows"))
    out = edges.join(counts, "bin", "left")
    return out.select("series", "bin", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows"))


def vocabulary(counts: DataFrame, first_id: int = 2) -> DataFrame:
    """``word, token_id``: words by count descending, then word; ids from ``first_id``.

    Positions come from bucketed offsets over (count, first two characters),
    which follow the same order, so no single task sorts the whole vocabulary.
    """
    ranked = ordered_positions(counts, groups=[], buckets=[-F.col("n"), F.substring("word", 1, 2)],
                               order=[F.col("word")], name="_pos")
    return ranked.select("word", (F.col("_pos") - 1 + F.lit(first_id)).cast("int").alias("token_id"))


def encode_tokens(texts: DataFrame, vocab: DataFrame, unknown_id: int = 1) -> DataFrame:
    """``row_id, token_ids, label``: ids of the space-separated words of ``text`` in order.

    Words are looked up with a join: Spark broadcasts the vocabulary if it turns
    out small, and else splits the partitions of frequent words.  The ids are
    regathered per row in position order.
    """
    words = texts.select("row_id", "label", F.posexplode_outer(split_single_spaces("text")).alias("pos", "word"))
    looked = words.join(vocab, "word", "left")
    entry = F.when(F.col("pos").isNotNull(),
                   F.struct("pos", F.coalesce("token_id", F.lit(unknown_id)).alias("id")))
    grouped = looked.groupBy("row_id").agg(F.first("label", ignorenulls=True).alias("label"),
                                           F.array_sort(F.collect_list(entry)).alias("_ids"))
    return grouped.select("row_id", F.transform("_ids", lambda e: e["id"]).alias("token_ids"), "label")


def pad_examples(encoded: DataFrame, max_length: int = 512) -> DataFrame:
    """Cut or right-pad ``token_ids`` with 0 to ``L = min(max_length, longest)``; add ``attention_mask``.

    ``L`` is a scalar subquery over the examples, so no row is joined to it.
    """
    L = encoded.agg(F.least(F.coalesce(F.max(F.size("token_ids")), F.lit(0)), F.lit(max_length))).scalar()
    kept = F.when(L > 0, F.slice("token_ids", 1, F.greatest(L, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    pad = F.array_repeat(F.lit(0), L - F.size(kept))
    return encoded.select("row_id", F.concat(kept, pad).alias("input_ids"),
                          F.concat(F.array_repeat(F.lit(1), F.size(kept)), pad).alias("attention_mask"),
                          "label")


def label_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label, null label as its own group."""
    return df.groupBy(F.col(label).alias("label")).agg(F.count("*").alias("rows"))


def profile(df: DataFrame, corpus: str, columns: list[str]) -> DataFrame:
    """Row count and non-null count per column, one row per column (via ``unpivot``)."""
    counts = df.agg(F.count("*").alias("rows"), *[F.count(c).alias(c) for c in columns])
    long = counts.unpivot(["rows"], columns, "column_name", "non_null")
    return long.select(F.lit(corpus).alias("corpus"), "column_name", "rows", "non_null",
                       F.lit(len(columns)).alias("columns"))
