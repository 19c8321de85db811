"""Alerts on posts whose discussion turns mostly negative while its comments arrive.

Three queries follow each other, each reading the table of the one before.  The
first scores each micro-batch of comment records and keeps a narrow row for
every direct answer to a post, the second passes on only the first row of each
comment id, and the third follows each post's counts.  What the last two know
is in Spark's state store.  All go on where they stopped, and the cut into
micro-batches does not matter as long as they follow the order of arrival.
Batches without rows are written too: looking for a first row before writing
would run a stateful step twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from threadlens.functions.text import clean_stream_text
from threadlens.operators.decode import decode_comments, valid_records
from threadlens.operators.discussions import POST_NAME, parent_name
from threadlens.operators.enrich import RECORD_KEY
from threadlens.operators.scoring import score_tone
from threadlens.sources.tables import spread_for_text
from threadlens.streaming.jobs import Outputs, _start
from threadlens.streaming.sinks import commit_batch, make_dirs

FEWEST_COMMENTS = 5
NEGATIVE_SHARE = 0.5
ARRIVAL = ["arrived", "topic", "partition", "offset"]
ANSWER = "id string, post_id string, negative boolean, arrived long, topic string, partition int, offset long"
TURNED = "post_id string, arrived long, trigger_id string, comments long, negative_comments long"
ALERT = "post_id string, alerted_at timestamp, trigger_id string, comments long, negative_comments long, negative_comment_rate double"


def answers_to_posts(records: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Whether each comment that answers a post directly is negative, null without a score; of an id, the first record."""
    answers = valid_records(decode_comments(records)).withColumns({
        "parent_id": parent_name("value"), "arrived": F.unix_micros("kafka_timestamp")}).filter(
        F.col("parent_id").startswith(POST_NAME) & (F.length("parent_id") > len(POST_NAME)))
    first = F.row_number().over(Window.partitionBy("id").orderBy(*ARRIVAL))
    firsts = answers.withColumn("_place", first).filter("_place = 1").select(
        "id", F.expr(f"substring(parent_id, {len(POST_NAME) + 1})").alias("post_id"), clean_stream_text("body").alias("body"), *ARRIVAL)
    return score_tone(firsts, "body", lexicon, RECORD_KEY).select("id", "post_id", (F.col("compound") < 0).alias("negative"), *ARRIVAL)


def _turning_point(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The comment at which a post's discussion has turned negative, once; until then the state counts on."""
    answers = sorted(row for rows in batches for row in zip(*[rows[c].tolist() for c in (*ARRIVAL, "id", "negative")]))
    comments, negative, alerted = state.get if state.exists else (0, 0, False)
    if alerted:
        return
    for arrived, _, _, _, trigger_id, is_negative in answers:
        comments, negative = comments + 1, negative + int(is_negative)
        if comments >= FEWEST_COMMENTS and negative >= NEGATIVE_SHARE * comments:
            state.update((comments, negative, True))
            yield pd.DataFrame({"post_id": [key[0]], "arrived": [arrived], "trigger_id": [trigger_id],
                                "comments": [comments], "negative_comments": [negative]})
            return
    state.update((comments, negative, False))


def start_answer_scoring(source: DataFrame, lexicon: DataFrame, out: Outputs, *, trigger: dict | None = None) -> StreamingQuery:
    """Score the direct answers to posts in a stream of comment-topic records."""
    def handle(batch, batch_id):
        commit_batch(answers_to_posts(spread_for_text(batch), lexicon), out.table("post_answers"), batch_id)
    return _start(source, handle, out.checkpoint("post_answers"), trigger or {"processingTime": "10 seconds"}, "answer_scoring")


def _answers(spark: SparkSession, table: str) -> DataFrame:
    make_dirs(spark, table)
    return spark.readStream.schema(ANSWER).parquet(table).select("id", "post_id", "negative", *ARRIVAL)


def first_answers(answers: DataFrame) -> DataFrame:
    """The first row of each comment id in a stream of answers, in update mode and only when the id is new.

    Every row of a micro-batch has the same current time, so an id is new if
    the earliest time at which it was seen is the present one.
    """
    first = answers.withColumn("_now", F.current_timestamp()).groupBy("id").agg(
        F.min(F.struct(*ARRIVAL, "post_id", "negative")).alias("_first"), F.min("_now").alias("_seen"))
    return first.filter(F.col("_seen") == F.current_timestamp()).select("id", "_first.post_id", "_first.negative", *[f"_first.{c}" for c in ARRIVAL])


def start_first_answers(spark: SparkSession, out: Outputs, *, trigger: dict | None = None) -> StreamingQuery:
    """Keep the first scored row of each comment id; resends and later versions are passed over."""
    return _start(first_answers(_answers(spark, out.table("post_answers"))),
                  lambda batch, batch_id: commit_batch(batch, out.table("first_answers"), batch_id),
                  out.checkpoint("first_answers"), trigger or {"processingTime": "10 seconds"}, "first_answers", output_mode="update")


def start_thread_alerts(spark: SparkSession, out: Outputs, *, trigger: dict | None = None) -> StreamingQuery:
    """Publish an alert, once for each post, when at least half of five or more comments are negative.

    A post's new comments are put in order in one task; their rows are narrow, and the trigger bounds them.
    """
    scored = _answers(spark, out.table("first_answers")).filter("negative IS NOT NULL")
    turned = scored.groupBy("post_id").applyInPandasWithState(
        _turning_point, TURNED, "comments long, negative long, alerted boolean", "append", GroupStateTimeout.NoTimeout)

    def emit(batch, batch_id):
        alerts = batch.select("post_id", F.timestamp_micros("arrived").alias("alerted_at"), "trigger_id", "comments", "negative_comments",
                              (F.col("negative_comments") / F.col("comments")).alias("negative_comment_rate"))
        commit_batch(alerts, out.table("thread_alerts"), batch_id)
    return _start(turned, emit, out.checkpoint("thread_alerts"), trigger or {"processingTime": "10 seconds"}, "thread_alerts")


def read_thread_alerts(spark: SparkSession, out: Outputs) -> DataFrame:
    """The alerts published so far."""
    make_dirs(spark, out.table("thread_alerts"))
    return spark.read.schema(ALERT).parquet(out.table("thread_alerts")).drop("batch_id")
