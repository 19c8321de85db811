"""Queries over the site API snapshots: comment threads per post and the message feeds built from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.config import COMMENT_TOPIC_PREFIX, SUBMISSION_TOPIC_PREFIX, new_run_dir
from threadlens.functions.text import strip_emoji, strip_suffixes_and_amounts
from threadlens.functions.times import epoch_seconds
from threadlens.operators.enrich import latest_per_key
from threadlens.operators.filters import admit_events
from threadlens.plans import common
from threadlens.sources.topics import read_messages, write_messages

LATEST_FETCH = ["fetched_at"]


def post_comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fetched post with the bodies of its fetched comments in listing order."""
    posts = latest_per_key(common.table(spark, tables_dir, "api_submissions").select("id", "subreddit", "fetched_at"),
                           ["id"], LATEST_FETCH)
    comments = common.table(spark, tables_dir, "api_comments").filter(F.col("author").isNotNull())
    latest = latest_per_key(comments.select("id", "link_id", "listing_pos", "body", "fetched_at"), ["id"],
                            LATEST_FETCH)
    keyed = latest.filter(F.col("link_id").startswith("t3_")).select(
        F.expr("substring(link_id, 4)").alias("post_id"), F.struct("listing_pos", "id", "body").alias("c"))
    threads = keyed.groupBy("post_id").agg(F.array_sort(F.collect_list("c")).alias("_cs"))
    joined = posts.join(threads, posts["id"] == threads["post_id"], "left")
    bodies = F.coalesce(F.transform("_cs", lambda c: c["body"]), F.array().cast("array<string>"))
    return joined.select("id", "subreddit", bodies.alias("comments"),
                         F.size(bodies).cast("int").alias("comment_count"))


def _published(messages: DataFrame, label: str, fields: str) -> DataFrame:
    """Write messages to their topics, without a key, and read them back with some ``fields`` of their JSON."""
    path = new_run_dir(messages.sparkSession, label)
    write_messages(messages, path=path)
    return read_messages(messages.sparkSession, path).withColumn("_sent", F.from_json("value", fields))


def comment_feed_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish fetched comments of watched communities, with an author, as comment-topic JSON messages."""
    comments = admit_events(common.table(spark, tables_dir, "api_comments"),
                            common.table(spark, tables_dir, "communities"))
    timestamp = epoch_seconds("created_utc")
    fields = F.struct(
        "id", "name", "author", "body", "subreddit", "over_18", timestamp.alias("timestamp"), "permalink",
        F.col("score").alias("upvotes"), "is_submitter", "created_utc", "distinguished",
        F.lit(None).cast("string").alias("edited"), "parent_id", "saved", "stickied")
    body = F.to_json(fields, {"ignoreNullFields": "false"})
    edited = F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col("edited").alias("e"))), r'^\{"e":(.*)\}$', 1),
                        F.lit(""))
    edited = F.when(F.col("edited").isNull(), F.lit("false")).otherwise(edited)
    value = F.replace(body, F.lit('"edited":null'), F.concat(F.lit('"edited":'), edited))
    messages = comments.select(F.concat(F.lit(COMMENT_TOPIC_PREFIX), "subreddit").alias("topic"), value.alias("value"))
    sent = _published(messages, "comment-feed", "id string, timestamp bigint")
    return sent.select("topic", "_sent.id", "_sent.timestamp", "value")


def submission_feed_encoding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish fetched posts of watched communities, comments nested, as post-topic JSON messages."""
    posts = admit_events(common.table(spark, tables_dir, "api_submissions"),
                         common.table(spark, tables_dir, "communities"))
    threads = post_comment_threads(spark, tables_dir).select(F.col("id").alias("_tid"), F.col("comments").alias("_cs"))
    joined = posts.join(threads, posts["id"] == threads["_tid"], "left")
    comments = F.coalesce("_cs", F.array().cast("array<string>"))
    fields = F.struct(
        "id", "name", "author", "title", "subreddit", F.col("ups").alias("upvotes"), "upvote_ratio",
        epoch_seconds("created_utc").alias("timestamp"), "permalink", F.col("url").alias("submission_url"),
        "num_comments", "num_reports", "num_duplicates", F.unix_seconds("fetched_at").alias("insertion_timestamp"),
        comments.alias("comments"))
    messages = joined.select(F.concat(F.lit(SUBMISSION_TOPIC_PREFIX), "subreddit").alias("topic"),
                             F.to_json(fields, {"ignoreNullFields": "false"}).alias("value"))
    sent = _published(messages, "post-feed", "id string, insertion_timestamp bigint, comments array<string>")
    return sent.select("topic", "_sent.id", "_sent.insertion_timestamp",
                       F.size("_sent.comments").alias("comment_count"), "value")


def emoji_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post titles without emoji, whether they had any, and without apostrophe suffixes and amounts."""
    posts = common.table(spark, tables_dir, "api_submissions")
    no_emoji = strip_emoji("title")
    return posts.select("id", "fetched_at", no_emoji.alias("title_no_emoji"),
                        (no_emoji != F.col("title")).alias("has_emoji"),
                        strip_suffixes_and_amounts(no_emoji).alias("title_stripped"))
