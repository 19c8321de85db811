"""Queries over whole discussions: comments in context, who answers whom, and what upsets a community."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_stream_text, scoring_tokens
from threadlens.operators import discussions
from threadlens.operators.enrich import APPEND_ORDER, VERSION_KEY, latest_per_key, with_event_time
from threadlens.operators.lookup import lookup_side
from threadlens.operators.scoring import score_tone
from threadlens.plans import common
from threadlens.plans.comments import comments_table
from threadlens.sources.tables import stored


def _in_context(spark: SparkSession, tables_dir: str, *, scored: bool) -> DataFrame:
    """The stored comments with their context and, if ``scored``, their ``compound`` tone."""
    records = common.valid_comments(spark, tables_dir).withColumn("parent_id", discussions.parent_name("value"))
    comments = latest_per_key(with_event_time(records).select(
        *VERSION_KEY, "parent_id", "author", "subreddit", "body", *APPEND_ORDER), VERSION_KEY)
    comments = comments.withColumn("body", clean_stream_text("body"))
    if scored:
        comments = score_tone(comments, "body", common.lexicon(spark, tables_dir), VERSION_KEY)
    posts = with_event_time(common.valid_submissions(spark, tables_dir)).select("id", "author", "title", *APPEND_ORDER)
    posts = latest_per_key(posts, ["id"]).withColumn("title", clean_stream_text("title"))
    return discussions.with_context(stored(comments, "comments"), stored(posts, "posts"))


def comment_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored comment with the text it answers and the post it belongs to, to judge alerts in context."""
    return _in_context(spark, tables_dir, scored=False).select(
        *VERSION_KEY, "parent_id", "parent_author", "parent_text", "post_id", "depth", "post_title")


def hostile_reply_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who keeps answering whom with negative comments, to spot people being targeted."""
    return discussions.reply_pairs(_in_context(spark, tables_dir, scored=True))


def flame_war_starters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The comments that set off chains of negative replies, to see where and by whom flame wars are started."""
    return discussions.war_starters(_in_context(spark, tables_dir, scored=True))


def discussion_tone_by_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each post's discussion turns negative in the replies."""
    return discussions.tone_by_depth(_in_context(spark, tables_dir, scored=True))


def negativity_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that mark each community's negative comments, apart from stop words and the lexicon's own."""
    comments = comments_table(spark, tables_dir).select(
        "subreddit", "body", F.col("sentiment_score_compound").alias("compound")).dropna(subset=["subreddit", "compound"])
    ignored = common.stop_words(spark, tables_dir).union(common.lexicon(spark, tables_dir).select("term"))
    words = F.array_distinct(F.transform(scoring_tokens(F.col("body")), F.lower))
    return discussions.marking_words(stored(comments, "scored-comments"), words, lookup_side(ignored))
