"""Plan checks: the properties the jobs rely on at scale show up in the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from threadlens.functions.text import clean_stream_text, clean_training_text, drop_words, split_words
from threadlens.operators.decode import decode_comments, valid_records
from threadlens.plans import feeds, models
from threadlens.schemas import MESSAGE_SCHEMA
from threadlens.sources import tables


def plan(df, mode: str = "formatted") -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), mode)


def test_stop_words_are_a_hash_set_lookup(spark):
    df = spark.createDataFrame([("a b c",)], "t string")
    words = [f"w{i}" for i in range(50)]
    text = plan(df.select(drop_words(split_words("t"), words)), "extended")
    assert "INSET" in text.upper() or "inset" in text


def test_threads_build_without_python(spark, root):
    text = plan(feeds.post_comment_threads(spark, os.path.join(root, "sf0.001")))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "WindowGroupLimit" in text


BATCH_QUERIES = [
    ("corpus", ["cleaned_training_text", "stop_word_removal", "token_lengths", "word_counts", "top_words",
                "term_weights", "complete_corpus_rows", "short_training_texts", "length_histogram",
                "sentiment_classes", "label_distribution", "corpus_profile", "corpus_sample", "corpus_shuffle",
                "toxicity_data_split", "sentiment_data_split", "token_id_examples", "padded_examples",
                "compound_sentiment_scores", "polarity_subjectivity_scores"]),
    ("feeds", ["post_comment_threads", "comment_feed_encoding", "submission_feed_encoding", "emoji_flags"]),
    ("models", ["classification_metrics", "comment_toxicity_flags", "top_label_from_scores"]),
]


def test_no_python_evaluation_in_any_batch_query(spark, root):
    import importlib

    tables = os.path.join(root, "sf0.001")
    for module, names in BATCH_QUERIES:
        mod = importlib.import_module(f"threadlens.plans.{module}")
        for name in names:
            text = plan(getattr(mod, name)(spark, tables), "simple")
            assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text, name
            assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, name


def test_no_text_is_looked_up_character_by_character(spark):
    records = spark.createDataFrame([("Subreddit_Comments_a", 0, 1, None, b"{}")], MESSAGE_SCHEMA)
    assert "translate(" not in plan(decode_comments(records).select(clean_stream_text("body")))


def test_no_text_is_compared_with_ranges_of_kept_characters(spark):
    texts = spark.createDataFrame([("a",)], "t string")
    text = plan(texts.select(clean_stream_text("t"), clean_training_text("t")), "extended")
    assert "[^ab" in text and "[^A-Z" not in text and "[^a-z" not in text


def test_storable_records_are_checked_once(spark, root):
    messages = spark.read.parquet(os.path.join(root, "sf0.001", "comment_messages.parquet"))
    text = plan(valid_records(decode_comments(messages)), "simple")
    filters = [line for line in text.splitlines() if "Filter" in line]
    assert filters and not any("trim" in line for line in filters), "records would be checked again to filter them"


def test_large_files_of_texts_are_spread_over_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(20_000).select(F.md5(F.col("id").cast("string")).alias("text")).coalesce(1).write.parquet(str(tmp_path / "texts"))
    texts = spark.read.parquet(str(tmp_path / "texts"))
    before = tables.spread_for_text(texts).rdd.getNumPartitions()
    monkeypatch.setattr(tables, "TEXT_BYTES_PER_TASK", 50_000)
    spread = tables.spread_for_text(texts)
    assert before == spark.sparkContext.defaultParallelism < 10 < spread.rdd.getNumPartitions() and spread.count() == 20_000
