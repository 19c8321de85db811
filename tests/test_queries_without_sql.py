"""Queries whose rows SQL cannot state exactly: brute-force, round-trip and law checks on small tables."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from threadlens.plans import corpus, feeds, models


@pytest.fixture(scope="module")
def small(root):
    return os.path.join(root, "sf0.001")


def _pdf(spark, tables_dir, name):
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).toPandas()


def _ms_floor(x):
    return int(math.floor(x)) if x >= 0 else -int(math.floor(-x))


def test_comment_feed_encoding_matches_brute_force(spark, small):
    api = _pdf(spark, small, "api_comments")
    watched = set(_pdf(spark, small, "communities").query("watched")["community"])
    expected = api[api["subreddit"].isin(watched) & api["author"].notna()]
    got = feeds.comment_feed_encoding(spark, small).toPandas()
    assert len(got) == len(expected)
    assert set(got["topic"]) == {f"Subreddit_Comments_{s}" for s in expected["subreddit"]}
    fields = ["id", "name", "author", "body", "subreddit", "over_18", "timestamp", "permalink", "upvotes",
              "is_submitter", "created_utc", "distinguished", "edited", "parent_id", "saved", "stickied"]
    by_key = {}
    for _, row in expected.iterrows():
        by_key.setdefault((row["id"], _ms_floor(row["created_utc"])), []).append(row)
    for _, row in got.iterrows():
        value = json.loads(row["value"])
        assert list(value) == fields or set(value) == set(fields)
        assert value["id"] == row["id"] and value["timestamp"] == row["timestamp"]
        candidates = by_key[(row["id"], row["timestamp"])]
        src = candidates[0]
        assert value["upvotes"] in {int(c["score"]) for c in candidates}
        assert value["body"] == src["body"] and value["subreddit"] == src["subreddit"]
        edited = [c["edited"] for c in candidates]
        assert any((value["edited"] is False and (e is None or (isinstance(e, float) and math.isnan(e))))
                   or (value["edited"] is not False and value["edited"] == e) for e in edited)


def test_submission_feed_encoding_nests_thread_bodies(spark, small):
    got = feeds.submission_feed_encoding(spark, small).collect()
    threads = {r.id: r.comments for r in feeds.post_comment_threads(spark, small).collect()}
    assert got
    for r in got:
        value = json.loads(r.value)
        assert len(value) == 15
        assert value["comments"] == threads.get(r.id, [])
        assert r.comment_count == len(value["comments"])
        assert value["insertion_timestamp"] == r.insertion_timestamp
        assert r.topic == "Subreddit_Submissions_" + value["subreddit"]


def test_toxicity_split_on_real_rows_follows_the_rule(spark, small):
    split = corpus.toxicity_data_split(spark, small).toPandas()
    short = corpus.short_training_texts(spark, small).toPandas()
    assert sorted(split["row_id"]) == sorted(short["row_id"])
    for label, group in split.groupby("label"):
        c = len(group)
        holdout = math.ceil(c / 2)
        k = c - holdout
        r = math.ceil(k / 5)
        counts = group["split"].value_counts().to_dict()
        assert counts.get("holdout", 0) == holdout
        assert counts.get("test", 0) == math.ceil(r / 2)
        assert counts.get("validation", 0) == r - math.ceil(r / 2)
        assert counts.get("train", 0) == k - r


def test_training_queries_laws(spark, small):
    selection = models.toxicity_model_selection(spark, small).collect()
    assert sum(r.chosen for r in selection) == 1 and len(selection) >= 2
    chosen = min(selection, key=lambda r: (r.validation_log_loss, r.candidate))
    assert chosen.chosen
    metrics = models.toxicity_classifier_training(spark, small).collect()
    assert {r.split for r in metrics} == {"validation", "test", "holdout"}
    for r in metrics:
        for v in (r.accuracy, r.rmse, r.precision, r.recall, r.f1):
            assert 0.0 <= v <= 1.0
    split = corpus.toxicity_data_split(spark, small).groupBy("split").count().collect()
    sizes = {r.split: r["count"] for r in split}
    assert {r.split: r.rows for r in metrics} == {s: sizes[s] for s in ("validation", "test", "holdout")}
    preds = models.toxicity_holdout_predictions(spark, small).collect()
    assert len(preds) == sizes["test"] + sizes["holdout"]
    assert all(0.0 <= p.prob_toxic <= 1.0 and p.prediction == int(p.prob_toxic > 0.5) for p in preds)
    lift = {r.stage: r for r in models.accuracy_lift(spark, small).collect()}
    assert lift["after"].lift == pytest.approx(lift["after"].accuracy - lift["before"].accuracy)
    assert lift["before"].rows == sizes["test"]
