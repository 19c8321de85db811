"""Classification metrics, and a trained model that beats the majority class and survives save and load."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from threadlens.operators import models as ml


def test_binary_metrics_example(spark):
    labels = [1, 1, 1, 0, 0, 0, 0, 0]
    predictions = [1, 1, 0, 1, 0, 0, 0, 0]
    df = spark.createDataFrame(list(zip(labels, predictions)), "label int, prediction int")
    m = ml.binary_metrics(df).first()
    assert m.rows == 8
    assert m.accuracy == pytest.approx(0.75)
    assert m.rmse == pytest.approx(0.5)
    assert m.precision == pytest.approx(2 / 3) and m.recall == pytest.approx(2 / 3) and m.f1 == pytest.approx(2 / 3)


def test_binary_metrics_undefined_ratios_are_zero(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, prediction int")
    m = ml.binary_metrics(df).first()
    assert (m.precision, m.recall, m.f1, m.accuracy) == (0.0, 0.0, 0.0, 1.0)


def test_weighted_metrics(spark):
    df = spark.createDataFrame([(0, 0), (1, 1), (2, 1), (2, 2)], "label int, prediction int")
    m = ml.weighted_metrics(df, [0, 1, 2]).first()
    assert m.accuracy == pytest.approx(0.75)
    # per class precision 1, 0.5, 1 and recall 1, 1, 0.5, weights 1/4, 1/4, 2/4
    assert m.weighted_precision == pytest.approx(0.25 + 0.125 + 0.5)
    assert m.weighted_recall == pytest.approx(0.25 + 0.25 + 0.25)


def test_model_beats_majority_and_survives_save_and_load(spark, tmp_path):
    # Made-up training texts for the test: class 1 uses its own words.
    rows = []
    for i in range(300):
        toxic = i % 4 == 0
        words = ["stupid", "idiot", "awful"] if toxic else ["lovely", "garden", "friend"]
        rows.append((i, " ".join(words[(i + j) % 3] for j in range(4)) + f" w{i % 7}", int(toxic)))
    df = spark.createDataFrame(rows, "row_id long, text string, label int")
    models = ml.fit_candidates(df, "text", "label", ml.TOXICITY_CANDIDATES, "binomial")
    selection = ml.select_best(models, df, "text", "label", binary=True).collect()
    assert sum(r.chosen for r in selection) == 1
    chosen = next(r.candidate for r in selection if r.chosen)
    scored = ml.toxic_probability(df, models[chosen], "text")
    predicted = scored.withColumn("prediction", (F.col("prob_toxic") > 0.5).cast("int"))
    assert ml.binary_metrics(predicted).first().accuracy > 0.75
    path = os.path.join(str(tmp_path), "model")
    ml.save_model(models[chosen], path)
    again = ml.toxic_probability(df, ml.load_model(path), "text")
    a = {r.row_id: r.prob_toxic for r in scored.collect()}
    b = {r.row_id: r.prob_toxic for r in again.collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-12 for k in a)


def test_training_in_rounds_resumes_and_keeps_the_best(spark, tmp_path):
    # Made-up training texts for the test: most of class 1 has a word of its own.
    texts = [(i, f"w{i % 13} w{i % 7} " + ("awful" if i % 3 == 0 and i % 5 else "fine"), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(texts, "row_id long, text string, label int").coalesce(1)
    whole = ml.train_in_rounds(df, "text", "label", str(tmp_path / "whole"))
    assert len(ml.train_in_rounds(df, "text", "label", str(tmp_path / "stopped"), rounds=2)) == 2
    resumed = ml.train_in_rounds(df, "text", "label", str(tmp_path / "stopped"))
    for a, b in zip(whole, resumed, strict=True):
        assert a.stages[-1].coefficients.toArray() == pytest.approx(b.stages[-1].coefficients.toArray(), abs=1e-12)

    rows = ml.round_metrics(whole, df, "text", "label").orderBy("round").collect()
    losses = [r.log_loss for r in rows]
    assert len(rows) == 5 and losses[4] < losses[0] and [r.chosen for r in rows] == [x == min(losses) for x in losses]
    # A later, worse round is not chosen, nor is a later one that is as good.
    again = ml.round_metrics([whole[0], whole[4], whole[0], whole[4]], df, "text", "label").filter("chosen").collect()
    assert [r["round"] for r in again] == [2]


def test_training_vectors_are_partitioned_by_their_number(spark, monkeypatch):
    texts = spark.range(100).select(F.concat(F.lit("word w"), "id").alias(ml.TEXT_COL), (F.col("id") % 2).cast("double").alias("label")).repartition(64)
    features = ml.feature_pipeline().fit(texts).stages
    assert ml.training_vectors(texts, features, "label").rdd.getNumPartitions() == 1
    monkeypatch.setattr(ml, "TEXTS_PER_TASK", 30)
    vectors = ml.training_vectors(texts, features, "label")
    assert vectors.rdd.getNumPartitions() == 4 and vectors.count() == 100
