"""Exact stratified splits, permutations and samples: counts, disjointness, partition independence."""

from __future__ import annotations

from pyspark.sql import functions as F

from threadlens.operators.sampling import sample_rows, shuffle_rows, stratified_split


def _labelled(spark, zeros, ones):
    rows = [(i, 0) for i in range(zeros)] + [(zeros + i, 1) for i in range(ones)]
    return spark.createDataFrame(rows, "row_id long, label int")


def test_split_counts_follow_the_rule(spark):
    df = _labelled(spark, 160, 40)
    split = stratified_split(df, "row_id", "label", 42, holdout=True)
    counts = {(r.label, r.split): r["count"] for r in split.groupBy("label", "split").count().collect()}
    assert counts == {(0, "holdout"): 80, (0, "train"): 64, (0, "validation"): 8, (0, "test"): 8,
                      (1, "holdout"): 20, (1, "train"): 16, (1, "validation"): 2, (1, "test"): 2}
    assert split.select("row_id").distinct().count() == 200


def test_split_without_holdout_and_independent_of_partitioning(spark):
    df = _labelled(spark, 37, 11)
    a = {r.row_id: r.split for r in stratified_split(df, "row_id", "label", 42).collect()}
    b = {r.row_id: r.split for r in stratified_split(df.repartition(5), "row_id", "label", 42).collect()}
    assert a == b
    # 37 rows: r = ceil(37/5) = 8 -> test 4, validation 4, train 29.
    zeros = [a[i] for i in range(37)]
    assert (zeros.count("test"), zeros.count("validation"), zeros.count("train")) == (4, 4, 29)
    c = {r.row_id: r.split for r in stratified_split(df, "row_id", "label", 7).collect()}
    assert c != a


def test_shuffle_positions_are_a_permutation(spark):
    df = spark.range(500).withColumnRenamed("id", "row_id").withColumn("x", F.col("row_id") * 2)
    a = shuffle_rows(df, "row_id", 25)
    positions = sorted(r.position for r in a.collect())
    assert positions == list(range(1, 501))
    b = {r.row_id: r.position for r in shuffle_rows(df.repartition(7), "row_id", 25).collect()}
    assert {r.row_id: r.position for r in a.collect()} == b
    assert [r.row_id for r in a.orderBy("position").limit(20).collect()] != list(range(20))


def test_sample_is_exact_and_reproducible(spark):
    df = spark.range(1000).withColumnRenamed("id", "row_id")
    a = [r.row_id for r in sample_rows(df, "row_id", 5, 42).collect()]
    b = [r.row_id for r in sample_rows(df.repartition(9), "row_id", 5, 42).collect()]
    assert len(set(a)) == 5 and sorted(a) == sorted(b)
    assert len(sample_rows(df.limit(3), "row_id", 5, 42).collect()) == 3
