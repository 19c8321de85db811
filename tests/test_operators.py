"""Small operators: filters, downsampling, message publishing and reading back."""

from __future__ import annotations

import datetime as dt
from threadlens.operators.sampling import stratified_downsample


def test_downsample_keeps_half_of_each_class(spark):
    rows = [(i, 0) for i in range(21)] + [(100 + i, 1) for i in range(6)]
    out = stratified_downsample(spark.createDataFrame(rows, "row_id long, label int"), "row_id", "label", 42)
    counts = {(r.label, r.split): r["count"] for r in out.groupBy("label", "split").count().collect()}
    assert counts == {(0, "holdout"): 11, (0, "kept"): 10, (1, "holdout"): 3, (1, "kept"): 3}


def test_the_version_of_tables_changes_when_one_is_replaced(spark, tmp_path):
    from threadlens.sources.tables import tables_version

    for name in ("a", "b"):
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = tables_version(spark, str(tmp_path), ["a", "b"])
    assert tables_version(spark, str(tmp_path), ["a", "b"]) == before
    spark.range(4).write.mode("overwrite").parquet(str(tmp_path / "b.parquet"))
    assert tables_version(spark, str(tmp_path), ["a", "b"]) != before
    assert tables_version(spark, str(tmp_path), ["a"]) != before
