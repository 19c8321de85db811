"""Columns computed exactly once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add (or replace) ``columns``, each evaluated once per row.

    The values come out of a one-row generator.  A later filter on them then
    stays above the generator: Spark cannot push it down and evaluate the
    expression a second time inside the filter (below a repartition, inside
    the scan task), which it does for filters on ordinary projected columns.
    """
    keep = [c for c in df.columns if c not in columns]
    computed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(computed)))
