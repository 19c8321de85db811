"""Intermediate tables in the cluster's shared folder, and measured broadcasts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.config import new_run_dir

# Largest lookup table, in rows, that is sent to every executor.
BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The result has no lineage: a lost executor costs its running tasks only,
    and a table used several times is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, limit: int = BROADCAST_ROWS) -> DataFrame:
    """``table``, which must be stored and narrow, marked for broadcast if it has at most ``limit`` rows.

    A larger table is left to a shuffle join.  The rows that come out are the same.
    """
    return F.broadcast(table) if table.count() <= limit else table
