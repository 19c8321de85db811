"""Size-checked broadcast of lookup tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.config import BROADCAST_ROW_LIMIT

_COUNTS: dict = {}


def lookup_side(table: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark a lookup table for broadcast when its row count is within ``limit``.

    The count is taken on the table itself, once per distinct plan in a
    session, so a broadcast always rests on a measured bound; beyond the limit
    the join stays a shuffle join (AQE splits its skewed partitions).
    """
    key = (table.sparkSession.sparkContext.applicationId, table.semanticHash())
    if key not in _COUNTS:
        _COUNTS[key] = table.limit(limit + 1).count()
    return F.broadcast(table) if _COUNTS[key] <= limit else table


def word_list(words: DataFrame) -> list[str]:
    """The distinct non-null values of a one-column table of words, read anew each time."""
    return sorted(r[0] for r in words.distinct().collect() if r[0] is not None)
