"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step looks only at rows that still share their group with another row, so
the whole text is hashed for likely copies alone.  Only ids, lengths and hashes
are shuffled, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import BROADCAST_ROWS, stored

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: Column) -> Column:
    """The text as it is compared: null is empty, A-Z in lower case, all else as it is."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def exact_duplicates(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
                     prefix_chars: int = 64, broadcast_rows: int = BROADCAST_ROWS, carried: dict[str, Column] | None = None) -> DataFrame:
    """Group the documents by their folded text; of each group the row with the largest id is kept.

    Returns one row per input row: the id, ``keep_id``, ``group_size`` and
    ``kept``.  Null and empty texts are equal.  A repeated id with one text is
    counted as often as it comes, and each of its rows is kept.  A row without
    an id is kept only if no row of its group has one.  Other columns are not
    looked at; ``carried`` names values of the input rows to return with theirs.
    """
    text, carried = F.coalesce(F.col(text_column), F.lit("")), carried or {}
    rows = docs.select(*[value.alias(name) for name, value in carried.items()], F.col(id_column).alias("_id"), text.alias("_text"),
                       F.octet_length(text).alias("_bytes"),
                       F.xxhash64(folded(F.substring(text, 1, prefix_chars))).alias("_prefix"))

    sizes = rows.groupBy("_bytes", "_prefix").agg(F.count("*").alias("_n"))
    by_length = sizes.groupBy("_bytes").agg(F.sum("_n").alias("_same_length")).filter("_same_length > 1")
    shared = stored(sizes.filter("_n > 1").join(by_length, "_bytes", "left_semi").select("_bytes", "_prefix"),
                    "shared-prefixes")

    # Few groups survive as a rule, and a broadcast spares shuffling the texts.
    # Where they are too many for that, every text is hashed in its scan task.
    full_hash = F.sha2(folded(F.col("_text")), 256)
    if shared.count() <= broadcast_rows:
        rows = rows.join(F.broadcast(shared.withColumn("_shared", F.lit(True))), ["_bytes", "_prefix"], "left")
        full_hash = F.when(F.col("_shared"), full_hash)
    # A text without a likely copy is a group of its own: its row id stands in for the hash.
    own = F.concat(F.lit("row "), F.monotonically_increasing_id().cast("string"))
    hashed = stored(rows.select(*carried, "_id", F.coalesce(full_hash, own).alias("_hash")), "text-hashes")

    groups = hashed.groupBy("_hash").agg(F.max("_id").alias("keep_id"), F.count("*").alias("group_size")) \
                   .filter("group_size > 1")
    out = hashed.join(groups, "_hash", "left")
    keep = F.coalesce("keep_id", "_id")
    return out.select(F.col("_id").alias(id_column), keep.alias("keep_id"),
                      F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
                      F.col("_id").eqNullSafe(keep).alias("kept"), *carried)
