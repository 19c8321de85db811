"""Reproducible ordering, sampling and exact stratified splits.

Everything is keyed on a seeded hash of a row id, so results depend on the
seed and the data only, never on partitioning.  Exact positions use
*bucketed offsets*: rows get a coarse bucket consistent with the final order,
bucket sizes are counted (a partial aggregation, safe under skew), cumulative
offsets come from that small count table, and each row adds its rank inside
its bucket.  No window ever spans a whole class or table, so a class holding
a third of all rows is still spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 1024


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of the columns, seeded; the same in every task and run."""
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def ordered_positions(df: DataFrame, *, groups: list[str], buckets: list[Column],
                      order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row within its group, in ``order``.

    ``buckets`` must be coarse keys consistent with ``order`` (sorting by the
    buckets, then ``order``, is the order).  Adds ``name`` and ``_group_rows``
    (the row count of the row's group).  The offset table has one row per
    (group, bucket); Spark picks the join by its size.
    """
    bucket_names = [f"_b{i}" for i in range(len(buckets))]
    staged = df.withColumns({n: b for n, b in zip(bucket_names, buckets)})
    counts = staged.groupBy(*groups, *bucket_names).agg(F.count("*").alias("_n"))
    running = Window.partitionBy(*groups).orderBy(*bucket_names).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = counts.select(*groups, *bucket_names,
                            F.coalesce(F.sum("_n").over(running), F.lit(0)).alias("_offset"),
                            F.sum("_n").over(whole).alias("_group_rows"))
    within = Window.partitionBy(*groups, *bucket_names).orderBy(*order)
    ranked = staged.withColumn("_rank", F.row_number().over(within))
    joined = ranked.join(offsets, [*groups, *bucket_names])
    return (joined.withColumn(name, (F.col("_offset") + F.col("_rank")).cast("long"))
            .drop(*bucket_names, "_offset", "_rank"))


def hash_buckets(h: Column, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Coarse bucket of a seeded hash that keeps the hash order (top bits of the unsigned hash)."""
    shift = 64 - int(math.log2(buckets))
    # Arithmetic shift keeps the sign, so buckets are ordered like the signed hash.
    return F.shiftright(h, shift)


def shuffle_rows(df: DataFrame, key: str, seed: int = 25, *, name: str = "position") -> DataFrame:
    """A reproducible permutation: ``name`` is 1..n, ordered by the seeded hash of ``key``."""
    h = seeded_hash(seed, key)
    staged = df.withColumn("_h", h)
    out = ordered_positions(staged, groups=[], buckets=[hash_buckets(F.col("_h"))],
                            order=[F.col("_h"), F.col(key)], name=name)
    return out.drop("_h", "_group_rows")


def sample_rows(df: DataFrame, key: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Exactly ``n`` distinct rows (fewer if there are fewer): the smallest seeded hashes.

    A top-k: each task keeps its ``n`` best rows and only those are merged.
    """
    h = seeded_hash(seed, key)
    return df.withColumn("_h", h).orderBy("_h", key).limit(n).drop("_h")


def class_ranks(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Rank rows within their class by the seeded hash; adds ``_class_rank`` and ``_class_rows``."""
    h = seeded_hash(seed, key)
    staged = df.withColumn("_h", h)
    out = ordered_positions(staged, groups=[label], buckets=[hash_buckets(F.col("_h"))],
                            order=[F.col("_h"), F.col(key)], name="_class_rank")
    return out.withColumnRenamed("_group_rows", "_class_rows").drop("_h")


def _ceil_half(c: Column) -> Column:
    return F.ceil(c / F.lit(2)).cast("long")


def _ceil_fifth(c: Column) -> Column:
    return F.ceil(c / F.lit(5)).cast("long")


def stratified_split(df: DataFrame, key: str, label: str, seed: int = 42, *,
                     holdout: bool = False) -> DataFrame:
    """Exact per-class split into train, validation and test (and holdout first, if asked).

    Per class of ``c`` rows: with ``holdout``, ``ceil(c/2)`` rows are held out
    and ``k = c - ceil(c/2)`` kept, else ``k = c``; ``r = ceil(k/5)`` leave
    training, test gets ``ceil(r/2)``, validation ``r - ceil(r/2)``, train ``k - r``.
    Adds ``split``.
    """
    ranked = class_ranks(df, key, label, seed)
    c = F.col("_class_rows")
    held = _ceil_half(c) if holdout else F.lit(0).cast("long")
    kept = c - held
    r = _ceil_fifth(kept)
    test = _ceil_half(r)
    validation = r - test
    pos = F.col("_class_rank")
    split = (F.when(pos <= held, F.lit("holdout"))
             .when(pos <= held + test, F.lit("test"))
             .when(pos <= held + test + validation, F.lit("validation"))
             .otherwise(F.lit("train")))
    return ranked.withColumn("split", split).drop("_class_rank", "_class_rows")


def stratified_downsample(df: DataFrame, key: str, label: str, seed: int = 42) -> DataFrame:
    """Keep ``floor(c/2)`` rows of each class; the rest is marked as holdout in ``split``."""
    ranked = class_ranks(df, key, label, seed)
    keep = F.col("_class_rank") > _ceil_half(F.col("_class_rows"))
    return ranked.withColumn("split", F.when(keep, F.lit("kept")).otherwise(F.lit("holdout"))) \
                 .drop("_class_rank", "_class_rows")
