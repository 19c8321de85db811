"""Reading the stored tables of a deployment: one Parquet dataset per table name."""

from __future__ import annotations

import hashlib
import math
import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.config import new_run_dir

# Bytes of compressed files whose texts one task decodes.
TEXT_BYTES_PER_TASK = 16 << 20
# Spark's estimate for data of unknown size is the largest long, or a multiple of it.
UNKNOWN_BYTES = 1 << 60


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (``<tables_dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    The result has no lineage: a lost executor costs its running tasks only,
    and a table used several times is computed once.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tables_version(spark: SparkSession, tables_dir: str, names: list[str]) -> str:
    """A digest of the tables' location, file names, sizes and change times: it changes when a table is replaced."""
    jvm = spark.sparkContext._jvm
    seen = []
    for name in names:
        path = jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        seen += [f"{f.getPath()} {f.getLen()} {f.getModificationTime()}" for f in fs.listStatus(path)]
    return hashlib.md5("\n".join(sorted(seen)).encode()).hexdigest()[:12]


def spread_for_text(df: DataFrame, *, max_partitions: int | None = None) -> DataFrame:
    """Spread rows of a table stored as few large row groups over enough tasks.

    Text cleaning and scoring are CPU bound per row; a table written as one big
    row group would otherwise run in one task.  Texts also take several times
    their size in compressed files once they are decoded, so a task gets
    ``TEXT_BYTES_PER_TASK`` of these at most.  The partition count comes from
    the file sizes Spark already knows (no extra pass over the data): the
    scan's own split count is kept when it is already fine-grained.
    """
    spark = df.sparkSession
    current = df.rdd.getNumPartitions()
    default = spark.sparkContext.defaultParallelism
    target = max(default, current, math.ceil(_known_bytes(df) / TEXT_BYTES_PER_TASK))
    if max_partitions:
        target = min(target, max_partitions)
    if current >= target:
        return df
    return df.repartition(target)


def _known_bytes(df: DataFrame) -> int:
    """The size that Spark expects of ``df`` from its files; 0 where it knows none, as for records of a broker."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < UNKNOWN_BYTES else 0
