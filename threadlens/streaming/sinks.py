"""Exactly-once micro-batch output without a table format.

``foreachBatch`` may run a batch again after a failure.  Each batch writes to
a staging folder and renames it to ``batch_id=N``; a batch whose folder
exists is skipped, so a replay changes nothing and readers never see a
half-written batch.  The rename is atomic on HDFS and local file systems; on
object stores use a committer or table format that gives the same guarantee.
Readers see one table with a ``batch_id`` partition column.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, so a stream can start on an empty table."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def commit_batch(df: DataFrame, table_dir: str, batch_id: int, *, skip_empty: bool = False) -> bool:
    """Write ``df`` as batch ``batch_id`` of ``table_dir`` once; returns whether it wrote.

    With ``skip_empty`` an empty batch writes nothing (a replay decides the same).
    """
    spark = df.sparkSession
    final = f"{table_dir}/batch_id={batch_id}"
    if path_exists(spark, final):
        return False
    if skip_empty and df.isEmpty():
        return False
    staging = f"{table_dir}/_staging/batch_id={batch_id}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if path_exists(spark, final):
            return False
        raise RuntimeError(f"could not publish batch {batch_id} of {table_dir}")
    return True


def read_batches(spark: SparkSession, table_dir: str, schema=None) -> DataFrame:
    """All committed batches of ``table_dir`` (hidden staging folders are ignored)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_dir)


def publish_folder(df: DataFrame, final: str, partition_cols: list[str] | None = None, options: dict[str, str] | None = None) -> bool:
    """Write ``df`` to ``final`` once, with these Parquet options, via a staging folder and a rename; False if it exists."""
    spark = df.sparkSession
    if path_exists(spark, final):
        return False
    parent = final.rsplit("/", 1)[0]
    staging = f"{parent}/_staging-{uuid.uuid4().hex}"
    writer = df.write.mode("errorifexists").options(**(options or {}))
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, final)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        if path_exists(spark, final):
            return False
        raise RuntimeError(f"could not publish {final}")
    return True


def settle_folder(spark: SparkSession, staging: str, final: str) -> None:
    """Give a finished folder its final name, so that readers see all of it or nothing; one that exists is kept."""
    fs, src = _fs(spark, staging)
    if not fs.rename(src, _fs(spark, final)[1]) and not path_exists(spark, final):
        raise RuntimeError(f"could not publish {final}")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it doesn't exist."""
    fs, p = _fs(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()] if fs.exists(p) else []
