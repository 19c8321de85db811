"""The corpus pipeline: from raw documents to a training mix, one stored table per stage.

Run it with ``run(spark, tables_dir)``.  Each stage takes the documents that
the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.decontamination import benchmark_overlaps
from threadlens.llm.exact_dedup import exact_duplicates
from threadlens.llm.language_id import identify_language, train_language_model
from threadlens.llm.mixing import mix_sources
from threadlens.llm.near_duplicates import near_duplicates
from threadlens.llm.storage import small_side, stored
from threadlens.sources.tables import read_table


# Names each row of a stage's documents.
ROW = "_document_row"


def _named(docs: DataFrame) -> DataFrame:
    """The documents with ``ROW``: their id or, if ids are missing or repeated, a number for each row."""
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW, F.col("doc_id"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-documents")


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents but for the rows that ``dropped`` names."""
    return docs.join(small_side(stored(dropped.select(ROW).distinct(), "dropped-documents")), ROW, "left_anti").drop(ROW)


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose language the model accepts."""
    docs = _named(docs)
    found = identify_language(docs, train_language_model(docs), id_column=ROW)
    return _without(docs, found.filter("NOT accepted"))


def one_copy(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts; of a repeated row, one."""
    docs = _named(docs)
    return _without(docs, exact_duplicates(docs, id_column=ROW).filter("NOT kept"))


def one_version(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    docs = _named(docs)
    return _without(docs, near_duplicates(docs, id_column=ROW).filter(F.col(ROW) != F.col("class_id")))


def unseen_in_benchmarks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    docs = _named(docs)
    return _without(docs, benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark"), id_column=ROW))


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix takes, with ``taken``, the words to use of each; beyond its size, it repeats."""
    docs = _named(docs)
    taken = mix_sources(docs, id_column=ROW).filter("taken > 0").select(ROW, "size", "taken")
    return docs.join(taken, ROW).drop(ROW)


STAGES = [
    ("language identification", known_language),
    ("exact deduplication", one_copy),
    ("near-duplicate removal", one_version),
    ("benchmark decontamination", unseen_in_benchmarks),
    ("source mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each result is written and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
