"""Labelled corpora exported as delimited text with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.sources.exports import NO_NULLS_READ_OPTIONS


def read_labelled_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headed CSV export of ``row_id, comment, label`` with an explicit schema.

    Quoted fields may span lines; quotes inside fields are doubled.  The schema
    is never inferred, so a label column stays typed even when a file starts
    with empty labels.  A quoted empty text stays empty; a field without
    anything, quotes included, is null.
    """
    texts = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    read = spark.read.options(**NO_NULLS_READ_OPTIONS).schema(texts).csv(path)
    # An empty number, quoted or not, is missing; any other text in its place is an error.
    return read.select(*[F.col(f.name) if isinstance(f.dataType, T.StringType)
                         else F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in schema.fields])
