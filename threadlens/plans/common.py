"""Shared inputs of the named queries: the tables of one deployment folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from threadlens.operators.decode import decode_comments, decode_submissions, valid_records
from threadlens.operators.lookup import word_list
from threadlens.sources.tables import read_table, spread_for_text


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def messages(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A message dump spread over enough tasks for per-record JSON and text work."""
    return spread_for_text(read_table(spark, tables_dir, name))


def decoded_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_comments(messages(spark, tables_dir, "comment_messages"))


def decoded_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_submissions(messages(spark, tables_dir, "submission_messages"))


def valid_comments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_records(decoded_comments(spark, tables_dir))


def valid_submissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_records(decoded_submissions(spark, tables_dir))


def lexicon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lexicon")


def stop_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stop-word table (one column, ``word``)."""
    return read_table(spark, tables_dir, "stop_words").select("word")


def stop_word_list(spark: SparkSession, tables_dir: str) -> list[str]:
    """The stop-word table as a list, for removal inside an expression."""
    return word_list(stop_words(spark, tables_dir))
