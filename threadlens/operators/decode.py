"""Decoding broker records into typed rows, and setting aside records that cannot be stored.

A record is decoded with a fixed, all-nullable schema.  ``from_json`` in
PERMISSIVE mode keeps the fields that converted and nulls the one that did
not (a fraction or 32-bit overflow in an integer field, a string in a number
field, a non-array where an array is expected), recording the raw text in the
corrupt-record field.  Such a row is ``corrupt``.  A null, empty, unparsable or
non-object value nulls every field and is ``corrupt`` too.  No record ever
stops the job: the quarantine keeps the ones that cannot be stored, with the
reason.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.config import COMMENT_TOPIC_PREFIX, SUBMISSION_TOPIC_PREFIX
from threadlens.operators.columns import with_columns_once
from threadlens.schemas import (
    COMMENT_FIELDS,
    CORRUPT_FIELD,
    SUBMISSION_FIELDS,
    with_corrupt_field,
)

RECORD_COLUMNS = ["topic", "partition", "offset", "kafka_timestamp", "value"]


def select_topics(messages: DataFrame, prefix: str) -> DataFrame:
    """Records on topics starting with ``prefix`` (the anchored pattern ``^prefix``).

    A prefix test instead of a regex, so Parquet scans push it down and Kafka
    readers can use the equivalent ``subscribePattern``.
    """
    return messages.filter(F.col("topic").startswith(prefix))


def _unparsable(text: Column, decoded: Column) -> Column:
    """True for a null, empty, invalid or non-object JSON value.

    The key listing is evaluated only for rows that failed to decode, so clean
    records are parsed once.
    """
    failed = decoded.isNull() | decoded[CORRUPT_FIELD].isNotNull()
    # Trimming looks up every character, so only texts that end in white space are trimmed.
    trimmed = F.when(F.endswith(text, F.lit("}")), text).otherwise(F.rtrim(text, F.lit(" \r\n\t")))
    # The reader stops at the end of the object, whatever comes after it.  Where a brace closes before the
    # end, the value must be the one element of a list.
    more = F.contains(F.substring(trimmed, F.lit(1), F.length(trimmed) - 1), F.lit("}"))
    alone = F.coalesce(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1, F.lit(False))
    return (text.isNull() | (F.length(text) == 0) | ~F.endswith(trimmed, F.lit("}"))
            | (failed & F.json_object_keys(text).isNull()) | F.when(more, ~alone).otherwise(F.lit(False)))


# What a number, a literal, an object or a list looks like once the reader has put it in a text field.
_NOT_TEXT = r"(?s)^(?:-?[0-9][0-9.eE+-]*|true|false|\{.*\}|\[.*\])$"


def _wrong_type(text: Column, value: Column, field: T.StructField) -> Column:
    """True where a text field, or an element of a list of texts, was given something else.

    Few values look like it; only their records are read again.
    """
    if isinstance(field.dataType, T.StringType):
        raw = F.from_json(text, f"{field.name} variant")[field.name]
        other = raw.isNotNull() & ~F.schema_of_variant(raw).isin("STRING", "VOID")
        return F.when(value.rlike(_NOT_TEXT), F.coalesce(other, F.lit(False))).otherwise(F.lit(False))
    if isinstance(field.dataType, T.ArrayType):
        raw = F.from_json(text, f"{field.name} array<variant>")[field.name]
        other = F.exists(raw, lambda e: e.isNotNull() & ~F.schema_of_variant(e).isin("STRING", "VOID"))
        return F.when(F.exists(value, lambda e: e.rlike(_NOT_TEXT)), F.coalesce(other, F.lit(False))).otherwise(F.lit(False))
    return F.lit(False)


def decode_records(messages: DataFrame, fields: T.StructType) -> DataFrame:
    """Decode ``value`` of every record with ``fields``; adds the fields plus ``corrupt`` and ``unparsable``.

    The record columns (topic, partition, offset, kafka_timestamp, value) are
    kept.  The decoded struct and the checks on it come out of one-row
    generators: filters on them then stay above, so each record is parsed and
    checked exactly once and after any repartitioning, never inside the scan.
    """
    text = F.col("value").cast("string")
    decoded = F.from_json(text, with_corrupt_field(fields),
                          {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    staged = with_columns_once(messages.select(*RECORD_COLUMNS), {"_json": decoded})
    unparsable = _unparsable(F.col("value").cast("string"), F.col("_json"))
    wrong = {f.name: _wrong_type(F.col("value").cast("string"), F.col("_json")[f.name], f) for f in fields.fields}
    staged = with_columns_once(staged, {"unparsable": unparsable, "_wrong": F.struct(*[c.alias(name) for name, c in wrong.items()])})
    field_cols = [F.when(F.col("unparsable") | F.col("_wrong")[f.name], F.lit(None).cast(f.dataType))
                  .otherwise(F.col("_json")[f.name]).alias(f.name) for f in fields.fields]
    corrupt = reduce(Column.__or__, [F.col("_wrong")[f.name] for f in fields.fields],
                     F.col("unparsable") | F.col("_json")[CORRUPT_FIELD].isNotNull())
    return staged.select(*RECORD_COLUMNS, *field_cols, corrupt.alias("corrupt"), "unparsable")


def decode_comments(messages: DataFrame) -> DataFrame:
    """Comment-topic records decoded into the nine comment fields plus ``corrupt``."""
    return decode_records(select_topics(messages, COMMENT_TOPIC_PREFIX), COMMENT_FIELDS)


def decode_submissions(messages: DataFrame) -> DataFrame:
    """Post-topic records decoded into the fifteen post fields plus ``corrupt``."""
    return decode_records(select_topics(messages, SUBMISSION_TOPIC_PREFIX), SUBMISSION_FIELDS)


def is_valid(decoded: DataFrame) -> Column:
    """A record can be stored: decoded cleanly and has both key fields."""
    return ~F.col("corrupt") & F.col("id").isNotNull() & F.col("timestamp").isNotNull()


def valid_records(decoded: DataFrame) -> DataFrame:
    return decoded.filter(is_valid(decoded))


def rejection_reason() -> Column:
    """First applicable reason: unparsable, bad_field or missing_key; null for a storable record."""
    return (F.when(F.col("unparsable"), F.lit("unparsable"))
            .when(F.col("corrupt"), F.lit("bad_field"))
            .when(F.col("id").isNull() | F.col("timestamp").isNull(), F.lit("missing_key")))


def quarantine(decoded: DataFrame, kind: str) -> DataFrame:
    """Decoded records that cannot be stored, with their raw bytes and reason."""
    reason = rejection_reason()
    return (decoded.withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .select(F.lit(kind).alias("kind"), "topic", "partition", "offset",
                    "kafka_timestamp", "value", "reason"))
