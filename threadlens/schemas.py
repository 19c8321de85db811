"""Fixed schemas: broker records, decoded messages, stored tables.

Message schemas are applied on read and are all-nullable: producers may add
fields (ignored) or omit them (null).  Epoch seconds stay 32-bit in the message
schema, as producers write them, and are widened when converted to timestamps.
"""

from pyspark.sql import types as T

# One broker record, as a Kafka source or a replayed dump hands it over.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("value", T.BinaryType()),
])

# Field of the decoded struct that receives the raw text of a malformed record.
CORRUPT_FIELD = "_corrupt_record"

# Comment message: nine decoded fields.
COMMENT_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("over_18", T.BooleanType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("permalink", T.StringType()),
])

# Post message: fifteen decoded fields, one of them the array of comment bodies.
SUBMISSION_FIELDS = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("upvotes", T.IntegerType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("timestamp", T.IntegerType()),
    T.StructField("permalink", T.StringType()),
    T.StructField("submission_url", T.StringType()),
    T.StructField("num_comments", T.IntegerType()),
    T.StructField("num_reports", T.IntegerType()),
    T.StructField("num_duplicates", T.IntegerType()),
    T.StructField("insertion_timestamp", T.IntegerType()),
    T.StructField("comments", T.ArrayType(T.StringType())),
])


def with_corrupt_field(fields: T.StructType) -> T.StructType:
    """The decoding schema: the message fields plus the corrupt-record field."""
    return T.StructType(list(fields.fields) + [T.StructField(CORRUPT_FIELD, T.StringType())])


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind) for name, kind in fields])


_S, _I, _B, _D, _TS = T.StringType(), T.IntegerType(), T.BooleanType(), T.DoubleType(), T.TimestampType()

# Stored, enriched comment rows; key (id, api_timestamp).
COMMENTS_TABLE_SCHEMA = _struct(
    ("uuid", _S), ("id", _S), ("name", _S), ("author", _S), ("body", _S), ("subreddit", _S), ("upvotes", _I),
    ("over_18", _B), ("permalink", _S), ("api_timestamp", _TS), ("ingest_timestamp", _TS),
    ("sentiment_score_compound", _D), ("sentiment_score_polarity", _D), ("sentiment_score_subjectivity", _D),
    ("is_toxic", _B))
COMMENTS_TABLE_COLUMNS = COMMENTS_TABLE_SCHEMA.fieldNames()

# Stored, enriched post rows; key (id, api_timestamp).
SUBMISSIONS_TABLE_SCHEMA = _struct(
    ("uuid", _S), ("id", _S), ("name", _S), ("author", _S), ("title", _S), ("subreddit", _S),
    ("submission_url", _S), ("upvotes", _I), ("upvote_ratio", _D), ("permalink", _S), ("num_comments", _I),
    ("api_timestamp", _TS), ("ingest_timestamp", _TS), ("sentiment_score_compound", _D),
    ("sentiment_score_polarity", _D), ("sentiment_score_subjectivity", _D),
    ("sentiment_score_compound_of_comments", _D), ("sentiment_score_polarity_of_comments", _D),
    ("sentiment_score_subjectivity_of_comments", _D), ("negative_comment_rate", _D),
    ("comments", T.ArrayType(_S)))
SUBMISSIONS_TABLE_COLUMNS = SUBMISSIONS_TABLE_SCHEMA.fieldNames()

# Community time series; key (subreddit, ingest_timestamp).
SENTIMENT_SERIES_COLUMNS = [
    "uuid", "subreddit", "sentiment_score_compound_avg", "sentiment_score_polarity_avg",
    "sentiment_score_subjectivity_avg", "upvotes_avg", "ingest_timestamp",
]

# Labelled corpora as exported: explicit schemas, never inferred.
TOXICITY_CORPUS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("label", T.IntegerType()),
])
SENTIMENT_CORPUS_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("comment", T.StringType()),
    T.StructField("label", T.DoubleType()),
])


# Every enriched comment record as the comment stream writes it (repeats kept).
COMMENT_RECORD_SCHEMA = T.StructType([
    T.StructField("uuid", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()), T.StructField("author", T.StringType()),
    T.StructField("body", T.StringType()), T.StructField("subreddit", T.StringType()),
    T.StructField("upvotes", T.IntegerType()), T.StructField("over_18", T.BooleanType()),
    T.StructField("permalink", T.StringType()), T.StructField("api_timestamp", T.TimestampType()),
    T.StructField("ingest_timestamp", T.TimestampType()),
    T.StructField("sentiment_score_compound", T.DoubleType()),
    T.StructField("sentiment_score_polarity", T.DoubleType()),
    T.StructField("sentiment_score_subjectivity", T.DoubleType()),
    T.StructField("is_toxic", T.BooleanType()),
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

# One alert message with the fields the digest needs.
ALERT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("id", T.StringType()),
    T.StructField("api_timestamp", T.TimestampType()), T.StructField("kafka_timestamp", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

