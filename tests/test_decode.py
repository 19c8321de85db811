"""Decoding broker records: typed fields, the corrupt flag and quarantine reasons."""

from __future__ import annotations

from threadlens.operators.decode import decode_comments, decode_submissions, quarantine

# Made-up broker records for the test, including deliberately broken JSON.
RECORDS = [
    ('{"id":"a","upvotes":1,"timestamp":1772409837,"body":"caf\\u00e9 ok"}', "ok"),
    ('{"upvotes":1.0,"id":"b","body":"x","timestamp":5}', "bad_field"),
    ('{"id":"c","upvotes":99999999999,"timestamp":5}', "bad_field"),
    ('{"id":"d","timestamp":1772409837.0}', "bad_field"),
    ('{"id":"e","upvotes":1', "unparsable"),
    ("", "unparsable"),
    (None, "unparsable"),
    ("[1, 2]", "unparsable"),
    ('{"body":"no id","timestamp":5}', "missing_key"),
    ('{"id":"f","over_18":"no","timestamp":5}', "bad_field"),
]


def _messages(spark, topic_prefix, values):
    rows = [(f"{topic_prefix}x", 0, i, None, None if v is None else bytearray(v, "utf8"))
            for i, v in enumerate(values)]
    rows.append(("Replay_" + topic_prefix + "x", 0, 99, None, bytearray('{"id":"r"}', "utf8")))
    return spark.createDataFrame(rows, "topic string, partition int, offset long, kafka_timestamp timestamp, "
                                       "value binary")


def test_comment_decoding_and_quarantine(spark):
    messages = _messages(spark, "Subreddit_Comments_", [v for v, _ in RECORDS])
    decoded = decode_comments(messages)
    rows = {r.offset: r for r in decoded.collect()}
    assert 99 not in rows
    assert rows[0].body == "café ok" and rows[0].upvotes == 1 and not rows[0].corrupt
    assert rows[1].id == "b" and rows[1].upvotes is None and rows[1].timestamp == 5 and rows[1].corrupt
    assert rows[2].upvotes is None and rows[2].corrupt
    assert rows[4].id is None and rows[4].corrupt
    assert all(getattr(rows[5], f) is None for f in ("id", "body", "upvotes"))
    reasons = {r.offset: r.reason for r in quarantine(decoded, "comment").collect()}
    expected = {i: reason for i, (_, reason) in enumerate(RECORDS) if reason != "ok"}
    assert reasons == expected


def test_submission_array_and_double(spark):
    values = ['{"id":"p","timestamp":5,"upvote_ratio":1,"comments":["a",null,"b"]}',
              '{"id":"q","timestamp":5,"upvote_ratio":"0.5","comments":"x"}']
    decoded = {r.offset: r for r in decode_submissions(_messages(spark, "Subreddit_Submissions_", values)).collect()}
    assert decoded[0].upvote_ratio == 1.0 and decoded[0].comments == ["a", None, "b"] and not decoded[0].corrupt
    assert decoded[1].upvote_ratio is None and decoded[1].comments is None and decoded[1].corrupt


def test_values_of_the_wrong_json_type_and_loose_json_are_corrupt(spark):
    # Made-up posts, deliberately broken.
    values = ['{"id":7,"timestamp":5,"title":"t"}', '{"id":"a","timestamp":5,"title":{"a":1}}',
              '{"id":"a","timestamp":5,"comments":[1,{"a":2}]}', '{"id":"a","timestamp":5,"upvote_ratio":"NaN"}',
              '{"id":"a","timestamp":5,"upvote_ratio":NaN}', "{'id':'a','timestamp':5}", '{"id":"a","timestamp":5} more',
              '{"id":"7","timestamp":5,"title":"12","comments":["3",null,"[x]"]}']
    rows = {r.offset: r for r in decode_submissions(_messages(spark, "Subreddit_Submissions_", values)).collect()}
    assert [rows[i].corrupt for i in range(8)] == [True] * 7 + [False]
    assert rows[0].id is None and rows[0].title == "t" and rows[1].title is None and rows[2].comments is None
    assert rows[7].id == "7" and rows[7].comments == ["3", None, "[x]"]


def test_a_value_must_be_one_object_and_its_own_fields_count(spark):
    # Made-up records, deliberately broken but for the last three.
    values = ['{"id":"a","timestamp":1} {"y":2}', '{"id":"a","timestamp":1}x}', '{"id":"a","timestamp":1},{"id":"b","timestamp":1}',
              '{"extra":{"id":"x"},"id":7,"timestamp":1}', '{"extra":{"id":7},"id":"x","timestamp":1}', '{"id":"a","body":"} {","timestamp":1}\n',
              '{"id":"7","body":"{\\"id\\":1}","timestamp":1}']
    rows = {r.offset: r for r in decode_comments(_messages(spark, "Subreddit_Comments_", values)).collect()}
    assert [rows[i].corrupt for i in range(7)] == [True] * 4 + [False] * 3
    assert [rows[i].id for i in range(7)] == [None, None, None, None, "x", "a", "7"]
    assert rows[3].timestamp == 1 and rows[0].timestamp is None
    reasons = {r.offset: r.reason for r in quarantine(decode_comments(_messages(spark, "Subreddit_Comments_", values)), "comment").collect()}
    assert reasons == {0: "unparsable", 1: "unparsable", 2: "unparsable", 3: "bad_field"}
