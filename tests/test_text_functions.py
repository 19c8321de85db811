"""Golden cases of the cleaning rules, stop words, emoji, event times and row ids."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from threadlens.functions.ids import row_uuid, time_key
from threadlens.functions.labels import sentiment_class, top_label
from threadlens.functions.text import (
    clean_stream_text,
    clean_training_text,
    remove_stop_words,
    scoring_tokens,
    strip_emoji,
    strip_suffixes_and_amounts,
)
from threadlens.functions.times import event_time, legacy_event_time

STREAM_CASES = [
    ("RT @bob: check https://x.io/a now!", " check now "),
    ("I don't like it", "I don t like it"),
    ("SMART #art", "SMA art"),
    ("café 😀 ok", "caf ok"),
    ("a\n\nb\tc", "a b c"),
    ("5 * (3) = $15, 50%", "5 * (3) $15 50%"),
    ("me@site.com :)", "me com )"),
    ("RRTT", "RT"),
    ("tabs\t\t\tand  spaces", "tabs and spaces"),
    ("<a\thref=\"x\">", "<a href x >"),
    (None, None),
]


@pytest.mark.parametrize("text,expected", STREAM_CASES)
def test_stream_cleaning(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_stream_text("t")).first()[0] == expected


TRAINING_CASES = [
    ("Visit www.x.io NOW!!", "visit now", "visit"),
    ("I don't\nlike_it", "i dontlikeit", "dontlikeit"),
    ("Café\t#1", "caf 1", "caf 1"),
    ("red\r\nfox", "red\rfox", "red fox"),
    ("This is not good", "this is not good", "good"),
    ("the a an", "the a an", ""),
]


@pytest.mark.parametrize("text,cleaned,without_stop_words", TRAINING_CASES)
def test_training_cleaning_and_stop_words(spark, text, cleaned, without_stop_words):
    stop = ["this", "is", "not", "i", "the", "a", "an", "now"]
    df = spark.createDataFrame([(text,)], "t string").select(clean_training_text("t").alias("c"))
    row = df.select("c", remove_stop_words("c", stop).alias("s")).first()
    assert row.c == cleaned
    assert row.s == without_stop_words


def test_emoji_and_suffixes(spark):
    df = spark.createDataFrame([("Win $5.50 today 😀🎉 it's Bob's ✅ ' $",), (None,)], "t string")
    rows = df.select(strip_emoji("t").alias("a")).select("a", strip_suffixes_and_amounts("a").alias("b")).collect()
    assert rows[0].a == "Win $5.50 today  it's Bob's  ' $"
    assert rows[0].b == "Win  today  it Bob  ' $"
    assert rows[1].a is None and rows[1].b is None


def test_event_times_exact_and_legacy(spark):
    df = spark.createDataFrame([(1632153600,), (1632153660,), (1632153665,)], "t int")
    rows = df.select(event_time("t").alias("e"), legacy_event_time("t").alias("l")).collect()
    day = dt.datetime(2021, 9, 20)
    assert [r.e for r in rows] == [day.replace(hour=16), day.replace(hour=16, minute=1),
                                   day.replace(hour=16, minute=1, second=5)]
    assert [r.l for r in rows] == [day.replace(hour=16), day.replace(hour=16),
                                   day.replace(hour=16, minute=2, second=8)]


def test_row_uuid_shape_and_stability(spark):
    df = spark.createDataFrame([("k1", dt.datetime(2026, 3, 2, 1, 2, 3)), ("k1", dt.datetime(2026, 3, 2, 1, 2, 3)),
                                ("k2", dt.datetime(2026, 3, 2, 1, 2, 3))], "id string, ts timestamp")
    ids = [r[0] for r in df.select(row_uuid("id", time_key("ts"))).collect()]
    assert ids[0] == ids[1] != ids[2]
    parts = ids[0].split("-")
    assert [len(p) for p in parts] == [8, 4, 4, 4, 12]
    assert ids[0] == ids[0].lower()


def test_sentiment_class_and_top_label(spark):
    df = spark.createDataFrame([(-0.3,), (0.0,), (-0.0,), (0.7,), (None,)], "l double")
    assert [r[0] for r in df.select(sentiment_class("l")).collect()] == [-1, 0, 0, 1, None]
    scores = spark.createDataFrame(
        [([("LABEL_0", 0.2), ("LABEL_1", 0.8)],), ([("LABEL_0", 0.5), ("LABEL_1", 0.5)],), (None,)],
        "s array<struct<label:string,score:double>>")
    assert [r[0] for r in scores.select(top_label("s")).collect()] == ["LABEL_1", "LABEL_0", None]


def test_stop_word_table_and_list_agree_at_any_size(spark):
    from threadlens.operators import corpus as ops

    rows = spark.createDataFrame([(1, "The cat and THE hat", 0), (2, "the a", 1), (3, "", 0), (4, None, 1)],
                                 "row_id long, comment string, label int")
    cleaned = ops.cleaned_text(rows)
    listed = ["the", "a", "and", "Cat", *[f"w{i}" for i in range(51_000)]]
    table = spark.createDataFrame([(w,) for w in listed], "word string")
    inline = sorted(ops.without_stop_words(cleaned, listed).collect())
    assert inline == sorted(ops.without_stop_words(cleaned, table).collect())
    assert [r.text for r in inline] == ["cat hat", "", ""]


def test_histogram_of_equal_lengths_has_one_bin(spark):
    from threadlens.operators.corpus import length_histogram

    lengths = spark.createDataFrame([(7,)] * 5, "n_chars int")
    rows = length_histogram(lengths, "s", 3).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [5, 0, 0]


def test_labelled_csv_keeps_empty_texts(spark, tmp_path):
    from threadlens.schemas import TOXICITY_CORPUS_SCHEMA
    from threadlens.sources.labelled import read_labelled_csv

    (tmp_path / "x.csv").write_text('row_id,comment,label\n1,"",0\n2,,1\n3,a,\n')
    rows = read_labelled_csv(spark, str(tmp_path), TOXICITY_CORPUS_SCHEMA).orderBy("row_id").collect()
    assert [tuple(r) for r in rows] == [(1, "", 0), (2, None, 1), (3, "a", None)]


def test_scoring_tokens_keep_inner_symbols_only(spark):
    texts = {
        "  (don't) --stop-- it!!! ...": ["don't", "stop", "it"],
        "caf\u00e9\u2014bar, \u0663\u0665% a\u00a0b\u3000c": ["caf\u00e9\u2014bar", "\u0663\u0665", "a", "b", "c"],
        "?! ~ -": [],
        "a." * 100_000: ["a." * 99_999 + "a"],
    }
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", scoring_tokens("text").alias("tokens")).collect()
    assert {r["text"]: r["tokens"] for r in rows} == texts


def _python_stream_rule(text):
    """A plain restatement of the stream cleaning rule, to check the Spark expression against."""
    import re

    codes = [9, 10, 11, 12, 13, 32, 0x1C, 0x1D, 0x1E, 0x1F, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
             0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
    ws = "".join(map(chr, codes))
    text = re.sub("http[^" + re.escape(ws) + "]+", "", text)
    text = "".join(ch for ch in text if ord(ch) < 128)
    text = text.replace("\r", " ").replace("\n", " ")
    text = re.sub(r"@[A-Za-z0-9_]+", "", text)
    for literal in ("#", "RT", ":", '<a href="'):
        text = text.replace(literal, "")
    text = re.sub(r"\t+", " ", text)
    keep = set("@#$%^*()<>/|{}~:") | set(ws)
    text = "".join(ch if (ch.isascii() and (ch.isalnum() or ch == "_")) or ch in keep else " " for ch in text)
    return re.sub(" +", " ", text)



PIECES = list("aZ09_ @#:!?'\t\r\n e") + ["\u00e9", "\U0001F600", "\u00a0", "\u2003", "RT", "http://x.io/",
                                              "www.y.z", '<a href="']
TEXT = st.lists(st.sampled_from(PIECES), max_size=20).map("".join)


@settings(max_examples=25, deadline=None)
@given(st.lists(TEXT, min_size=1, max_size=6))
def test_cleaning_properties(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select("t", clean_stream_text("t").alias("s"), clean_training_text("t").alias("c")).collect()
    for r in rows:
        assert r.s == _python_stream_rule(r.t)
        assert r.s.isascii() and r.c.isascii()
        assert r.c == r.c.lower() and "\n" not in r.c and "  " not in r.c
