"""Tone scoring: golden values, ranges, and independence from partitioning."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from threadlens.operators.scoring import score_tone

LEXICON = [("good", "term", 2.0, 0.6, 0.5, None), ("bad", "term", -2.0, -0.6, 0.7, None),
           ("very", "booster", None, None, None, 1.3), ("kinda", "dampener", None, None, None, 0.5),
           ("not", "negator", None, None, None, None)]
LEX_SCHEMA = "term string, kind string, valence double, polarity double, subjectivity double, intensity double"

GOLDEN = [
    ("good", 0.4588, 0.6, 0.5),
    ("bad", -0.4588, -0.6, 0.7),
    ("very good", 0.5095, 0.78, 0.65),
    ("not good", -0.3570, -0.3, 0.5),
    ("GOOD day", 0.5766, 0.6, 0.5),
    ("good but bad", -0.4588, 0.0, 0.6),
    ("table", 0.0, 0.0, 0.0),
    ("", 0.0, 0.0, 0.0),
]


@pytest.fixture(scope="module")
def lexicon(spark):
    return spark.createDataFrame(LEXICON, LEX_SCHEMA)


def test_golden_scores(spark, lexicon):
    df = spark.createDataFrame([(i, t) for i, (t, *_rest) in enumerate(GOLDEN)] + [(99, None)], "k long, t string")
    got = {r.k: r for r in score_tone(df, "t", lexicon, ["k"]).collect()}
    for i, (_, compound, polarity, subjectivity) in enumerate(GOLDEN):
        assert got[i].compound == pytest.approx(compound, abs=1e-9)
        assert got[i].polarity == pytest.approx(polarity, abs=1e-9)
        assert got[i].subjectivity == pytest.approx(subjectivity, abs=1e-9)
    assert got[99].compound is None and got[99].polarity is None and got[99].subjectivity is None


def test_exclamations_and_dampeners(spark, lexicon):
    df = spark.createDataFrame([(1, "good!!"), (2, "good!!!!!!"), (3, "kinda good"), (4, "!!!")], "k long, t string")
    got = {r.k: r for r in score_tone(df, "t", lexicon, ["k"]).collect()}
    s = 2.0 + 2 * 0.292
    assert got[1].compound == pytest.approx(round(s / (s * s + 15) ** 0.5, 4))
    s = 2.0 + 4 * 0.292
    assert got[2].compound == pytest.approx(round(s / (s * s + 15) ** 0.5, 4))
    s = 2.0 - 0.293
    assert got[3].compound == pytest.approx(round(s / (s * s + 15) ** 0.5, 4))
    assert got[3].polarity == pytest.approx(0.3)
    assert got[4].compound == 0.0


WORDS = ["good", "bad", "very", "kinda", "not", "but", "GOOD", "Bad!", "day", "x", "!!", "(good)"]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), max_size=12), min_size=1, max_size=8))
def test_scores_in_range_and_partition_independent(spark, lexicon, texts):
    rows = [(i, " ".join(t)) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k long, t string")
    a = sorted(score_tone(df, "t", lexicon, ["k"]).collect())
    b = sorted(score_tone(df.repartition(3), "t", lexicon, ["k"]).collect())
    assert a == b
    for r in a:
        assert -1.0 <= r.compound <= 1.0
        assert -1.0 <= r.polarity <= 1.0
        assert 0.0 <= r.subjectivity <= 1.0
