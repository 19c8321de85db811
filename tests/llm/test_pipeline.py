"""The corpus pipeline from end to end on a small made-up corpus with repeated rows and rows without an id."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline

# Made-up languages: each has letters of its own.
LETTERS = {"aa": "abcdefg", "zz": "tuvwxyz"}


def invented(lang: str, seed: int, words: int = 60) -> str:
    chance = random.Random(f"{lang}{seed}")
    return " ".join("".join(chance.choices(LETTERS[lang], k=5)) for _ in range(words))


def test_no_row_is_lost_or_doubled(spark, tmp_path):
    plain = [(i, invented(lang, i), lang, "web") for i in range(40) for lang in [("aa", "zz")[i % 2]]]
    without_id = [(None, invented("aa", 100 + i), "aa", "web") for i in range(3)]
    near = plain[0][1].rsplit(" ", 1)[0] + " gagag"
    leaked = (60, invented("zz", 200), "zz", "web")
    odd = [plain[4], (50, plain[6][1].upper(), "aa", "web"), (51, near, "aa", "web"), leaked, (61, None, None, None), (62, "12 34", "aa", "web")]
    docs = spark.createDataFrame(plain + without_id + odd, "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(leaked[1].split()[10:40]))], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet"))

    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts = Counter(r.text.lower() for r in kept)
    assert max(texts.values()) == 1
    versions = {plain[0][1], near}
    assert set(texts) - versions == {r[1] for r in plain[1:] + without_id} and len(set(texts) & versions) == 1
    assert all(r.taken == r.size == 60 for r in kept)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
