"""Byte-pair encoding against the tiktoken library, exact round trips, and edits against encoding anew."""

from __future__ import annotations

import os
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from threadlens.llm.byte_pairs import SPLIT_PATTERN, BytePairs, EditableEncoding, encode_documents, read_ranks

# Made-up pieces that meet the borders of the split pattern and of the vocabulary.
PIECES = ["'", "'r", "e", "'ll", " ", "  ", "\n", "\t ", "a", "ing", " the", "über", "12", "3456", "--", "…", "é", "日本", "🙂", " ", "zzzz", "<|endoftext|>"]
TEXT = st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=14).map("".join)


def vocabulary_file() -> bytes:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(read_ranks(vocabulary_file()))


@pytest.fixture(scope="module")
def library(pairs):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})


def test_encoding_matches_the_library(pairs, library):
    @settings(max_examples=600, deadline=None)
    @given(TEXT)
    def check(text):
        assert pairs.encode(text) == library.encode_ordinary(text)
        assert pairs.decode(pairs.encode(text)) == text.encode()
    check()
    long = "".join(random.Random(1).choices("abcdeinrst", k=30_000))
    assert pairs.encode(long) == library.encode_ordinary(long)


def test_every_prefix_is_read_from_one_table(pairs):
    word = "Donaudampfschifffahrtsgesellschaftskapitän".encode()
    last = pairs.last_tokens(word)
    for end in range(len(word) + 1):
        assert pairs.read_back(last[:end]) == [pairs.ranks[part] for part in pairs._merged(word[:end])]


def test_edits_match_encoding_anew(pairs):
    @settings(max_examples=400, deadline=None)
    @given(TEXT, st.lists(st.tuples(st.floats(0, 1), st.integers(0, 5), TEXT), max_size=4))
    def check(text, edits):
        encoding = EditableEncoding(pairs, text)
        for where, removed, new in edits:
            start = int(where * len(text))
            text = text[:start] + new + text[start + removed :]
            encoding.replace(start, min(start + removed, len(encoding.text)), new)
            assert encoding.text == text and encoding.ids == pairs.encode(text)
        encoding.append("'re")
        assert encoding.ids == pairs.encode(text + "'re")
    check()


def test_an_edit_encodes_only_what_is_near(pairs):
    encoding = EditableEncoding(pairs, "some words " * 10_000)
    assert encoding.replace(50_000, 50_001, "x") < 30


def test_documents_round_trip(spark, library):
    rows = [(1, "Some text's here", "x"), (1, "Some text's here", "x"), (2, None, "x"), (3, "", "x"), (None, " \n a", None), (4, "x" * 20_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    out = encode_documents(docs, vocabulary_file(), decoded=True).collect()
    want = [(i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t, _ in rows]
    key = lambda row: (row[0] or 0, row[2])
    assert sorted([(r.doc_id, r.ids, bytes(r.decoded)) for r in out], key=key) == sorted(want, key=key)
    assert encode_documents(docs.limit(0), vocabulary_file()).count() == 0
