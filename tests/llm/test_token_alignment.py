"""Aligned tokenizers against a plain count over all texts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from threadlens.llm.storage import stored
from threadlens.llm.token_alignment import align_texts, byte_characters, link_agreement


def files() -> tuple[bytes, bytes]:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return tuple(open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_groups(text, one, other):
    """Groups of token ids, found by walking both token lists."""
    known = byte_characters()
    a = [(i, len(bytes(known[c] for c in one.id_to_token(i)))) for i in one.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in other.encode(text):
        piece = other.id_to_piece(i)
        b.append((i, 1 if other.is_byte(i) else len(piece.replace("▁", " ").encode())))
    if not text or "▁" in text or sum(n for _, n in a) != sum(n for _, n in b):
        return []
    groups, at_a, at_b, in_a, in_b = [], 0, 0, [], []
    while a or b:
        if at_a <= at_b:
            i, n = a.pop(0)
            in_a.append(i)
            at_a += n
        else:
            i, n = b.pop(0)
            in_b.append(i)
            at_b += n
        if at_a == at_b:
            groups.append((in_a, in_b))
            in_a, in_b = [], []
    return groups


def test_matches_a_plain_count(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    vocabulary, model = files()
    one, other = Tokenizer.from_str(vocabulary.decode()), SentencePieceProcessor(model_proto=model)
    one.encode_special_tokens = True
    texts = ["Some unremarkable words", "Some unremarkable words", "some other words, 12345 of them", "Übergrößenträger  x\n\ty 🙂", None, "", "a▁b",
             "<|endoftext|> <s> words", " ", "zzzz " * 50, "日本語の文", "Some words", f"a{' ' * 300_000}b"]
    groups = [plain_groups(t or "", one, other) for t in texts]
    counts = Counter(pair for found in groups for pair in {(a, b) for left, right in found for a in left for b in right})
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(None, "Some words", "x")], "doc_id long, text string, copies string").filter("doc_id IS NOT NULL")
    got = {r.doc_id: r for r in link_agreement(docs, stored(align_texts(docs, vocabulary, model), "aligned")).collect()}
    assert len(got) == len(texts)
    for i, found in enumerate(groups):
        links = [(a, b) for left, right in found for a in left for b in right]
        want = (sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), len(links),
                sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links), ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in found))
        assert tuple(got[i][c] for c in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")) == want, texts[i]
    empty = docs.limit(0)
    assert link_agreement(empty, stored(align_texts(empty, vocabulary, model), "aligned")).count() == 0
