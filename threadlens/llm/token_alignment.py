"""How two tokenizers cut the same texts, and which of their tokens go together.

Wherever a token of each ends at the same byte, the text is cut into groups;
tokens of one group are linked.  Equal texts are brought together first, so
each distinct text is tokenised and aligned once, and what it shows counts as
often as the text comes.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from threadlens.llm.byte_pairs import SPLIT_PATTERN, BytePairs
from threadlens.llm.storage import small_side, stored

# Characters whose tokens a task holds at a time.
CHARS_AT_ONCE = 200_000
# The library's split overflows its stack on white space of millions of characters; texts with this much go another way.
_LONG_SPACE = re.compile(r"\s{10000}")
_BYTE_PIECE = re.compile(r"<0x([0-9A-F]{2})>")


def byte_characters() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: visible Latin-1 characters stand for themselves,
    the other bytes, in order, for the characters from U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


def _byte_level(vocabulary: bytes) -> tuple[Callable[[str], list[int]], list[bytes]]:
    """The byte-level encoder, and the bytes of its tokens by id.  Strings of special tokens are plain text to it."""
    content, known = json.loads(vocabulary), byte_characters()
    special = {token["content"] for token in content["added_tokens"]}
    ranks = {bytes(known[c] for c in entry): number for entry, number in content["model"]["vocab"].items() if entry not in special}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, number in ranks.items():
        tokens[number] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    return lambda text: BytePairs(ranks).encode(text) if _LONG_SPACE.search(text) else encoding.encode_ordinary(text), tokens


def _pieces(model: bytes):
    """The piece tokenizer, and the bytes of its tokens by id."""
    tokenizer = SentencePieceProcessor(model_proto=model)
    tokens = []
    for number in range(tokenizer.get_piece_size()):
        piece = tokenizer.id_to_piece(number)
        byte = _BYTE_PIECE.fullmatch(piece)
        tokens.append(bytes([int(byte[1], 16)]) if byte else piece.replace("▁", " ").encode())
    return tokenizer, tokens


def _linked(groups_a: np.ndarray, a: np.ndarray, groups_b: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct pairs of ids that share a group, each as one number, and how often tokens of the pair do.

    Repeated ids of a group are counted before they are paired, so a long group of few ids stays small.
    """
    keys_a, times_a = np.unique(groups_a << 32 | a, return_counts=True)
    keys_b, times_b = np.unique(groups_b << 32 | b, return_counts=True)
    first = np.searchsorted(keys_b, keys_a >> 32 << 32)
    partners = np.searchsorted(keys_b, (keys_a >> 32) + 1 << 32) - first
    left = np.repeat(np.arange(len(keys_a)), partners)
    right = np.arange(len(left)) - np.repeat(np.cumsum(partners) - partners, partners) + first[left]
    pairs = (keys_a[left] & 0xFFFFFFFF) << 32 | (keys_b[right] & 0xFFFFFFFF)
    distinct, at = np.unique(pairs, return_inverse=True)
    return distinct, np.bincount(at, times_a[left] * times_b[right], len(distinct)).astype(np.int64)


def _written(ends: np.ndarray, borders: np.ndarray, ids: list[int], names: list[str]) -> list[str]:
    """The ids of each group, joined by commas."""
    cuts = np.searchsorted(ends, borders, side="right").tolist()
    written = [names[i] for i in ids]
    if len(cuts) == len(ids):
        return written
    return [written[start] if end == start + 1 else ",".join(written[start:end]) for start, end in zip([0, *cuts], cuts)]


def _aligned(batches: Iterator[pd.DataFrame], vocabulary: bytes, model: bytes) -> Iterator[pd.DataFrame]:
    (one, tokens_a), (other, tokens_b) = _byte_level(vocabulary), _pieces(model)
    sizes_a, sizes_b = (np.array([len(t) for t in tokens]) for tokens in (tokens_a, tokens_b))
    names = [str(number) for number in range(max(len(tokens_a), len(tokens_b)))]
    nothing = np.empty(0, dtype=np.int64)

    def align(text: str, a: list[int], b: list[int]) -> tuple:
        whole = (" " + text).encode("utf-8", "replace")
        if not text or any(b"".join(map(tokens.__getitem__, ids)) != whole for tokens, ids in ((tokens_a, a), (tokens_b, b))):
            return 0, 0, 0, "", nothing, nothing
        ids_a, ids_b = np.array(a, dtype=np.int64), np.array(b, dtype=np.int64)
        ends_a, ends_b = sizes_a[ids_a].cumsum(), sizes_b[ids_b].cumsum()
        borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
        groups = ";".join(map("|".join, zip(_written(ends_a, borders, a, names), _written(ends_b, borders, b, names))))
        return len(a), len(b), len(borders), groups, *_linked(
            np.searchsorted(borders, ends_a), ids_a, np.searchsorted(borders, ends_b), ids_b)

    for batch in batches:
        ends = batch["_text"].str.len().cumsum() // CHARS_AT_ONCE
        for _, part in batch.groupby(ends, sort=False):
            texts = part["_text"].tolist()
            rows = [align(text, one(" " + text), b) for text, b in zip(texts, other.encode(texts, num_threads=1))]
            out = pd.DataFrame(rows, columns=["n_a", "n_b", "n_groups", "groups", "pairs", "times"])
            yield out.assign(copies=part["copies"].to_numpy(), text_key=part["text_key"].to_numpy())


def text_key(text: Column) -> Column:
    """What stands for a text where documents are joined with its measures; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def align_texts(docs: DataFrame, vocabulary: bytes, model: bytes, *, text_column: str = "text") -> DataFrame:
    """Tokenise and align every distinct text once.

    ``vocabulary`` is the content of a byte-level vocabulary file (A), whose ids
    follow the order of its merges; ``model`` is that of a piece model (B),
    which puts a space before each text, so A gets one too.

    Returns a row per distinct text: ``text_key``, ``copies``, the tokens
    ``n_a`` and ``n_b``, ``n_groups``, ``groups`` (``a1,a2|b1;a3|b2,b3``, by
    ids), ``pairs`` (linked ids, A's in the upper half of the number) and
    ``times``, the links of each pair.  A text has no tokens if it is null or
    empty, or if a tokenizer does not give its very bytes back.  A text is held
    whole in one task, however long.
    """
    texts = docs.groupBy(F.coalesce(F.col(text_column), F.lit("")).alias("_text")).agg(F.count("*").alias("copies"))
    files = docs.sparkSession.sparkContext.broadcast((vocabulary, model))
    return texts.select("_text", "copies", text_key(F.col("_text")).alias("text_key")).mapInPandas(
        lambda batches: _aligned(batches, *files.value),
        "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>, copies long, text_key binary")


def count_pairs(aligned: DataFrame) -> DataFrame:
    """For each linked pair of ids the ``documents`` that link it, and whether no partner of its A id has more (``best``)."""
    counts = aligned.select("copies", F.explode("pairs").alias("pair")).groupBy("pair").agg(F.sum("copies").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.shiftright("pair", 32)))
    return counts.select("pair", "documents", (F.col("documents") == most).alias("best"))


def link_agreement(docs: DataFrame, aligned: DataFrame, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Measure every document's links by how common they are in the corpus.

    ``aligned`` is the stored result of ``align_texts`` for ``docs``; its other
    columns come along.  Returns one row per input row: the id, ``n_links``,
    ``n_best`` (links whose pair is the most common of its A id, ties included)
    and ``count_sum`` (documents of the pair, summed over the links).
    """
    pairs = small_side(stored(count_pairs(aligned), "token-pairs"))
    links = aligned.select("text_key", F.explode(F.arrays_zip("pairs", "times")).alias("_link")).select(
        "text_key", F.col("_link.pairs").alias("pair"), F.col("_link.times").alias("_times"))
    scores = links.join(pairs, "pair").groupBy("text_key").agg(
        F.sum("_times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("_times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("_times") * F.col("documents")).alias("count_sum"))
    measured = stored(aligned.drop("pairs", "times", "copies").join(scores, "text_key", "left")
                      .na.fill(0, ["n_links", "n_best", "count_sum"]), "text-measures")
    keyed = docs.select(F.col(id_column), text_key(F.col(text_column)).alias("text_key"))
    return keyed.join(measured, "text_key").drop("text_key")
