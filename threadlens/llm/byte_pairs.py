"""Byte-level BPE by prefix dynamic programming: encoding, decoding, appends and edits.

An encoding is valid exactly if each token may follow the one before it.  So
every prefix of a piece of text has one valid last token, and the table of
these tokens holds the encodings of all prefixes at once: the one of the whole
piece is read from its end.  More text extends the table without touching what
is there, and after an edit only the pieces around it are encoded again.
"""

from __future__ import annotations

import base64
import sys
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Contractions, words, numbers, signs and white space; no token spans two pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# How far behind a piece's end the split may look: "'re" is told from "'r" at its third character.
LOOK_AHEAD = 2
# Stands for the rank of bytes that are no token.
NO_TOKEN = 1 << 62
# Pieces, and pairs of tokens, that a task remembers; longer pieces are encoded anew each time.
REMEMBERED = 1 << 19
LONGEST_REMEMBERED = 64
# Texts that a task returns at a time.
ROWS_AT_ONCE = 500


def read_ranks(content: bytes) -> dict[bytes, int]:
    """The tokens and ranks of a ``.tiktoken`` vocabulary file."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class BytePairs:
    """A vocabulary of byte pairs that were merged in the order of their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern)
        self._longest = max(map(len, ranks))
        # Finds all tokens in a piece at once; bytes are written as the characters of the same numbers.
        self._finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self._finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self._finder.make_automaton()
        self._follows: dict[tuple[int, int], bool] = {}
        self._pieces: dict[str, Sequence[int]] = {}

    def _merged(self, piece: bytes) -> list[bytes]:
        """The definition of the encoding: merge the pair of lowest rank until none is left.  For a few bytes."""
        rank = self.ranks.get
        cuts = list(range(len(piece) + 1))
        pairs = [rank(piece[i : i + 2], NO_TOKEN) for i in cuts[:-2]]
        while pairs and (lowest := min(pairs)) < NO_TOKEN:
            at = pairs.index(lowest)
            del pairs[at], cuts[at + 1]
            for near in (at - 1, at):
                if 0 <= near < len(pairs):
                    pairs[near] = rank(piece[cuts[near] : cuts[near + 2]], NO_TOKEN)
        return [piece[start:end] for start, end in zip(cuts, cuts[1:])]

    def may_follow(self, before: int, token: int) -> bool:
        """Whether an encoding can have ``token`` after ``before``, or first if that is -1."""
        known = self._follows.get((before, token))
        if known is None:
            parts = [self.tokens[t] for t in (before, token) if t >= 0]
            whole = b"".join(parts)
            # Two neighbours that are a token together would have been merged.
            known = (len(parts) == 1 or whole not in self.ranks) and self._merged(whole) == parts
            if len(self._follows) >= REMEMBERED:
                self._follows.clear()
            self._follows[before, token] = known
        return known

    def last_tokens(self, piece: bytes, known: list[int] | None = None) -> list[int]:
        """The last token of every prefix of ``piece``; ``known`` holds those of its first prefixes."""
        last = [-1, *(known or ())]  # nothing stands before the first token
        due, follows = len(last) - 1, self._follows
        for at, (token, length) in self._finder.iter(piece.decode("latin-1"), max(0, due + 1 - self._longest)):
            if at == due:  # else this prefix has its token
                before = last[at + 1 - length]
                fits = follows.get((before, token))
                if fits or fits is None and self.may_follow(before, token):
                    last.append(token)
                    due += 1
        return last[1:]

    def read_back(self, last: list[int]) -> list[int]:
        """The encoding that a table of last tokens holds for its longest prefix."""
        end, found, tokens = len(last), [], self.tokens
        while end:
            token = last[end - 1]
            found.append(token)
            end -= len(tokens[token])
        return found[::-1]

    def encode_piece(self, piece: str) -> Sequence[int]:
        """The tokens of one match of the split pattern; a piece that is a token stays whole."""
        found = self._pieces.get(piece)
        if found is None:
            raw = piece.encode("utf-8", "replace")
            found = [self.ranks[raw]] if raw in self.ranks else self.read_back(self.last_tokens(raw))
            if len(piece) <= LONGEST_REMEMBERED:
                if len(self._pieces) >= REMEMBERED:
                    self._pieces.clear()
                self._pieces[piece] = found = tuple(found)
        return found

    def encode(self, text: str) -> list[int]:
        ids: list[int] = []
        for piece in self.split.findall(text):
            ids += self.encode_piece(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _of_this_process(vocabulary: bytes) -> BytePairs:
    """The vocabulary with all that earlier tasks have learnt.

    Spark's worker processes outlive their tasks, while the functions sent to them do not; so it is kept with ``sys``.
    """
    kept = vars(sys).setdefault("_byte_pairs", {})
    if vocabulary not in kept:
        kept.clear()
        kept[vocabulary] = BytePairs(read_ranks(vocabulary))
    return kept[vocabulary]


class EditableEncoding:
    """A text that stays encoded while it is appended to and edited."""

    def __init__(self, vocabulary: BytePairs, text: str = ""):
        self.vocabulary = vocabulary
        self.text = ""
        # For each piece: where it starts, its bytes, and the last token of each prefix.
        self._starts: list[int] = []
        self._raw: list[bytes] = []
        self._last: list[list[int]] = []
        self.replace(0, 0, text)

    def append(self, more: str) -> None:
        self.replace(len(self.text), len(self.text), more)

    def replace(self, start: int, end: int, new: str) -> int:
        """Put ``new`` in the place of the characters from ``start`` to ``end``; returns how many bytes were encoded anew."""
        grown = len(new) - (end - start)
        text = self.text[:start] + new + self.text[end:]
        # Pieces that end well before the edit stay.  A piece depends on the text from its start on only, so
        # from the first old border behind the edit that is a border again, everything is as it was.
        kept = max(0, bisect_right(self._starts, start - LOOK_AHEAD) - 1)
        behind = {at + grown: i for i, at in enumerate(self._starts) if at >= end}
        at = self._starts[kept] if kept < len(self._starts) else 0
        starts, raws, lasts, encoded, rest = [], [], [], 0, len(self._starts)
        for piece in self.vocabulary.split.finditer(text, at):
            if piece.start() in behind:
                rest = behind[piece.start()]
                break
            raw, known = piece[0].encode("utf-8", "replace"), []
            same = kept + len(starts)
            if same < len(self._starts) and self._starts[same] == piece.start():
                alike = next((i for i, (a, b) in enumerate(zip(raw, self._raw[same])) if a != b), min(len(raw), len(self._raw[same])))
                known = self._last[same][:alike]
            starts.append(piece.start())
            raws.append(raw)
            lasts.append(self.vocabulary.last_tokens(raw, known))
            encoded += len(raw) - len(known)
        self._starts = self._starts[:kept] + starts + [at + grown for at in self._starts[rest:]]
        self._raw[kept:rest] = raws
        self._last[kept:rest] = lasts
        self.text = text
        return encoded

    @property
    def ids(self) -> list[int]:
        ranks = self.vocabulary.ranks
        return [token for raw, last in zip(self._raw, self._last)
                for token in ([ranks[raw]] if raw in ranks else self.vocabulary.read_back(last))]


def encode_documents(docs: DataFrame, vocabulary: bytes, *, decoded: bool = False, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """Encode every whole text by the vocabulary file with this content, without special tokens.

    Returns one row per input row: the id and ``ids``; with ``decoded`` also the
    bytes that those ids stand for.  Null and empty texts have no tokens.
    However long a text is, the time grows with its length, also where it is
    one long word; it is held whole in one task.  Repeated rows are encoded
    each; other columns are not looked at.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = _of_this_process(content.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[start : start + ROWS_AT_ONCE]
                ids = [pairs.encode(text or "") for text in part["_text"]]
                out = {"_id": part["_id"], "ids": [np.array(found, dtype=np.int32) for found in ids]}
                yield pd.DataFrame(out | ({"decoded": [pairs.decode(found) for found in ids]} if decoded else {}))

    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    schema = f"_id {rows.schema['_id'].dataType.simpleString()}, ids array<int>" + (", decoded binary" if decoded else "")
    return rows.mapInPandas(encode, schema).withColumnRenamed("_id", id_column)
