"""Personal data in texts: fixed patterns, and a conditional random field for what they miss.

The patterns find e-mail addresses, IP addresses, card and phone numbers.  The
field learns from them, on a small labelled table, which word shapes in which
company are personal data, and marks such tokens where no pattern applies.  A
token without a digit or an at sign is never marked, so texts are decoded
only around those that have one, with the same result as decoding them whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.span_crf import BEGIN, INSIDE, SpanCrf, features
from threadlens.llm.storage import small_side, stored

KINDS = ("email", "ip", "card", "phone", "other")
# Labelled documents that the field is trained on.
EXAMPLES = 2000

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_MARKED = re.compile(r"[0-9@]")
_SPACE = re.compile(r"\s")
_EDGES = "\"'()[]{}<>,;:!?.*#$%&"

Span = tuple[int, str, int]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right.  Each at sign is tried with all that may stand before it."""
    done, sign = 0, text.find("@")
    while sign >= 0:
        start = sign
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, sign + 1) if start < sign else None
        done = domain.end() if domain else sign + 1
        if domain:
            yield start, done
        sign = text.find("@", done)


def _luhn(digits: str) -> bool:
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def pattern_spans(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """Spans of the fixed patterns, and the places that look like one but fail its check."""
    found: list[Span] = [(start, "email", end) for start, end in _emails(text)]
    failed = []
    for kind, pattern in (("ip", _IP), ("card", _CARD), ("phone", _PHONE)):
        for match in pattern.finditer(text):
            digits = _NOT_DIGIT.sub("", match[0])
            if kind == "ip":
                right = all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split("."))
            elif kind == "card":
                right = 14 <= len(digits) <= 19 and _luhn(digits)
            else:
                right = 10 <= len(digits) <= 15
            if right:
                found.append((match.start(), kind, match.end()))
            elif kind == "ip" or len(digits) > 12:
                failed.append((match.start(), match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1]))), failed


def _chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of neighbouring tokens that have a digit or an at sign."""
    runs: list[list[tuple[int, int]]] = []
    end, mark = -1, _MARKED.search(text)
    while mark:
        start = mark.start()
        while start > max(end, 0) and not text[start - 1].isspace():
            start -= 1
        joined = end >= 0 and not text[end:start].strip()
        stop = _SPACE.search(text, mark.start())
        end = stop.start() if stop else len(text)
        if joined:
            runs[-1].append((start, end))
        else:
            runs.append([(start, end)])
        mark = _MARKED.search(text, end)
    return runs


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Chains of the texts with their labels, as the patterns see them."""
    for batch in batches:
        out: dict[str, list] = {"tokens": [], "labels": []}
        for text in batch["_text"]:
            spans = [(start, end) for start, _, end in pattern_spans(text)[0]]
            for chain in _chains(text):
                within = [next((i for i, (a, b) in enumerate(spans) if a < token[1] and token[0] < b), -1) for token in chain]
                out["tokens"].append([text[start:end][:200] for start, end in chain])
                out["labels"].append([0 if w < 0 else INSIDE if i and within[i - 1] == w else BEGIN for i, w in enumerate(within)])
        yield pd.DataFrame(out)


def train_pii_model(docs: DataFrame, *, examples: int = EXAMPLES, id_column: str = "doc_id", text_column: str = "text") -> SpanCrf:
    """Train the field on at most ``examples`` documents with a digit or an at sign, labelled by the patterns.

    Texts of 10,000 characters or more teach nothing, and of a token only the
    first 200 characters are learned from.  Rows without an id are passed over;
    of a repeated id one row counts.
    """
    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).filter(
        F.col("_id").isNotNull() & (F.length("_text") < 10_000) & F.col("_text").rlike("[0-9@]"))
    order = [F.xxhash64(F.lit(9), "_id"), F.col("_id")]
    # Only ids are ranked in one task; the texts join them where they lie.
    chosen = stored(rows.select("_id").distinct().orderBy(*order).limit(examples), "personal-data-examples")
    picked = rows.join(small_side(chosen), "_id").groupBy("_id").agg(F.min("_text").alias("_text")).orderBy(*order)
    chains = picked.select("_text").mapInPandas(_labelled, "tokens array<string>, labels array<int>").collect()
    if not chains:
        return SpanCrf()
    return SpanCrf().fit(np.concatenate([features(c["tokens"]) for c in chains]),
                         np.concatenate([c["labels"] for c in chains]), np.array([len(c["tokens"]) for c in chains]))


def _added(texts: list[str], known: list[tuple[list[Span], list[tuple[int, int]]]], model: SpanCrf) -> list[list[Span]]:
    """What the field marks beyond the patterns, for a batch of texts at once."""
    chains = [(i, chain) for i, text in enumerate(texts) for chain in _chains(text)]
    added: list[list[Span]] = [[] for _ in texts]
    if not chains:
        return added
    rows = np.concatenate([features([texts[i][start:end] for start, end in chain]) for i, chain in chains])
    labels = iter(model.decode(rows, np.array([len(chain) for _, chain in chains])).tolist())
    for i, chain in chains:
        marked: list[list[int]] = []
        for (start, end), label in zip(chain, labels):
            if label == BEGIN:
                marked.append([start, end])
            elif label == INSIDE:
                marked[-1][1] = end
        taken = bytearray(len(texts[i]) if marked else 0)
        for start, end in [(start, end) for start, _, end in known[i][0]] + known[i][1] if marked else ():
            taken[start:end] = b"\1" * (end - start)
        for start, end in marked:
            inner = texts[i][start:end]
            start += len(inner) - len(inner.lstrip(_EDGES))
            end -= len(inner) - len(inner.rstrip(_EDGES))
            if start < end and not any(taken[start:end]):
                added[i].append((start, "other", end))
    return added


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame, model: SpanCrf, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data in every whole text.

    Returns one row per input row: the id, a count for each pattern's kind,
    ``n_other`` (marked by the field alone), ``base_spans`` (of the patterns)
    and ``spans`` (all), each written ``kind:start:end`` in code points, by
    start, joined by commas.  Null and empty texts have none.  The field adds
    nothing where a pattern matched, nor where one failed its check.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model.weights, model.moves))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        crf = SpanCrf(*(part.copy() for part in shared.value))
        for batch in batches:
            texts = [text if text and _MARKED.search(text) else "" for text in batch["_text"]]
            known = [pattern_spans(text) if text else ([], []) for text in texts]
            more = _added(texts, known, crf)
            every = [sorted(base + extra, key=lambda s: (s[0], KINDS.index(s[1]))) for (base, _), extra in zip(known, more)]
            out = {"_id": batch["_id"]}
            for kind in KINDS:
                out[f"n_{kind}"] = [sum(span[1] == kind for span in spans) for spans in every]
            out["base_spans"] = [_joined(base) for base, _ in known]
            out["spans"] = [_joined(spans) for spans in every]
            yield pd.DataFrame(out)

    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInPandas(find, f"_id {rows.schema['_id'].dataType.simpleString()}, {counts}, base_spans string, spans string") \
               .withColumnRenamed("_id", id_column)
