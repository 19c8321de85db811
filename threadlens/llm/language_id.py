"""Language identification by averaged subword embeddings.

A text is the mean of the embeddings of its hashed byte n-grams; a linear
softmax over that mean gives the language.  Both are trained together by
stochastic gradient descent on a bounded sample of labelled documents.  The
scores are calibrated on documents kept out of training, which also set the
score below which a prediction is rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.storage import small_side, stored

UNDETERMINED = "und"
BUCKETS = 1 << 16
DIMENSIONS = 16
GRAMS = (3, 4)
# Labelled documents per language that training looks at.
EXAMPLES_PER_LANGUAGE = 600
# Bytes of a text that are embedded at a time.
CHUNK = 1 << 16

_LETTER = re.compile(r"[^\W\d_]")
# ASCII characters other than letters separate words.
_SEPARATED = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass
class LanguageModel:
    languages: list[str]
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, mean: np.ndarray) -> np.ndarray:
        scores = (mean @ self.weights + self.bias) / self.temperature
        shares = np.exp(scores - scores.max())
        return shares / shares.sum()


def _gram_chunks(text: str | None) -> Iterator[np.ndarray]:
    """Buckets of all byte n-grams of a text; nothing for a text without a letter."""
    if not text or not _LETTER.search(text):
        return
    raw = b" " + text.lower().encode("utf-8", "replace").translate(_SEPARATED) + b" "
    codes = np.frombuffer(raw, dtype=np.uint8).astype(np.uint32)
    for start in range(0, len(codes), CHUNK):
        part = codes[start : start + CHUNK + max(GRAMS) - 1]
        for n in GRAMS:
            # Grams that start in the overlap belong to the next chunk.
            count = min(len(part) - n + 1, CHUNK)
            if count > 0:
                key = np.full(count, n, dtype=np.uint32)
                for i in range(n):
                    key = (key ^ part[i : i + count]) * np.uint32(16777619)
                yield (key ^ (key >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        buckets, shares = [], []
        for text in batch["_text"]:
            counts = np.zeros(BUCKETS, dtype=np.int64)
            for grams in _gram_chunks(text):
                counts += np.bincount(grams, minlength=BUCKETS)
            used = np.flatnonzero(counts)
            buckets.append(used.astype(np.uint16).tobytes())
            shares.append((counts[used] / max(1, counts.sum())).astype(np.float32).tobytes())
        yield pd.DataFrame({"_lang": batch["_lang"], "_buckets": buckets, "_shares": shares})


def _sample(labelled: DataFrame, per_language: int, id_column: str, text_column: str, lang_column: str) -> DataFrame:
    """Up to ``per_language`` documents of each language, the same in every run, as n-gram shares.

    The shares travel as plain bytes: six for each n-gram, at most BUCKETS of them, however long the text.
    """
    rows = labelled.filter(F.col(lang_column).isNotNull() & F.col(id_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.col(lang_column).alias("_lang"), F.col(text_column).alias("_text"))
    order = Window.partitionBy("_lang").orderBy(F.xxhash64(F.lit(5), "_id"), "_id")
    chosen = rows.filter(F.col("_text").rlike(r"\p{L}")).select("_id", "_lang").withColumn("_n", F.row_number().over(order)) \
                 .filter(F.col("_n") <= per_language).select("_id").distinct()
    picked = rows.join(small_side(stored(chosen, "language-examples")), "_id")
    return picked.mapInPandas(_counted, "_lang string, _buckets binary, _shares binary")


def train_language_model(labelled: DataFrame, *, per_language: int = EXAMPLES_PER_LANGUAGE, epochs: int = 6,
                         rate: float = 0.5, rejected_share: float = 0.001, seed: int = 3, id_column: str = "doc_id",
                         text_column: str = "text", lang_column: str = "lang") -> LanguageModel:
    """Train on at most ``per_language`` documents of each label in ``lang_column``.

    Every fifth example is kept out of training.  Those set the temperature
    that makes scores match the share of right answers, and the threshold that
    ``rejected_share`` of them fall below.  Rows without a label, id or letter
    teach nothing; without any example the model knows no language.
    """
    rows = _sample(labelled, per_language, id_column, text_column, lang_column).collect()
    rows.sort(key=lambda r: (r["_lang"], bytes(r["_buckets"]), bytes(r["_shares"])))
    languages = sorted({r["_lang"] for r in rows})
    random = np.random.default_rng(seed)
    model = LanguageModel(languages, random.normal(0, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS)).astype(np.float32),
                          np.zeros((DIMENSIONS, len(languages)), dtype=np.float32),
                          np.zeros(len(languages), dtype=np.float32))
    if not languages:
        return model
    examples = [(np.frombuffer(r["_buckets"], dtype=np.uint16), np.frombuffer(r["_shares"], dtype=np.float32),
                 languages.index(r["_lang"])) for r in rows]
    random.shuffle(examples)
    kept_out, taught = examples[::5], [x for i, x in enumerate(examples) if i % 5] or examples

    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in random.permutation(len(taught)):
            buckets, shares, language = taught[i]
            mean = shares @ model.embeddings[buckets]
            error = -model.probabilities(mean)
            error[language] += 1
            back = model.weights @ error
            model.weights += step * np.outer(mean, error)
            model.bias += 0.1 * step * error
            # Shares are small; scaled up, frequent n-grams move by about the whole step.
            model.embeddings[buckets] += step * np.outer(shares * 100, back)

    means = [(shares @ model.embeddings[buckets], language) for buckets, shares, language in kept_out]

    def surprise(temperature: float) -> float:
        model.temperature = temperature
        return -sum(np.log(max(1e-12, model.probabilities(mean)[language])) for mean, language in means)

    model.temperature = min(np.geomspace(0.25, 8, 16), key=surprise)
    scores = [model.probabilities(mean).max() for mean, _ in means]
    model.threshold = float(min(0.5, np.quantile(scores, rejected_share)))
    return model


def identify_language(docs: DataFrame, model: LanguageModel, *, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """The language of every whole text.

    Returns one row per input row: the id, ``lang_pred``, ``score`` (0 to 1)
    and ``accepted``.  A text that is null or has no letter is ``und`` with
    score 0 and rejected, as is every text if the model knows no language.
    Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = LanguageModel(**shared.value)
        for batch in batches:
            found = []
            for text in batch["_text"]:
                total, count = np.zeros(DIMENSIONS), 0
                for grams in _gram_chunks(text) if known.languages else ():
                    total += known.embeddings[grams].sum(axis=0)
                    count += len(grams)
                if not count:
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                shares = known.probabilities(total / count)
                best = int(shares.argmax())
                found.append((known.languages[best], float(shares[best]), bool(shares[best] >= known.threshold)))
            yield pd.concat([batch[["_id"]].reset_index(drop=True),
                             pd.DataFrame(found, columns=["lang_pred", "score", "accepted"])], axis=1)

    rows = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    return rows.mapInPandas(predict, f"_id {id_type}, lang_pred string, score double, accepted boolean") \
               .withColumnRenamed("_id", id_column)
