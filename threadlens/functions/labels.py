"""Label mapping for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TOXIC_LABEL = "LABEL_1"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sentiment_class(c) -> Column:
    """Sign of a numeric tone label: -1, 0 or 1 (``-0.0`` counts as 0); null stays null."""
    c = _col(c)
    return (F.when(c < 0, F.lit(-1)).when(c > 0, F.lit(1)).when(c == 0, F.lit(0))
            .otherwise(F.lit(None).cast("int")))


def class_index(c) -> Column:
    """Sentiment class shifted to 0, 1, 2."""
    return sentiment_class(c) + F.lit(1)


def top_label(scores) -> Column:
    """Winning label of an ``array<struct<label, score>>``: highest score, first on ties.

    Null or empty arrays give null.
    """
    scores = _col(scores)
    best = F.array_max(F.transform(scores, lambda s: s["score"]))
    winners = F.filter(scores, lambda s: s["score"] == best)
    return F.get(winners, 0)["label"]


def is_toxic_label(label) -> Column:
    """True when the winning label is the toxic one."""
    return _col(label) == F.lit(TOXIC_LABEL)
