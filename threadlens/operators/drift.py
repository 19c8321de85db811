"""How far the words of new texts have moved from those that a model learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vocabulary_drift(texts: DataFrame, known: DataFrame) -> DataFrame:
    """A row per day: its texts and words, the share of unknown words, and ``drift`` from the known ones.

    ``texts`` has ``day`` and ``words``, a text's words with repeats; ``known``
    has each known ``word`` once, with its count ``n``.  ``drift`` is the
    Jensen-Shannon divergence in bits between the shares that words have on the
    day and among the known: 0 for equal shares, 1 if no word is shared, and null
    if either side has no words.
    """
    days = texts.groupBy("day").agg(F.count("*").alias("comments"), F.coalesce(F.sum(F.size("words")), F.lit(0)).cast("long").alias("words"))
    said = texts.select("day", F.explode("words").alias("word")).groupBy("day", "word").agg(F.count("*").alias("_n"))
    total = known.agg(F.sum("n")).scalar()
    found = said.join(known, "word", "left").join(days.select("day", "words"), "day") \
                .withColumns({"_day": F.col("_n") / F.col("words"), "_known": F.coalesce("n", F.lit(0)) / total})

    def surprise(share: str) -> Column:
        return F.when(F.col(share) > 0, F.col(share) * F.log2(2 * F.col(share) / (F.col("_day") + F.col("_known")))).otherwise(0.0)

    # A known word that the day lacks adds its whole share, so those words need no rows.
    unsaid = (total - F.coalesce(F.sum("n"), F.lit(0))) / total
    moved = found.groupBy("day").agg(F.sum(F.when(F.col("n").isNull(), F.col("_n")).otherwise(0)).alias("_unknown"),
                                     ((F.sum(surprise("_day") + surprise("_known")) + unsaid) / 2).alias("_drift"))
    unknown = F.coalesce("_unknown", F.lit(0))
    return days.join(moved, "day", "left").select(
        "day", "comments", "words", unknown.alias("unknown_words"),
        F.when(F.col("words") > 0, unknown / F.col("words")).otherwise(0.0).alias("unknown_share"),
        # Rounding must not carry it past its bounds; greatest and least would turn null into one.
        F.when(F.col("_drift") < 0, 0.0).when(F.col("_drift") > 1, 1.0).otherwise(F.col("_drift")).alias("drift"))
