"""Days on which a community's tone drops against its own recent past."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.columns import with_columns_once

# Scores have four decimals; as whole numbers their sums and squares are exact in any order.
SCORE_STEPS = 10_000


def _variance(count: str, total: str, squares: str) -> Column:
    """Sample variance from exact sums, in score steps; null for fewer than two values."""
    n, t, q = (F.col(c).cast("decimal(38,0)") for c in (count, total, squares))
    spread = (n * q).cast("double") - (t * t).cast("double")
    exact = F.when(n * q == t * t, 0.0).otherwise(spread)
    return F.when(F.col(count) > 1, exact / (F.col(count).cast("double") * (F.col(count) - 1)))


def daily_scores(comments: DataFrame, *, score: str = "sentiment_score_compound", time_column: str = "api_timestamp") -> DataFrame:
    """Per community and UTC day: the number of scored comments, and the sums of their scores and squares."""
    steps = F.round(F.col(score) * SCORE_STEPS).cast("long")
    day = F.to_date(F.window(time_column, "1 day").start)
    return comments.filter(F.col("subreddit").isNotNull() & F.col(score).isNotNull()).groupBy("subreddit", day.alias("day")).agg(
        F.count("*").alias("comments"), F.sum(steps).alias("_total"), F.sum(steps * steps).alias("_squares"))


def tone_shifts(days: DataFrame, *, baseline_days: int = 7, threshold: float = -3.0) -> DataFrame:
    """Compare each day with the ``baseline_days`` calendar days before it.

    ``z`` is the difference of the means by its standard error, so a community
    that is always gloomy raises nothing and a constant added to all scores
    changes nothing.  ``shift_started`` marks the first day of a drop to
    ``threshold`` or below; the days that follow it stay unmarked.  The windows
    run over a row a day, never over comments.
    """
    past = Window.partitionBy("subreddit").orderBy("_number").rangeBetween(-baseline_days, -1)
    numbered = days.withColumn("_number", F.unix_date("day"))
    based = numbered.select("*", F.coalesce(F.sum("comments").over(past), F.lit(0)).alias("baseline_comments"),
                            F.sum("_total").over(past).alias("_past_total"), F.sum("_squares").over(past).alias("_past_squares"))
    own, before = _variance("comments", "_total", "_squares"), _variance("baseline_comments", "_past_total", "_past_squares")
    mean, past_mean = F.col("_total") / F.col("comments"), F.col("_past_total") / F.nullif("baseline_comments", F.lit(0))
    error = F.sqrt(own / F.col("comments") + before / F.nullif("baseline_comments", F.lit(0)))
    tested = with_columns_once(based, {
        "compound_avg": mean / SCORE_STEPS, "baseline_avg": past_mean / SCORE_STEPS, "z": F.round((mean - past_mean) / F.nullif(error, F.lit(0.0)), 4)})
    low = F.coalesce(F.col("z") <= threshold, F.lit(False))
    started = low & ~F.coalesce(F.max(low).over(past), F.lit(False))
    return tested.select("subreddit", "day", "comments", "compound_avg", "baseline_comments", "baseline_avg", "z", started.alias("shift_started"))
