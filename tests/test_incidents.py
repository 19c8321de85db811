"""Incidents, their announcements, and tone shifts on small made-up series."""

from __future__ import annotations

import datetime as dt
import os
from threadlens.operators.shifts import daily_scores, tone_shifts

START = dt.datetime(2026, 3, 2)


def hourly(spark, means):
    """Hours of one community; None leaves the metric out."""
    rows = [("a", START + dt.timedelta(hours=i), START + dt.timedelta(hours=i + 1), 10, 1.0, mean, 0.0, 0.0) for i, mean in enumerate(means)]
    return spark.createDataFrame(rows, "subreddit string, window_start timestamp, window_end timestamp, comments long, upvotes_avg double, "
                                       "sentiment_score_compound_avg double, sentiment_score_polarity_avg double, sentiment_score_subjectivity_avg double")


def test_a_lasting_drop_is_reported_once_and_steady_gloom_never(spark):
    rows = []
    for day in range(20):
        for i in range(30):
            noise = (i % 5 - 2) / 10
            rows.append(("falls", START + dt.timedelta(days=day, minutes=i), 0.3 * (1 if day < 12 else -1) + noise))
            rows.append(("gloomy", START + dt.timedelta(days=day, minutes=i), -0.6 + noise))
    rows += [("still", START + dt.timedelta(days=d), 0.5) for d in (0, 1) for _ in range(3)] + [(None, START, 0.1), ("still", START, None)]
    got = tone_shifts(daily_scores(spark.createDataFrame(rows, "subreddit string, api_timestamp timestamp, sentiment_score_compound double"))).collect()
    assert [(r.subreddit, r.day) for r in got if r.shift_started] == [("falls", dt.date(2026, 3, 14))]
    assert all(r.z is None for r in got if r.subreddit == "still" or r.day == dt.date(2026, 3, 2))


def test_negation_groups_add_up_to_the_unseen_texts(spark, root):
    from threadlens.functions.text import scoring_tokens
    from threadlens.plans import models

    tables = os.path.join(root, "sf0.001")
    rows = models.toxicity_errors_by_negation(spark, tables).collect()
    predicted = {r.row_id: r for r in models.toxicity_holdout_predictions(spark, tables).collect()}
    negators = {r.term for r in spark.read.parquet(os.path.join(tables, "lexicon.parquet")).filter("kind = 'negator'").collect()}
    corpus = spark.read.parquet(os.path.join(tables, "toxicity_corpus.parquet"))
    want: dict[int, list[bool]] = {}
    for r in corpus.select("row_id", scoring_tokens("comment").alias("tokens")).collect():
        if r.row_id in predicted:
            n = min(2, sum(t.lower() in negators for t in r.tokens or ()))
            want.setdefault(n, []).append(predicted[r.row_id].label == predicted[r.row_id].prediction)
    assert {r.negators: (r.rows, round(r.accuracy, 9)) for r in rows} == {n: (len(right), round(sum(right) / len(right), 9)) for n, right in want.items()}
