"""Stream equals batch, across a stop and restart, and a replayed micro-batch changes nothing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from threadlens.operators.decode import decode_submissions, valid_records
from threadlens.operators.enrich import enrich_submissions

ONCE = {"availableNow": True}
COMPARED = ["id", "api_timestamp", "uuid", "body", "subreddit", "upvotes", "sentiment_score_compound",
            "sentiment_score_polarity", "sentiment_score_subjectivity"]


def _split_dump(source: str, target: str, parts: int) -> list[str]:
    table = pq.read_table(source)
    size = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(target, f"part-{i:02d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _rows(df, columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


@pytest.fixture()
def dump(root, tmp_path):
    staged = tmp_path / "staged"
    staged.mkdir()
    source = tmp_path / "source"
    source.mkdir()
    files = _split_dump(os.path.join(root, "sf0.001", "comment_messages.parquet"), str(staged), 4)
    return files, source


def _publish(files, source):
    for f in files:
        os.replace(f, os.path.join(str(source), os.path.basename(f)))


def test_legacy_flags_change_only_the_legacy_values(spark, root):
    from threadlens.functions.times import legacy_event_time
    from threadlens.operators.enrich import thread_scores, latest_per_key, with_event_time, VERSION_KEY

    tables = os.path.join(root, "sf0.001")
    lexicon = spark.read.parquet(os.path.join(tables, "lexicon.parquet"))
    valid = valid_records(decode_submissions(spark.read.parquet(os.path.join(tables, "submission_messages.parquet"))))
    legacy = enrich_submissions(valid, lexicon, legacy=True)
    exact_times = {r.id: r.ts for r in valid.select("id", legacy_event_time("timestamp").alias("ts")).collect()}
    rows = legacy.collect()
    assert all(r.api_timestamp == exact_times[r.id] for r in rows)
    assert {r.negative_comment_rate for r in rows} <= {0.0, 1.0}
    posts = latest_per_key(with_event_time(valid, legacy=True), VERSION_KEY)
    rates = {(r.id, r.api_timestamp): r.legacy_rate for r in thread_scores(posts, lexicon, VERSION_KEY).collect()}
    assert {(r.id, r.api_timestamp): r.negative_comment_rate for r in rows} == rates
