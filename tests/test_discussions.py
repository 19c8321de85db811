"""Reply chains of any length, with missing parents, circles and several versions of a comment."""

from __future__ import annotations

import datetime as dt

from threadlens.operators.discussions import thread_roots, war_starters, with_context


def test_thread_roots_follow_chains_of_any_length(spark):
    parents = {f"c{i}": f"t1_c{i - 1}" for i in range(1, 70)} | {"c0": "t3_p"}
    parents |= {"a": "t1_b", "b": "t1_a", "leads_to_a": "t1_a", "self": "t1_self"}  # circles
    parents |= {"lost": "t1_gone", "below_lost": "t1_lost", "none": None, "other": "t5_x"}
    got = {r.id: (r.post_id, r.depth) for r in thread_roots(
        spark.createDataFrame(list(parents.items()), "id string, parent_id string")).collect()}
    assert got == {f"c{i}": ("p", i + 1) for i in range(70)}
    assert thread_roots(spark.createDataFrame([], "id string, parent_id string")).count() == 0


def test_the_version_appended_last_is_the_parent(spark):
    def when(minute):
        return dt.datetime(2026, 3, 1, 0, minute)

    # Made-up comments: c1 was stored twice, under two event times.
    comments = spark.createDataFrame(
        [("c1", when(0), "t3_p", "ann", "old", when(1), 0, 1), ("c1", when(2), "t3_q", "ann", "new", when(3), 0, 2),
         ("c2", when(4), "t1_c1", "bob", "reply", when(5), 0, 3)],
        "id string, api_timestamp timestamp, parent_id string, author string, body string, kafka_timestamp timestamp, partition int, offset long")
    posts = spark.createDataFrame([("p", "eve", "title", when(0), 0, 0)],
                                  "id string, author string, title string, kafka_timestamp timestamp, partition int, offset long")
    rows = with_context(comments, posts).collect()
    assert {(r.body, r.parent_author, r.parent_text, r.post_id, r.depth, r.post_title) for r in rows} == {
        ("old", "eve", "title", "p", 1, "title"), ("new", None, None, "q", 1, None), ("reply", "ann", "new", "q", 2, None)}


def test_war_starters_follow_negative_replies_only(spark):
    # Made-up comments: b and d answer a, c answers b; e answers f, which is friendly; g and h answer each other.
    tone = [("a", "t3_p", "ann", -0.5), ("b", "t1_a", "bob", -0.1), ("c", "t1_b", "ann", -0.9), ("d", "t1_a", None, -0.2),
            ("f", "t1_c", "eve", 0.4), ("e", "t1_f", "bob", -0.3), ("g", "t1_h", "bob", -1.0), ("h", "t1_g", "ann", -1.0)]
    at = dt.datetime(2026, 3, 1)
    rows = [(*row, "p", "title", at + dt.timedelta(minutes=i), at, 0, i) for i, row in enumerate(tone)]
    context = spark.createDataFrame(rows, "id string, parent_id string, author string, compound double, post_id string, post_title string, "
                                          "api_timestamp timestamp, kafka_timestamp timestamp, partition int, offset long")
    assert [tuple(r) for r in war_starters(context).collect()] == [("a", "ann", "p", "title", 3, 2, 2, at + dt.timedelta(minutes=3))]
