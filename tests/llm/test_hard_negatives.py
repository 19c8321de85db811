"""Hard negatives against a plain search over all pairs, with ties, repeated rows and unusable vectors."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from threadlens.llm.hard_negatives import mine_hard_negatives


def searched(rows, positives=5, negatives=10):
    """All pairs, one by one."""
    usable = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for anchor, vector, label in {i: (i, v, l) for i, v, l in usable if i % 10 == 0}.values():
        scored = [(-sum(a * b for a, b in zip(vector, v)), i, l) for i, v, l in usable if i != anchor and len(v) == len(vector)]
        near, far = ([(-s, i) for s, i, l in sorted(scored) if (l == label) == same] for same in (True, False))
        for top, positive in near[:positives]:
            window = [(s, i) for s, i in far if 30 * top <= 100 * s <= 90 * top][:negatives]
            found += [(anchor, positive, rank, i, top, s) for rank, (s, i) in enumerate(window, 1)]
    return sorted(found)


@pytest.mark.parametrize("components", [1 << 20, 40])
def test_matches_a_search_over_all_pairs(spark, components):
    random.seed(4)
    rows = [(i, [random.randint(-3, 6) / 8 for _ in range(6)], random.randint(0, 2)) for i in range(300)]
    rows += [rows[7], rows[7], (1000, [0.0] * 6, 1), (1001, [0.0] * 6, 1), (1002, [0.5, 0.5], 1), (1010, [0.5, 0.5], 1), (1003, [0.5, 0.25], 2)]
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 1), (2040, [1.0] * 6, None), (None, [1.0] * 6, 1), (2050, [], 1)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, _id string").repartition(5)
    got = mine_hard_negatives(df, F.col("vec_id") % 10 == 0, components_per_pass=components)
    want = searched(rows)
    assert sorted(tuple(r) for r in got.collect()) == want and len(want) > 500
    assert mine_hard_negatives(df.limit(0), F.lit(True)).count() == 0
