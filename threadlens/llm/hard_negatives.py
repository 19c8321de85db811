"""Hard negatives for contrastive training: vectors of another label that score close to an anchor's positives.

Each task scores its rows against a block of anchors and keeps what can still
matter: the best few of each anchor, and of each of its positives' windows.
These scored pairs are shuffled by anchor and sorted within partitions, best
first.  One pass over the sorted rows then opens a window at each positive and
emits the negatives that fall into it; it remembers the open windows alone.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.llm.storage import stored

# Vector components of the anchors that every task holds at a time; more anchors take more passes.
COMPONENTS_PER_PASS = 1 << 23
# Scores that a task computes at a time.
SCORES_AT_ONCE = 1 << 21

# Rows or anchors of one vector length: their ids, labels and vectors.
Vectors = tuple[np.ndarray, np.ndarray, np.ndarray]
# Scores and ids of the pairs that an anchor keeps.
Pairs = tuple[np.ndarray, np.ndarray]
NO_PAIRS = np.empty(0), np.empty(0, dtype=np.int64)


def _by_length(batch: pd.DataFrame, scale: int) -> Iterator[tuple[int, Vectors]]:
    """The rows of a batch by vector length, components as whole numbers."""
    for length, rows in batch.groupby(batch["_vector"].str.len()):
        vectors = np.stack(rows["_vector"].to_list()).astype(np.float64)
        yield int(length), (rows["_id"].to_numpy(np.int64), rows["_label"].to_numpy(np.int64), np.floor(vectors * scale))


def _packed(batches: Iterator[pd.DataFrame], scale: int) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for length, vectors in _by_length(batch, scale):
            yield pd.DataFrame([[length, *(part.tobytes() for part in vectors)]], columns=["length", "ids", "labels", "vectors"])


def _collected(anchors: DataFrame, scale: int) -> dict[int, Vectors]:
    """The anchors of one pass, by vector length."""
    rows = anchors.mapInPandas(lambda batches: _packed(batches, scale), "length long, ids binary, labels binary, vectors binary").collect()
    found = {}
    for length in {r["length"] for r in rows}:
        ids, labels, vectors = (b"".join(bytes(r[part]) for r in rows if r["length"] == length) for part in ("ids", "labels", "vectors"))
        ids = np.frombuffer(ids, dtype=np.int64)
        found[length] = ids, np.frombuffer(labels, dtype=np.int64), np.frombuffer(vectors).reshape(len(ids), length)
    return found


def _best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """Where the ``most`` highest scores stand, best first, ties by smaller id."""
    at = np.arange(len(scores))
    if len(scores) > most:
        at = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    return at[np.lexsort((ids[at], -scores[at]))[:most]]


def _scored(batches: Iterator[pd.DataFrame], anchors: dict[int, Vectors], scale: int, same_label: bool,
            keep: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> Iterator[pd.DataFrame]:
    """Pairs of an anchor with the task's rows of the same, or of another, label.

    ``keep`` sees an anchor's scores and ids, the ones it kept before included, and says which to hold on to.
    """
    held: dict[int, Pairs] = {}
    for batch in batches:
        for length, (ids, labels, vectors) in _by_length(batch, scale):
            if length not in anchors:
                continue
            anchor_ids, anchor_labels, anchor_vectors = anchors[length]
            step = max(1, SCORES_AT_ONCE // len(ids))
            for start in range(0, len(anchor_ids), step):
                block = slice(start, start + step)
                for anchor, label, scores in zip(anchor_ids[block].tolist(), anchor_labels[block], anchor_vectors[block] @ vectors.T):
                    other = ((labels == label) == same_label) & (ids != anchor)
                    pairs = [np.concatenate(both) for both in zip(held.get(anchor, NO_PAIRS), (scores[other], ids[other]))]
                    kept = keep(anchor, *pairs)
                    held[anchor] = pairs[0][kept], pairs[1][kept]
    if held:
        scores, ids = map(np.concatenate, zip(*held.values()))
        owners = np.repeat(np.array(list(held)), [len(own) for own, _ in held.values()])
        yield pd.DataFrame({"anchor_id": owners, "score": scores.astype(np.int64), "id": ids})


def _windows(batches: Iterator[pd.DataFrame], negatives: int, lowest: int, highest: int) -> Iterator[pd.DataFrame]:
    """Read pairs by anchor and descending score; a positive opens a window, and negatives go to the windows they fall into."""
    anchor, windows = None, []
    for batch in batches:
        found = []
        for now, score, negative, other in batch.itertuples(index=False, name=None):
            if now != anchor:
                anchor, windows = now, []
            if not negative:
                windows.append([other, score, 0])
                continue
            for window in windows:
                positive, top, rank = window
                if rank < negatives and lowest * top <= 100 * score <= highest * top:
                    window[2] += 1
                    found.append((anchor, positive, rank + 1, other, top, score))
        yield pd.DataFrame(found, columns=["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, anchors: Column, *, positives: int = 5, negatives: int = 10, lowest: int = 30,
                        highest: int = 90, scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                        label_column: str = "label", components_per_pass: int = COMPONENTS_PER_PASS) -> DataFrame:
    """The best negatives of every anchor and positive.

    ``anchors`` is the condition that makes a row an anchor.  Scores are inner
    products of the components times ``scale``, rounded down, and must fit into
    53 bits to be exact.  An anchor's positives are its ``positives`` highest
    scored rows of the same label.  For each one come the ``negatives`` highest
    scored rows of other labels whose score is from ``lowest`` to ``highest``
    percent of the positive's.  Ties go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``,
    ``positive_score`` and ``negative_score``.  Rows take no part if the id,
    label, vector or a component is null or not finite.  Only vectors of one
    length are compared.  A repeated row counts as often as it comes, but as
    one anchor; of anchors that share an id, the one of least label and vector.
    """
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    rows = vectors.filter(F.col(id_column).isNotNull() & F.col(label_column).isNotNull() & F.col(vector_column).isNotNull() & finite)
    named = [F.col(id_column).cast("long").alias("_id"), F.col(label_column).cast("long").alias("_label"), F.col(vector_column).alias("_vector")]
    asked = stored(rows.filter(anchors).select(*named).groupBy("_id").agg(F.min(F.struct("_label", "_vector")).alias("_a"))
                   .select("_id", "_a.*"), "anchors")
    rows = rows.select(*named)
    components = asked.agg(F.coalesce(F.sum(F.size("_vector")), F.lit(0))).first()[0]
    passes = max(1, -(-components // components_per_pass))
    pairs = [_pairs_of_pass(rows, asked.filter(F.pmod(F.xxhash64("_id"), F.lit(passes)) == number), positives, negatives, lowest, highest, scale)
             for number in range(passes)]
    every = pairs[0]
    for more in pairs[1:]:
        every = every.unionByName(more)
    # The secondary sort: all pairs of an anchor reach one task, in the order of their packed keys.
    keyed = every.select("anchor_id", F.struct((-F.col("score")).alias("down"), "negative", "id").alias("key"))
    ordered = keyed.repartition("anchor_id").sortWithinPartitions("anchor_id", "key")
    return ordered.select("anchor_id", (-F.col("key.down")).alias("score"), "key.negative", "key.id").mapInPandas(
        lambda batches: _windows(batches, negatives, lowest, highest),
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")


def _pairs_of_pass(rows: DataFrame, anchors: DataFrame, positives: int, negatives: int, lowest: int, highest: int, scale: int) -> DataFrame:
    """The positives of these anchors, and each task's best negatives of every positive."""
    context = rows.sparkSession.sparkContext
    shared = context.broadcast(_collected(anchors, scale))
    pairs = "anchor_id long, score long, id long"
    near = rows.mapInPandas(lambda batches: _scored(batches, shared.value, scale, True, lambda _, scores, ids: _best(scores, ids, positives)), pairs)
    order = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    near = stored(near.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= positives).drop("_n"), "positives")

    tops: dict[int, set[int]] = {}
    for anchor, score in near.select("anchor_id", "score").distinct().collect():
        tops.setdefault(anchor, set()).add(score)
    tops_shared = context.broadcast(tops)

    def within_windows(anchor: int, scores: np.ndarray, ids: np.ndarray) -> np.ndarray:
        found = [np.empty(0, dtype=np.int64)]
        for top in tops_shared.value.get(anchor, ()):
            inside = np.flatnonzero((lowest * top <= 100 * scores) & (100 * scores <= highest * top))
            found.append(inside[_best(scores[inside], ids[inside], negatives)])
        return np.unique(np.concatenate(found))

    far = stored(rows.mapInPandas(lambda batches: _scored(batches, shared.value, scale, False, within_windows), pairs), "negatives")
    return near.withColumn("negative", F.lit(False)).unionByName(far.withColumn("negative", F.lit(True)))
