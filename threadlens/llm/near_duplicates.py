"""Near-duplicate documents: a MinHash LSH forest with exact verification.

Every text gets a MinHash signature, cut into paths of a few values, one for
each tree of the forest.  A tree is a prefix trie, kept as its sorted paths:
the longest prefix that a text shares with any other is the one it shares with
a neighbour.  Matching starts at whole paths and shortens them step by step
until a pair at the wanted similarity is found with the target recall.  At each
step the signatures of texts below one node are compared, and texts that agree,
directly or through others, are candidates for one class; a node whose texts
the longer prefixes have joined already is passed over.
All pairs of candidates are then verified on their full shingle sets.  Large
groups are cut into blocks, and each pair of blocks is compared on its own, so
no task holds a whole group.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.shingles import Shingler, mixed
from threadlens.llm.storage import small_side, stored

TREES = 16
DEPTH = 8
# Values by which a step shortens the prefix.
SHORTER = 2
SIMILARITY = 0.8
TARGET_RECALL = 0.99
# Most texts of a group whose signatures are compared in one block, and most texts
# and shingles of a block for verification.
SIGNATURES_PER_BLOCK = 16_384
TEXTS_PER_BLOCK = 1_024
SHINGLES_PER_BLOCK = 1_000_000
# Rows that a task returns at a time.
BATCH = 10_000


def shortest_prefix(similarity: float, target_recall: float, trees: int = TREES, depth: int = DEPTH) -> int:
    """The longest prefix at which some tree finds a pair of this similarity with the target recall."""
    for length in range(depth, 1, -1):
        if 1 - (1 - similarity**length) ** trees >= target_recall:
            return length
    return 1


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per text: a hash of its shingle set, its shingles and its signature, a byte of every value."""
    shingler = Shingler()
    random = np.random.default_rng(11)
    factors = random.integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        sets, sizes, values = [], [], []
        for text in batch["_text"]:
            found = shingler.shingles(text)
            sizes.append(len(found))
            if not len(found):
                sets.append(None)
                values.append(None)
                continue
            sets.append([int(x) for x in np.array([found.sum(), mixed(found).sum()], dtype=np.uint64).view(np.int64)])
            least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
            for start in range(0, len(found), 1024):
                part = found[start : start + 1024]
                np.minimum(least, (part[None, :] * factors[:, None]).min(axis=1), out=least)
            values.append(mixed(least).astype(np.uint8).tobytes())
        yield pd.DataFrame({"_id": batch["_id"], "_set": sets, "_size": sizes, "_values": values})


def _longest_shared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to sorted paths the length of the prefix that each shares with a neighbour of its tree.

    A batch does not show the neighbours beyond its ends, so its first and last
    path count as shared in full; comparing their nodes settles it.
    """
    for batch in batches:
        if not len(batch):
            continue
        paths = np.frombuffer(b"".join(batch["_path"]), dtype=np.uint8).reshape(-1, DEPTH)
        trees = batch["_tree"].to_numpy()
        common = np.cumprod(paths[1:] == paths[:-1], axis=1).sum(axis=1) * (trees[1:] == trees[:-1])
        yield batch.assign(_longest=np.maximum(np.append(DEPTH, common), np.append(common, DEPTH)))


def _sorted_tries(signatures: DataFrame) -> DataFrame:
    """The forest: every text's path in each tree, in order, with the longest prefix it shares.

    Sorted ranges are of even size; a path that many texts have is split by their ids.
    """
    paths = F.array(*[F.substring("_values", tree * DEPTH + 1, DEPTH) for tree in range(TREES)])
    rows = signatures.select("_id", F.posexplode(paths).alias("_tree", "_path"))
    order = ["_tree", "_path", "_id"]
    return stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _longest_shared, "_id long, _tree int, _path binary, _longest long"), "sorted-tries")


def _candidates(signatures: DataFrame, similarity: float, target_recall: float) -> DataFrame:
    """Texts whose signatures agree, directly or through others: ``_id`` and ``_candidates``, the smallest id of the group."""
    forest = _sorted_tries(signatures)
    last = shortest_prefix(similarity, target_recall)
    links = None
    for length in [*range(DEPTH, last, -SHORTER), last]:
        below = forest.filter(F.col("_longest") >= length).withColumn("_file", F.xxhash64("_tree", F.substring("_path", 1, length)))
        if links is None:
            below = below.withColumn("_joined", F.col("_id"))
        else:
            # Equal marks mean joined texts; texts joined through others may differ and are compared again.
            marks = links.groupBy("_id").agg(F.min("_other").alias("_mark"))
            below = below.join(marks, "_id", "left").withColumn("_joined", F.coalesce("_mark", "_id"))
        nodes = stored(below.groupBy("_file").agg(F.count("*").alias("_n"), F.min("_joined").alias("_least"), F.max("_joined").alias("_most"))
                            .filter("_least < _most").select("_file", "_n"), "trie-nodes")
        members = below.select("_id", "_file").join(small_side(nodes), "_file").join(signatures.select("_id", "_values"), "_id")
        files = _in_blocks(members, "_file", F.ceil(F.col("_n") / SIGNATURES_PER_BLOCK))
        agreeing = stored(files.select("_file", "_one", "_two", "_id", "_block", "_values").mapInPandas(
            lambda batches: _agreeing(batches, similarity), "_id long, _other long").distinct(), "agreeing-signatures")
        links = agreeing if links is None else links.unionByName(agreeing)
    return connected_components(links, "_id", "_other").select(F.col("node").alias("_id"), F.col("component").alias("_candidates"))


def _in_blocks(members: DataFrame, group: str, blocks: Column) -> DataFrame:
    """Deal each group's members into ``blocks`` blocks, and bring every two blocks of a group together.

    Rows of one group and pair of blocks, ``_one`` and ``_two``, follow each other in one task.
    """
    dealt = members.withColumn("_blocks", F.greatest(blocks, F.lit(1)).cast("int")) \
                   .withColumn("_block", F.pmod(F.xxhash64("_id"), F.col("_blocks")).cast("int"))
    paired = dealt.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))).withColumns(
        {"_one": F.least("_block", "_with"), "_two": F.greatest("_block", "_with")}).drop("_blocks", "_with")
    return paired.repartition(group, "_one", "_two").sortWithinPartitions(group, "_one", "_two", "_id")


def _groups(batches: Iterator[pd.DataFrame], group: str, value: str) -> Iterator[tuple[bool, list[tuple]]]:
    """For each pair of blocks: whether it is one block with itself, and its rows of id, block and ``value``."""
    rows = (row for batch in batches for row in zip(*(batch[c] for c in (group, "_one", "_two", "_id", "_block", value))))
    for (_, one, two), members in groupby(rows, key=lambda row: row[:3]):
        yield one == two, [row[3:] for row in members]


def _agreeing(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Links that join the texts of a file whose signatures agree, directly or through others."""
    values = TREES * DEPTH
    # Four standard deviations below what a pair at the wanted similarity shows.
    enough = values * similarity - 4 * math.sqrt(values * similarity * (1 - similarity))
    ids, others = [], []
    for _, members in _groups(batches, "_file", "_values"):
        names = np.array([m[0] for m in members])
        signatures = np.frombuffer(b"".join(m[2] for m in members), dtype=np.uint8).reshape(-1, values)
        left = np.arange(len(members))
        while len(left) > 1:
            first, left = left[0], left[1:]
            reached = [first]
            while reached and len(left):
                near = (signatures[left] == signatures[reached.pop()]).sum(axis=1) >= enough
                found, left = left[near], left[~near]
                reached += found.tolist()
                ids += names[found].tolist()
                others += [names[first]] * len(found)
        if len(ids) >= BATCH:
            yield pd.DataFrame({"_id": ids, "_other": others})
            ids, others = [], []
    yield pd.DataFrame({"_id": ids, "_other": others}, dtype="int64")


def _verified(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """For each text of a pair of blocks: how many others have at least this Jaccard similarity, and a text it is joined with."""
    shingler = Shingler()
    ids, others, degrees = [], [], []
    for itself, members in _groups(batches, "_candidates", "_text"):
        texts = {name: (block, found) for name, block, text in members if len(found := shingler.shingles(text))}
        order = sorted(texts, key=lambda name: texts[name][0])
        sets = [texts[name][1] for name in order]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate(([0], np.cumsum(sizes)))
        distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
        second = sum(texts[name][0] == texts[order[0]][0] for name in order)
        here = np.zeros(len(distinct), dtype=np.int32)
        joined, degree = np.arange(len(order)), np.zeros(len(order), dtype=np.int64)
        for at in range(len(order) - 1 if itself else second):
            after = at + 1 if itself else second
            if after == len(order):
                break
            own = codes[starts[at] : starts[at + 1]]
            here[own] = 1
            common = np.add.reduceat(here[codes[starts[after] :]], starts[after:-1] - starts[after])
            here[own] = 0
            alike = after + np.flatnonzero(common >= similarity * (sizes[at] + sizes[after:] - common) - 1e-9)
            if len(alike):
                degree[at] += len(alike)
                degree[alike] += 1
                apart = np.unique(joined[alike])
                if len(apart) > 1 or apart[0] != joined[at]:
                    joined[np.isin(joined, apart)] = joined[at]
        linked = np.flatnonzero(degree)
        ids += [order[i] for i in linked]
        others += [order[joined[i]] for i in linked]
        degrees += degree[linked].tolist()
        if len(ids) >= BATCH:
            yield pd.DataFrame({"_id": ids, "_other": others, "_degree": degrees})
            ids, others, degrees = [], [], []
    yield pd.DataFrame({"_id": ids, "_other": others, "_degree": degrees}, dtype="int64")


def near_duplicates(docs: DataFrame, *, similarity: float = SIMILARITY, target_recall: float = TARGET_RECALL,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Join documents whose word shingles have at least this Jaccard similarity.

    Returns one row per input row: the id, ``class_id`` (the smallest id among
    the documents it is linked with, directly or through others), ``class_size``
    and ``n_links``: its exact copies and the other texts that are similar to it,
    each text counted once however many copies it has.

    Shingles are five words in lower case; a shorter text is one shingle.  A
    text without words is linked with nothing.  A row without an id is in no
    class: its class is null and its size 1.  Repeated rows are copies.
    """
    rows = docs.select(F.col(id_column).cast("long").alias("_id"), F.col(text_column).alias("_text"))
    known = rows.filter("_id IS NOT NULL")
    signed = stored(known.mapInPandas(_signatures, "_id long, _set array<long>, _size long, _values binary"), "signatures")

    # Texts with one shingle set are one text from here on.
    worded = signed.filter("_set IS NOT NULL")
    sets = worded.groupBy("_set").agg(F.min("_id").alias("_text_id"), F.count("*").alias("_copies"))
    texts = stored(worded.select("_id", "_set").join(sets, "_set").select("_id", "_text_id", "_copies"), "text-ids")
    single = texts.filter("_id = _text_id").select("_id").distinct()

    different = stored(signed.join(single, "_id", "left_semi").dropDuplicates(["_id"]).drop("_set"), "different-texts")
    groups = _candidates(different.select("_id", "_values"), similarity, target_recall)

    members = groups.join(different.select("_id", "_size"), "_id")
    sizes = members.groupBy("_candidates").agg(F.greatest(
        F.ceil(F.count("*") / TEXTS_PER_BLOCK), F.ceil(F.sum("_size") / SHINGLES_PER_BLOCK)).alias("_parts"))
    members = small_side(stored(members.join(sizes, "_candidates").select("_id", "_candidates", "_parts"), "candidates"))
    bodies = _in_blocks(known.join(members, "_id"), "_candidates", F.col("_parts"))
    verified = stored(bodies.select("_candidates", "_one", "_two", "_id", "_block", "_text").mapInPandas(
        lambda batches: _verified(batches, similarity), "_id long, _other long, _degree long"), "links")
    classes = connected_components(verified, "_id", "_other")
    degrees = verified.groupBy("_id").agg(F.sum("_degree").alias("_degree"))

    joined = texts.distinct().join(degrees.withColumnRenamed("_id", "_text_id"), "_text_id", "left") \
                  .join(classes.select(F.col("node").alias("_text_id"), "component"), "_text_id", "left") \
                  .select("_id", F.coalesce("component", "_text_id").alias("class_id"),
                          (F.coalesce("_degree", F.lit(0)) + F.col("_copies") - 1).alias("n_links"))
    out = rows.select("_id").join(joined, "_id", "left").withColumn("class_id", F.coalesce("class_id", "_id"))
    sizes = out.filter("class_id IS NOT NULL").groupBy("class_id").agg(F.count("*").alias("class_size"))
    return out.join(sizes, "class_id", "left").select(
        F.col("_id").alias(id_column), "class_id", F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
