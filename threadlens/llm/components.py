"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import stored


def _pointed(edges: DataFrame, *, keep_smaller: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest id around it.

    With ``keep_smaller``, of each node's smaller neighbours and the node
    itself; otherwise of its larger neighbours.  ``edges`` go from a larger to
    a smaller node.
    """
    turned = edges.select(F.col("v").alias("u"), F.col("u").alias("v"))
    around = edges if keep_smaller else edges.unionByName(turned)
    least = around.groupBy("u").agg(F.min("v").alias("_m")).withColumn("_m", F.least("u", "_m"))
    moved = around.join(least, "u")
    if keep_smaller:
        found = moved.select(F.col("v").alias("u"), F.col("_m").alias("v")).unionByName(
            least.select("u", F.col("_m").alias("v")))
    else:
        found = moved.filter("v > u").select(F.col("v").alias("u"), F.col("_m").alias("v"))
    return found.filter("u <> v").distinct()


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Each linked node with the smallest node it is connected to: ``node`` and ``component``.

    Alternates two steps that point neighbours at the smallest node in sight,
    until every component is a star.  The number of steps grows with the
    logarithm of the nodes; links never leave the executors.  Nodes in no link
    have no row, nor have null ends or links from a node to itself.
    """
    edges = links.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v")) \
                 .filter(F.col(one).isNotNull() & F.col(other).isNotNull() & (F.col("u") != F.col("v"))).distinct()
    edges = stored(edges, "component-links")
    state = None
    while True:
        edges = stored(_pointed(_pointed(edges, keep_smaller=False), keep_smaller=True), "component-links")
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == state:
            break
        state = now
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.unionByName(roots)
