"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .staging import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``src``, ``dst``) with its component's smallest node.

    Returns ``node`` and ``component``. Rows with a NULL end, self loops and repeated edges
    are allowed; a node that has only self loops is not returned.

    Each round hashes the nodes anew, lets every node join the neighbour (or itself) with
    the smallest hash, and keeps the edges between different groups. A fresh random order
    shrinks the graph by a constant factor a round in expectation, whatever its shape, so
    long chains take a logarithmic number of rounds. A hub is reduced to one minimum before
    the shuffle and never gathered in one task.
    """
    left = written(
        edges.where("src <> dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct(),
        "edges",
    )
    labels = None
    turn = 0
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(F.lit(turn), F.col(c)).alias("h"), F.col(c).alias("node"))
        ends = left.select("src", "dst").union(left.select("dst", "src"))
        joined = written(
            ends.groupBy(F.col("src").alias("node"))
            .agg(F.min(order("dst")).alias("near"))
            .select("node", F.least("near", order("node"))["node"].alias("into")),
            "joined",
        )
        by_src = joined.select(F.col("node").alias("src"), F.col("into").alias("a"))
        by_dst = joined.select(F.col("node").alias("dst"), F.col("into").alias("b"))
        left = written(
            left.join(by_src, "src").join(by_dst, "dst").where("a <> b")
            .select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(),
            "edges",
        )
        if labels is None:
            labels = joined.withColumnRenamed("into", "root")
        else:
            moved = joined.select(F.col("node").alias("root"), "into")
            labels = labels.join(moved, "root", "left").select("node", F.coalesce("into", "root").alias("root"))
        turn += 1
    if labels is None:
        return left.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    labels = written(labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
