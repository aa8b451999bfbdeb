"""Connected components of a graph that doesn't fit on one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import stored

#: Edges that are joined to trees in one go.
AT_ONCE = 1_000_000


def roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and for each the smallest node they connect it with."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = np.split(ends, 2)
    root, before = np.arange(len(nodes)), None
    while before is None or (root != before).any():
        before, low = root.copy(), np.minimum(root[a], root[b])
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (root[root] != root).any():
            root = root[root]
    return nodes, nodes[root]


def _trees(edges: DataFrame, at_once: int) -> DataFrame:
    """Fewer edges that connect the same nodes: of each ``at_once`` edges of a task, every
    node keeps one, to the smallest node it can reach by them (itself, where it is that)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def joined() -> pa.RecordBatch:
            ends = (np.concatenate([b.column(i).to_numpy() for b in held]) for i in (0, 1))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in roots(*ends)], ["a", "b"])

        for batch in batches:
            if held and size + len(batch) > at_once:
                yield joined()
                held, size = [], 0
            held.append(batch)
            size += len(batch)
        if size:
            yield joined()

    return edges.select("a", "b").mapInArrow(run, "a long, b long")


def _stars(now: DataFrame) -> DataFrame:
    """Each node links its larger neighbours to its smallest one, then its smaller ones."""
    now = now.where("a != b")
    both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    return large.join(least, "a").select(F.explode(F.array(
        F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e")) \
        .select("e.*").where("a != b").distinct()


def components(edges: DataFrame, at_once: int = AT_ONCE) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node that
    can be reached.

    Tasks first replace their edges by trees. What is left of a small graph then fits into
    one task, which finishes it; a large one goes through rounds of alternating stars. Their
    number grows with the logarithm of the longest path, and no step gathers the neighbours
    of a node.
    """
    spark = edges.sparkSession
    now = stored(spark, _trees(edges.where("a != b"), at_once), "edges")
    while now.count() > at_once:
        # Finished when every node has one link, roots the one to themselves.
        if not now.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("most")).where("least < most").take(1):
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).distinct()
        now = stored(spark, _trees(_stars(now), at_once), "edges")
    return stored(spark, _trees(now.coalesce(1), at_once), "edges").select(
        F.col("a").alias("node"), F.col("b").alias("root"))
