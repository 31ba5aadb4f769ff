"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerhop.llm.shared import settled, spread

TASK_EDGES = 500_000   # edges that a task joins up in memory

def _lowest(edges: DataFrame) -> DataFrame:
    return spread(edges.groupBy("a").agg(F.min("b").alias("low")))


def _joined_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of the edges with the smallest node that they connect it to."""
    above: dict[int, int] = {}

    def top(node: int) -> int:
        while (up := above.get(node, node)) != node:
            above[node] = node = above.get(up, up)
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            low, high = sorted((top(a), top(b)))
            above[high] = low
    nodes = [node for node in above if top(node) != node]
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(top, nodes), pa.int64())], ["a", "b"])


def _with_roots(stars: DataFrame) -> DataFrame:
    stars = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b: long) can reach.

    Returns ``node`` and ``component``, one row per node that has an edge to
    another node.  Edges may repeat, point either way or join a node to
    itself; an edge with a NULL end joins nothing.

    First each task joins up what its own edges connect.  Where one task holds
    all edges, that is the result.  Else two steps alternate until the edges stay
    the same.  First every node hangs its larger neighbours on its smallest
    neighbour, then its smaller ones.  The number of edges never grows, and the
    number of turns grows with the logarithm of the longest chain.
    """
    edges = settled(edges.where("a <> b").select("a", "b"))
    tasks = -(-edges.count() // TASK_EDGES) or 1
    now = settled(edges.coalesce(tasks).mapInArrow(_joined_up, "a long, b long"))
    if now.rdd.getNumPartitions() == 1:
        return _with_roots(now)
    seen = None
    while True:
        both = now.union(now.select("b", "a"))
        low = _lowest(both).select("a", F.least("a", "low").alias("low"))
        hung = (both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
                .distinct())
        stars = hung.join(_lowest(hung), "a")
        now = settled(stars.select("a", F.col("low").alias("b"))
                      .union(stars.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")))
                      .distinct())
        sign = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if sign == seen:
            return _with_roots(now)
        seen = sign
