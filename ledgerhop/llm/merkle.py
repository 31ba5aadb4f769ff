"""Merkle trees over a dataset, with a proof for every row.

Each group of rows has a binary tree whose leaves are the digests of its rows, in
order.  The roots of the groups are the leaves of one more tree.  Its root stands
for the whole dataset, and a row's proof shows that the row belongs to it.

Digests travel towards the root as messages to the node above (time-forward
processing).  A priority queue hands them over in the order of node labels.  Its
outer part is Spark's shuffle, which sorts on disk: it brings the digests of up to
4,096 neighbouring nodes together.  Its inner part is a heap, which holds no more
than those.  Afterwards a sweep in the reverse order hands every node the rest of
its proof, from the root to the leaves.
"""

from __future__ import annotations

import heapq
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ledgerhop.llm.shared import settled

HEIGHT = 12   # levels that one task climbs at a time

NODE = "tree string, place long, size long, digest string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of some values: each as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [column.cast("string") for column in columns]
    written = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*written), 256)


def folded(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` leads to by its ``proof``; a valid proof leads to the root of the dataset.

    Each step of a proof is ``<`` and the digest to the left, ``>`` and the digest to
    the right, or ``=`` for a node that is alone below the next one.
    """
    def up(below: Column, step: Column) -> Column:
        beside = F.substring(step, 2, 64)
        return F.sha2(F.when(step.startswith("<"), F.concat(beside, below)).otherwise(F.concat(below, beside)), 256)

    return F.aggregate(proof, leaf, up)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``place``, counted from 0 in each ``tree`` by ``order``, and the tree's ``size``.

    Rows are sorted over all tasks, so a tree may be larger than one of them.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_ = settled(rows.repartitionByRange(parts, "tree", *order).withColumn("part", F.spark_partition_id()))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counted = sorted_.groupBy("tree", "part").agg(F.count("*").alias("here")).select(
        "tree", "part", F.coalesce(F.sum("here").over(before), F.lit(0)).alias("before"), F.sum("here").over(whole).alias("size"))
    placed = sorted_.withColumn("place", F.row_number().over(Window.partitionBy("tree", "part").orderBy(*order)) - 1)
    return placed.join(counted, ["tree", "part"]).withColumn("place", F.col("place") + F.col("before")).drop("part", "before")


def _climb(digests: list[str], height: int) -> tuple[str, list[tuple[int, int, list[str]]]]:
    """The digest ``height`` levels above some neighbouring nodes, and each node met: level, place and digests below."""
    queue = [(1, place >> 1, place, digest) for place, digest in enumerate(digests)]
    met, digest = [], digests[0]
    while queue and height:
        level, place, _, first = heapq.heappop(queue)
        below = [first]
        if queue and queue[0][:2] == (level, place):
            below.append(heapq.heappop(queue)[3])
        digest = sha256("".join(below).encode()).hexdigest()
        met.append((level, place, below))
        if level < height:
            heapq.heappush(queue, (level + 1, place >> 1, place, digest))
    return digest, met


def _to_climb(size: int, most: int) -> int:
    """Levels to climb in one go, ``most`` or those below the root of a tree of ``size`` nodes."""
    return min(most, (size - 1).bit_length())


def _raised(nodes: DataFrame, height: int) -> DataFrame:
    """The nodes ``height`` levels up, or the roots of trees that end before."""
    def run(block: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        size = block["size"][0].as_py()
        digest, _ = _climb(block["digest"].to_pylist(), _to_climb(size, height))
        return pa.table({"tree": block["tree"][:1], "place": [block["place"][0].as_py() >> height],
                         "size": [-(-size >> height)], "digest": [digest]})

    return (nodes.select("tree", "place", "size", "digest").groupBy("tree", F.shiftright("place", height))
            .applyInArrow(run, NODE))


def _lowered(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with ``subroot`` and ``proof``, given those of each node ``height`` levels up (tree, place, subroot, proof)."""
    def run(block: pa.Table, upper: pa.Table) -> pa.Table:
        block = block.sort_by("place")
        levels = _to_climb(block["size"][0].as_py(), height)
        _, met = _climb(block["digest"].to_pylist(), levels)
        rest = {(levels, 0): upper["proof"][0].as_py()}
        for level, place, below in reversed(met):
            proof = rest.pop((level, place))
            if len(below) == 1:
                rest[level - 1, 2 * place] = ["=", *proof]
            else:
                rest[level - 1, 2 * place] = [">" + below[1], *proof]
                rest[level - 1, 2 * place + 1] = ["<" + below[0], *proof]
        proofs = pa.array([rest[0, place] for place in range(len(block))], pa.list_(pa.string()))
        return (block.append_column("subroot", pa.array([upper["subroot"][0].as_py()] * len(block), pa.string()))
                .append_column("proof", proofs))

    found = T.StructType([*nodes.schema.fields, T.StructField("subroot", T.StringType()), T.StructField("proof", T.ArrayType(T.StringType()))])
    return (nodes.groupBy("tree", F.shiftright("place", height)).cogroup(above.groupBy("tree", "place"))
            .applyInArrow(run, found))


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """Nodes of all trees, from the leaves to the roots, ``height`` levels apart."""
    levels = [leaves]
    largest = leaves.agg(F.max("size")).first()[0] or 1
    while largest > 1:
        levels.append(settled(_raised(levels[-1], height)))
        largest = -(-largest >> height)
    return levels


def _proofs(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """The leaves with their subroots and proofs, given those of the roots."""
    if len(levels) == 1:  # every leaf is a root
        return levels[0].join(above.select("tree", "subroot", "proof"), "tree")
    for nodes in reversed(levels[:-1]):
        above = _lowered(nodes, above, height)
    return above


def manifest(rows: DataFrame, group: str = "lang", order: str = "doc_id", digest: str = "leaf",
             height: int = HEIGHT) -> DataFrame:
    """``row`` (all columns of ``rows``), the ``subroot`` of its group, the ``root`` of all, and the row's ``proof``.

    ``rows`` should hold short columns only, with the digest of each row (see
    :func:`row_digest`).  Groups are ordered by their text in UTF-8, a NULL group
    first.  Rows are ordered by ``order``, NULL first, and rows that tie by their
    digest.  Repeated rows keep a leaf each.  No rows give no rows.  A task handles
    subtrees of ``height`` levels.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = settled(rows.select(F.struct("*").alias("row"), name.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest")))
    levels = _levels(settled(_numbered(leaves, ["order", "digest"]).select("row", "tree", "place", "size", "digest")), height)
    subroots = settled(levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"))
    tops = _levels(settled(_numbered(subroots, ["name"])), height)
    root = tops[-1].select("tree", "place", F.col("digest").alias("subroot"), F.array().cast("array<string>").alias("proof"))
    top = root.select("subroot").first()
    groups = settled(_proofs(tops, root, height).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "proof"))
    return _proofs(levels, groups, height).select("row", "subroot", F.lit(top and top[0]).cast("string").alias("root"), "proof")
