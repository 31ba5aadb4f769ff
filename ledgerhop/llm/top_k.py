"""Exact search for the vectors with the highest inner products, by branch and bound.

Vectors are dealt into shards of bounded size, and each shard becomes a ball tree.
A query's product with any vector in a ball is at most its product with the
centre plus its own length times the radius.  A query first searches one shard.
The score of its k-th best find then goes along to all other shards, where only
balls that can reach it are opened, the most promising ones first.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from ledgerhop.llm.shared import settled

SHARD, BLOCK = 1 << 14, 1 << 12   # vectors in a tree, and queries that search it together
LEAF = 256                        # vectors in the smallest balls
SLACK = 1e-9                      # rounding of a bound, relative to the lengths


class BallTree:
    """Vectors in the order of their smallest balls, and the balls of every level."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        order, bounds = np.arange(len(ids)), np.array([0, len(ids)])
        self.levels = []
        while True:
            parts = [order[a:b] for a, b in zip(bounds, bounds[1:])]
            centres = np.array([vectors[part].mean(axis=0) for part in parts])
            radii = np.array([np.sqrt(((vectors[part] - centre) ** 2).sum(axis=1).max()) for part, centre in zip(parts, centres)])
            self.levels.append((centres, radii))
            if max(map(len, parts)) <= LEAF:
                break
            halves = []
            for part in parts:  # at the middle of the widest direction
                widest = np.ptp(vectors[part], axis=0).argmax()
                halves += np.array_split(part[np.argsort(vectors[part, widest], kind="stable")], 2)
            order, bounds = np.concatenate(halves), np.cumsum([0, *map(len, halves)])
        self.vectors, self.ids, self.bounds = vectors[order], ids[order], bounds

    def search(self, queries: np.ndarray, own: np.ndarray, least: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query index, id and score of the ``k`` best vectors that reach ``least``, the query's own id left out."""
        length = np.sqrt((queries ** 2).sum(axis=1))[:, None]
        reach = np.full((len(queries), 1), np.inf)
        for depth, (centres, radii) in enumerate(self.levels):
            bound = queries @ centres.T + length * (radii + SLACK * (radii + np.sqrt((centres ** 2).sum(axis=1))))
            reach = np.where(np.repeat(reach, 2 if depth else 1, axis=1) >= least[:, None], bound, -np.inf)
        ranked = np.argsort(-reach, axis=1)
        found = tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, float))
        at, wave, least = 0, 1, least.copy()
        while at < ranked.shape[1]:
            some = ranked[:, at:at + wave]
            query, column = np.nonzero(np.take_along_axis(reach, some, axis=1) >= least[:, None])
            if at and not len(query):
                break
            leaf, new = some[query, column], [found]
            for ball in np.unique(leaf[reach[query, leaf] > -np.inf]):
                who, part = query[leaf == ball], slice(self.bounds[ball], self.bounds[ball + 1])
                scores = queries[who] @ self.vectors[part].T
                i, j = np.nonzero((scores >= least[who, None]) & (self.ids[part] != own[who, None]))
                new.append((who[i], self.ids[part][j], scores[i, j]))
            found = tuple(np.concatenate(x) for x in zip(*new))
            order = np.lexsort((found[1], -found[2], found[0]))
            place = np.arange(len(order)) - np.searchsorted(found[0][order], found[0][order])
            found = tuple(x[order[place < k]] for x in found)
            full = place[place < k] == k - 1
            least[found[0][full]] = np.maximum(least[found[0][full]], found[2][full])
            at, wave = at + wave, wave * 2
        return found


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each query block's vectors: ``vectors`` and ``queries`` meet in (shard, block)."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, scores, asked = (np.zeros(0, kind) for kind in (np.int64, float, np.int64))
        if len(left) and len(right):
            own = right["id"].to_numpy()
            tree = BallTree(_matrix(left["vector"]), left["id"].to_numpy())
            who, ids, scores = tree.search(_matrix(right["vector"]), own, right["least"].to_numpy(), k)
            asked = own[who]
        return pa.table({"query_id": asked, "id": ids, "score": scores})

    return (vectors.groupBy("shard", "block").cogroup(queries.groupBy("shard", "block"))
            .applyInArrow(run, "query_id long, id long, score double"))


def nearest(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score`` (double, exact
    for whole numbers below 2^53).  Equal scores rank by id.  A row is never a
    find of a query with its own id.  Rows without an id or a vector, or with a
    NULL or non-finite component, take no part.  Shorter vectors count as
    filled up with zeros.  Each row that repeats an id can be found; a query
    that repeats an id is asked once, with the smallest of its vectors.
    """
    def usable(df: DataFrame) -> DataFrame:
        return (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"))
                .where("id is not null and vector is not null and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))

    base, asked = usable(vectors), usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    rows, width = base.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked_rows, asked_width = asked.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(width or 0, asked_width or 0, 1)
    shards, blocks = -(-rows // SHARD) or 1, -(-asked_rows // BLOCK) or 1
    padded = F.expr(f"concat(vector, array_repeat(0D, {width} - size(vector)))").alias("vector")
    share = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    base = base.select("id", padded, share(shards, 1).alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"))
    asked = asked.select("id", padded, share(blocks, 2).alias("block"), share(shards, 3).alias("home"))
    found = settled(_search(base, asked.select("*", F.col("home").alias("shard"), F.lit(float("-inf")).alias("least")), k))
    if shards > 1:
        reached = found.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score")).alias("reached"))
        others = (asked.join(reached, F.col("id") == F.col("query_id"), "left")
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard <> home")
                  .withColumn("least", F.coalesce("reached", F.lit(float("-inf")))))
        found = found.union(_search(base, others, k))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
