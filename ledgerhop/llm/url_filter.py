"""URL rules by a cascade of Bloom filters.

The first filter holds the listed keys.  The second holds the keys of the corpus
that the first one takes for listed by mistake, the third the listed keys that
the second one claims by mistake, and so on until no mistake is left.  For every
key of the corpus the cascade is then exact, and looking up needs no join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from ledgerhop.llm.shared import settled
from ledgerhop.llm.words import scramble

BITS, PROBES = 10, 7               # bits per key, and bits that each key sets
MOST_KEYS = 50_000_000             # keys in a filter: 60 MB in every task

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """The bits of each key in a filter of ``size`` bits."""
    mixed = scramble(keys.view(np.uint64) ^ np.uint64(level * 0x9E3779B97F4A7C15 & (1 << 64) - 1))
    step = scramble(mixed) | np.uint64(1)
    return ((mixed + np.arange(PROBES, dtype=np.uint64)[:, None] * step) % np.uint64(size)).astype(np.int64)


class Cascade:
    """Filters in order; the first that does not hold a key decides."""

    def __init__(self) -> None:
        self.filters: list[np.ndarray] = []

    def holds(self, keys: np.ndarray, level: int) -> np.ndarray:
        words = self.filters[level]
        places = _places(keys, level, 64 * len(words))
        return (words[places >> 6] >> (places & 63).astype(np.uint64) & np.uint64(1)).all(axis=0)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key is listed; exact for keys of the corpus."""
        out, open_ = np.full(len(keys), len(self.filters) % 2 == 1), np.arange(len(keys))
        for level in range(len(self.filters)):
            held = self.holds(keys[open_], level)
            out[open_[~held]] = level % 2 == 1
            open_ = open_[held]
        return out

    def add_level(self, keys: DataFrame) -> int:
        """Add a filter that holds ``keys`` (key: long); returns their number."""
        number, level = keys.count(), len(self.filters)
        if number > MOST_KEYS:
            raise ValueError(f"a filter can hold {MOST_KEYS} keys, not {number}")
        size = max(1, -(-number * BITS // 64))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                places = np.unique(_places(batch["key"].to_numpy(), level, 64 * size))
                words, starts = np.unique(places >> 6, return_index=True)
                bits = np.left_shift(np.uint64(1), (places & 63).astype(np.uint64))
                yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(np.bitwise_or.reduceat(bits, starts).view(np.int64))
                                                  if len(words) else pa.array([], pa.int64())], ["word", "bits"])

        found = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        words = np.zeros(size, np.uint64)
        words[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
        self.filters.append(words)
        return number


def build(universe: DataFrame) -> Cascade:
    """A cascade that is exact for all of ``universe`` (key: long, listed: boolean; distinct)."""
    cascade = Cascade()
    universe = settled(universe)
    while True:
        level = len(cascade.filters)

        def claimed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch["key"].to_numpy()
                for earlier in range(level):  # what all filters so far hold is still open
                    keys = keys[cascade.holds(keys, earlier)]
                yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])

        wrong = universe.where(F.col("listed") == (level % 2 == 0)).select("key").mapInArrow(claimed, "key long")
        if level and wrong.isEmpty():
            return cascade
        cascade.add_level(wrong)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host after the first ``://``, with A-Z lower-cased, and the path; both empty without one."""
    rest = F.coalesce(F.when(F.instr(url, "://") > 0, F.substr(url, F.instr(url, "://") + 3)), F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    return (F.translate(host, UPPER, UPPER.lower()), F.regexp_extract(F.substr(rest, F.length(host) + 1), "^[^?#]*", 0))


def judge(pages: DataFrame, rules: DataFrame, url: str = "url") -> DataFrame:
    """``pages`` judged by the longest rule that fits each url.

    ``rules`` has ``host``, ``path`` and ``verdict`` (allow or block).  A rule fits
    its host and all subdomains where the url's path starts with the rule's.  Of
    rules equally long, the one with the longer host wins; of rules for the same
    host and path, block.  A url that is not listed is allowed.

    Adds a struct ``judged``: ``host``, ``path``, ``rule`` (host and path as one
    text, else NULL) and ``verdict``.  One row per row of ``pages``; a NULL url has
    an empty host and path, which no rule fits.
    """
    rules = settled(rules.where("host is not null and path is not null").groupBy(F.concat("host", "path").alias("rule")).agg(
        F.min("host").alias("host"), F.min("path").alias("path"), F.max(F.col("verdict") == "block").alias("block")))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("letters")).distinct().collect()
    host, path = host_and_path(F.col(url))
    suffixes = [F.when((F.size(F.split("judged.host", r"\.")) >= labels) & (F.length("judged.path") >= letters),
                       F.concat(F.substring_index("judged.host", ".", -labels), F.substring("judged.path", 1, letters)))
                for labels, letters in sorted(shapes, key=lambda x: (x.labels, x.letters))]
    keyed = (pages.withColumn("judged", F.struct(host.alias("host"), path.alias("path")))
             .withColumn("judged", F.col("judged").withField("keys", F.array_compact(F.array(*suffixes)).cast("array<string>"))))
    universe = settled(keyed.select(F.explode("judged.keys").alias("rule")).union(rules.select("rule")).distinct()
                       .join(rules.select("rule", "block"), "rule", "left"))
    for seed in count():
        hashed = universe.groupBy(F.xxhash64(F.lit(seed), "rule").alias("key")).agg(
            F.count("*").alias("n"), F.first(F.col("block").isNotNull()).alias("listed"), F.first("block").alias("block"))
        if hashed.where("n > 1").isEmpty():
            break
    listed = build(hashed.select("key", "listed"))
    blocked = build(hashed.where("listed").select("key", F.col("block").alias("listed")))

    @F.arrow_udf("array<int>")
    def verdicts(keys: pa.Array) -> pa.Array:
        """For each key: 0 not listed, 1 allowed, 2 blocked."""
        flat = keys.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        found = listed.contains(flat).astype(np.int32)
        found[found == 1] += blocked.contains(flat[found == 1])
        ends = np.append(0, np.cumsum(keys.value_lengths().to_numpy(zero_copy_only=False)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))

    hashes = F.transform("judged.keys", lambda key: F.xxhash64(F.lit(seed), key))
    fits = F.expr("""array_max(filter(zip_with(judged.keys, judged.found, (rule, found) -> struct(
                     length(rule) AS letters, length(substring_index(rule, '/', 1)) AS host, rule, found)), x -> x.found > 0))""")
    return (keyed.withColumn("judged", F.col("judged").withField("found", verdicts(hashes)))
            .withColumn("judged", F.col("judged").withField("best", fits))
            .withColumn("judged", F.struct("judged.host", "judged.path", F.col("judged.best.rule").alias("rule"),
                                           F.when(F.col("judged.best.found") == 2, "block").otherwise("allow").alias("verdict"))))
