"""Near-duplicate texts by SimHash, with Golay-code keys to find close fingerprints.

A fingerprint of 64 bits is cut into three segments.  When two fingerprints
differ in at most four bits, either two segments differ in at most one bit
each, or one segment is equal.  The second case is an equality join.  For the
first, each segment is read as a word of the binary Golay code of length 23,
where every word lies within three bits of exactly one codeword.  The codewords
of a word's one-bit neighbours (at most six) include the codeword of any word
one bit away, so two such segments always share a codeword and meet in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_intdigest

from ledgerhop.llm.components import connected_components
from ledgerhop.llm.shared import settled, spread, tidy

MAX_BITS = 4                       # most differing bits that the keys below are complete for
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and width

AT_ONCE = 20_000                   # fingerprints of one key that a task compares with each other
FEW = 8                            # up to so many, pairs of all keys are compared together

GOLAY = 0xC75                      # generator polynomial of the (23, 12) code


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GOLAY << (bit - 11)
    return word


def _tables() -> tuple[np.ndarray, np.ndarray]:
    """The remainder of each single bit, and the error pattern that each remainder stands for."""
    single = [_remainder(1 << bit) for bit in range(23)]
    error = np.zeros(1 << 11, np.int64)
    for size in (1, 2, 3):
        for bits in combinations(range(23), size):
            remainder = 0
            for bit in bits:
                remainder ^= single[bit]
            error[remainder] = sum(1 << bit for bit in bits)
    return np.array(single, np.int64), error


_SINGLE, _ERROR = _tables()


def codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codeword index of each 23-bit word, and of its 23 one-bit neighbours (one row per word)."""
    remainder = np.zeros(len(words), np.int64)
    for bit in range(23):
        remainder ^= np.where(words >> bit & 1, _SINGLE[bit], 0)
    near = words[:, None] ^ (1 << np.arange(23)) ^ _ERROR[remainder[:, None] ^ _SINGLE]
    return (words ^ _ERROR[remainder]) >> 11, near >> 11


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text: each bit as in most of their XXH64 values; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:max(0, len(words) - shingle)] + 1).tolist()]
    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1:].tolist())],
                      ">u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle: int) -> DataFrame:
    """``id`` and ``fingerprint`` (the 64 bits as a long) of each row's whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py(), shingle) for x in batch[1]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch[0], prints], ["id", "fingerprint"])

    return (docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(tidy(run), "id long, fingerprint long"))


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join keys of each fingerprint: the kind of key, then a segment's value or two codeword indices."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        parts = [(prints >> first) & ((1 << width) - 1) for first, width in SEGMENTS]
        row = [np.arange(len(prints))] * len(parts)
        key = [kind << 32 | part for kind, part in enumerate(parts)]
        own, fuzzy = [], []
        for part in parts:
            code, near = codewords(part)
            near = np.sort(np.column_stack([code, near]), axis=1)
            new = np.column_stack([np.ones(len(near), bool), near[:, 1:] != near[:, :-1]])
            own.append(code)
            fuzzy.append((np.nonzero(new)[0], near[new]))
        for kind, (i, j) in enumerate(combinations(range(len(parts)), 2), len(parts)):
            for (index, near), exact, up in ((fuzzy[i], own[j], True), (fuzzy[j], own[i], False)):
                exact = exact[index]
                row.append(index)
                key.append(kind << 32 | (near << 12 | exact if up else exact << 12 | near))
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(key)), *batch.take(pa.array(np.concatenate(row))).columns],
                                         ["key", *batch.schema.names])


def _spanning_links(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Just enough links to connect what close fingerprints connect: each is compared with those not reached yet."""
    left, right, reached = [], [], []
    while len(prints):
        if reached:
            node = reached.pop()
        else:
            node, prints = prints[0], prints[1:]
        close = np.bitwise_count(prints ^ node) <= max_bits
        if close.any():
            found, prints = prints[close], prints[~close]
            left.append(np.full(len(found), node))
            right.append(found)
            reached.extend(found)
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _links_by_key(key: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between rows of equal keys, which lie together."""
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1])) if len(key) else np.zeros(0, np.int64)
    sizes = np.diff(np.append(starts, len(key)))
    found = [_spanning_links(prints[a:a + n], max_bits) for a, n in zip(starts[sizes > FEW].tolist(), sizes[sizes > FEW].tolist())]
    few = np.repeat(sizes <= FEW, sizes)
    key, prints = key[few], prints[few]
    for step in range(1, FEW):
        pair = np.flatnonzero(key[step:] == key[:-step])
        pair = pair[np.bitwise_count(prints[pair] ^ prints[pair + step]) <= max_bits]
        found.append((prints[pair], prints[pair + step]))
    return tuple(np.concatenate(x) for x in zip(*found))


def close_links(prints: DataFrame, max_bits: int = MAX_BITS, at_once: int = AT_ONCE) -> DataFrame:
    """Links (a, b) that connect the distinct ``fingerprint`` values within ``max_bits`` of each other.

    Not every close pair becomes a link, but whatever close pairs connect is
    connected by links.  Fingerprints are sorted by join key, and each task compares
    those of one key with each other and passes on links only.  A key with more than
    ``at_once`` fingerprints is cut into parts, and each two parts meet in a task of
    their own.
    """
    if not 1 <= max_bits <= MAX_BITS:
        raise ValueError(f"max_bits must be from 1 to {MAX_BITS}")

    def output(a: np.ndarray, b: np.ndarray | None = None, key: int | None = None, part: int = 0) -> pa.RecordBatch:
        right = pa.nulls(len(a), pa.int64()) if b is None else pa.array(b.view(np.int64))
        keys = pa.nulls(len(a), pa.int64()) if key is None else pa.array(np.full(len(a), key))
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), right, keys, pa.array(np.full(len(a), part, np.int32))], ["a", "b", "key", "part"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, seen = np.zeros(0, np.int64), np.zeros(0, np.uint64)   # rows of the last key, which may go on
        cut, part = None, 0                                         # the key that is being cut, and its parts so far
        for batch in batches:
            key = np.append(key, batch["key"].to_numpy())
            seen = np.append(seen, batch["fingerprint"].to_numpy().view(np.uint64))
            if cut is not None:
                end = int(np.searchsorted(key, cut, "right"))
                yield output(seen[:end], key=cut, part=part)
                key, seen, part = key[end:], seen[end:], part + 1
            if len(key):
                last = int(np.searchsorted(key, key[-1]))
                yield output(*_links_by_key(key[:last], seen[:last], max_bits))
                key, seen, cut = key[last:], seen[last:], None
            if len(key) > at_once:
                cut, part = int(key[0]), 1
                yield output(seen, key=cut)
                key, seen = key[:0], seen[:0]
        yield output(*_links_by_key(key, seen, max_bits))

    def compare_parts(rows: pa.Table) -> pa.Table:
        a, b = _spanning_links(rows["a"].to_numpy().view(np.uint64), max_bits)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = spread(prints.select("fingerprint")).mapInArrow(tidy(_keys), "key long, fingerprint long")
    found = settled(keys.repartition(tasks, "key").sortWithinPartitions("key").mapInArrow(tidy(compare), "a long, b long, key long, part int"))
    parts = found.where("key IS NOT NULL")
    other = F.explode(F.sequence(F.lit(0), F.col("last"))).alias("other")
    meeting = (parts.join(parts.groupBy("key").agg(F.max("part").alias("last")), "key").select("a", "key", "part", other)
               .groupBy("key", F.least("part", "other"), F.greatest("part", "other")).applyInArrow(compare_parts, "a long, b long"))
    return found.where("key IS NULL").select("a", "b").union(meeting).distinct()


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle: int = 4, max_bits: int = MAX_BITS) -> DataFrame:
    """The group of near copies that each text belongs to.

    Returns ``id``, ``fingerprint`` (its 64 bits as a long) and ``component``
    (the smallest id that a chain of close fingerprints reaches), one row per
    row of ``docs``, whose other columns are ignored.  NULL and empty texts
    have fingerprint 0 and are linked like any other.  Repeated ids keep a row
    each.  Where no row of a group has an id, its component is NULL.
    """
    prints = settled(fingerprints(docs, id_column, text_column, shingle))
    distinct = settled(prints.groupBy("fingerprint").agg(F.min("id").alias("first")))
    found = connected_components(close_links(distinct.select("fingerprint"), max_bits))
    rooted = distinct.join(found, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component"))
    groups = settled(rooted.join(spread(smallest), "root").select("fingerprint", "component"))
    return prints.join(spread(groups), "fingerprint").select("id", "fingerprint", "component")
