"""Exact duplicates by content-defined chunks.

Each text is cut where its own bytes say so, so equal passages give equal
chunks wherever they stand.  A text's recipe is the ordered list of its chunk
identifiers.  Texts are compared by recipe: a long document's bytes move once,
to verify identifiers, and never to be compared with another document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerhop.llm.shared import settled, spread, tidy
from ledgerhop.llm.words import slices

MEAN_CHUNK = 4096                   # bytes, a power of two
SHORTEST, LONGEST = 1024, 32768
SLICE_BYTES = 4 << 20               # text whose chunks a task compares before it passes them on

_WINDOW = 8                         # bytes that decide on a cut
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_BLANK = bytes(0x20 if x in range(0x09, 0x0E) else x for x in range(256))


def normalised(text: str | None) -> bytes:
    """UTF-8 of a text with each run of ASCII white space as one space; a NULL is empty."""
    data = (text or "").encode().translate(_BLANK)
    while b"  " in data:
        data = data.replace(b"  ", b" ")
    return data


def chunks(data: bytes) -> list[bytes]:
    """Cut after every window whose hash starts with zeros, but into pieces of bounded length."""
    cuts = [0]
    if len(data) > SHORTEST:
        windows = np.ndarray(len(data) - _WINDOW + 1, "<u8", data, strides=(1,))
        zeros = np.uint64(65 - MEAN_CHUNK.bit_length())
        for cut in [*(np.flatnonzero(windows * _FACTOR >> zeros == 0) + _WINDOW).tolist(), len(data)]:
            while cut - cuts[-1] > LONGEST:
                cuts.append(cuts[-1] + LONGEST)
            if cut - cuts[-1] >= SHORTEST:
                cuts.append(cut)
    if cuts[-1] < len(data) or len(cuts) == 1:
        cuts.append(len(data))
    return [data[a:b] for a, b in zip(cuts, cuts[1:])]


def _identifier(chunk: bytes, seed: int) -> bytes:
    return hashlib.blake2b(chunk, digest_size=16, salt=seed.to_bytes(8, "little")).digest()


def recipes(texts: DataFrame, seed: int) -> DataFrame:
    """``id``, the normalised text's SHA-256 and its chunk identifiers, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, lists = [], []
            for text in batch[1]:
                data = normalised(text.as_py())
                digests.append(hashlib.sha256(data).hexdigest())
                lists.append([_identifier(chunk, seed) for chunk in chunks(data)])
            yield pa.RecordBatch.from_arrays([batch[0], pa.array(digests, pa.string()), pa.array(lists, pa.list_(pa.binary()))],
                                             ["id", "text_sha256", "recipe"])

    return texts.mapInArrow(tidy(run), "id long, text_sha256 string, recipe array<binary>")


def ambiguous(texts: DataFrame, seed: int) -> DataFrame:
    """Identifiers that stand for several different chunks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            distinct = list({chunk for text in batch["text"] for chunk in chunks(normalised(text.as_py()))})
            own = [_identifier(chunk, seed) for chunk in distinct]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.binary()) for x in (own, distinct)], ["identifier", "chunk"])

    return (texts.mapInArrow(tidy(run), "identifier binary, chunk binary").groupBy("identifier")
            .agg(F.min("chunk").alias("low"), F.max("chunk").alias("high")).where("low <> high").select("identifier"))


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Which rows hold equal texts, white space aside, and which of them stays.

    Returns ``id``, ``keep_id`` (smallest id of the group), ``group_size``,
    ``kept`` and ``text_sha256``, one row per row of ``docs``, whose other
    columns are ignored.  NULL texts equal empty ones.  A row without an id
    stays only where no row of its group has one.  Rows that repeat the id that
    stays are all marked as kept.

    Should an identifier stand for two different chunks, all identifiers are
    computed anew with another seed.
    """
    texts = docs.select(F.col(id_column).cast("long"), F.col(text_column).cast("string").alias("text"))
    seed = next(seed for seed in count() if ambiguous(texts, seed).isEmpty())
    listed = settled(recipes(texts, seed))
    groups = listed.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (listed.join(spread(groups), "recipe")
            .select("id", "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))
