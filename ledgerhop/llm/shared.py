"""Cutting lineage, joins whose hot keys Spark can split, and thrifty Python workers."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ledgerhop.session import work_root


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so lost executors cost no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_root(df.sparkSession))
    return df.checkpoint()


def spread(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly, whatever key it was grouped by.

    Adaptive execution splits a hot key of a join only where both sides are
    shuffled for that join.  A side that was just aggregated on the same key
    would keep its partitions, so it passes through here first.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def sent_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` (a settled table of a few short columns), broadcast if it has at most ``rows`` rows."""
    return F.broadcast(df) if df.count() <= rows else df


def tidy(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """``run`` (for mapInArrow), which afterwards returns the memory that it no longer needs to the system.

    Spark keeps its Python workers for later stages, so what they hold on to adds up.
    """
    def run_and_release(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return run_and_release
