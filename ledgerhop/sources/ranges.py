"""Extracting a large table in disjoint key slices.

The slices are half-open key ranges of equal width between the smallest and
the largest key, so together they hold every row exactly once, however the
keys are spread and whether or not they repeat.  Each slice is its own read:
a filtered Parquet scan (the range predicate reaches the row-group
statistics) or one JDBC partition with its own ``WHERE`` clause.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.session import for_each_table


@dataclass(frozen=True)
class KeySlice:
    index: int
    low: int   # inclusive
    high: int  # inclusive


def key_bounds(df: DataFrame, key: str) -> tuple[int | None, int | None]:
    """Smallest and largest key (one small aggregate job)."""
    row = df.agg(F.min(key).alias("lo"), F.max(key).alias("hi")).first()
    return row["lo"], row["hi"]


def plan_slices(lo: int, hi: int, n: int) -> list[KeySlice]:
    """``n`` slices of width ``ceil((hi - lo + 1) / n)`` starting at ``lo``."""
    if n < 1:
        raise ValueError("n must be at least 1")
    width = -(-(hi - lo + 1) // n)
    return [KeySlice(i, lo + i * width, lo + (i + 1) * width - 1) for i in range(n)]


def key_slices(df: DataFrame, key: str, n: int) -> list[tuple[KeySlice, DataFrame]]:
    """The table as ``n`` independent filtered reads, one per key slice."""
    lo, hi = key_bounds(df, key)
    if lo is None:
        return []
    k = F.col(key)
    return [(s, df.filter((k >= F.lit(s.low)) & (k <= F.lit(s.high))))
            for s in plan_slices(lo, hi, n)]


def jdbc_slices(spark: SparkSession, url: str, table: str, key: str,
                slices: list[KeySlice], properties: dict) -> DataFrame:
    """Read a database table with one partition per key slice."""
    predicates = [f"{key} >= {s.low} AND {key} <= {s.high}" for s in slices]
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties)


def extract_ranges(spark: SparkSession, df: DataFrame, key: str, n: int, folder: str) -> DataFrame:
    """Extract ``df`` into ``folder`` in ``n`` key slices, and count each slice from its files.

    Every row is written once.  Empty slices are listed too.
    """
    slices = write_key_slices(df, key, n, folder)
    if not slices:
        return spark.createDataFrame([], "slice int, low_bound bigint, high_bound bigint, n_rows bigint")
    bounds = spark.createDataFrame([(s.index, s.low, s.high) for s in slices], "slice int, low_bound bigint, high_bound bigint")
    counted = spark.read.parquet(folder).groupBy("slice").agg(F.count(F.lit(1)).alias("n_rows"))
    return (bounds.join(counted, "slice", "left")
            .select("slice", "low_bound", "high_bound", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows")))


NO_SLICE = "__HIVE_DEFAULT_PARTITION__"     # how partitioned tables name the folder of NULL


def write_key_slices(df: DataFrame, key: str, n: int, folder: str) -> list[KeySlice]:
    """Write ``df`` in ``n`` equal-width key slices, one sub-folder (``slice=<i>``) per slice.

    Each slice is read and written on its own, several at a time.  Its rows go
    straight to its files, so no task has to sort what it reads, however large.
    Returns the slice bounds; empty slices get no folder.  Rows without a key are
    kept in a folder of their own.
    """
    lo, hi = key_bounds(df, key)
    if lo is None:
        return []
    slices = plan_slices(lo, hi, n)
    width = slices[0].high - slices[0].low + 1
    # Integer division: keys near 2^63 would lose precision as doubles.
    filled = {r[0] for r in df.select(F.expr(f"(`{key}` - {lo}) div {width}").alias("slice")).distinct().collect()}
    k = F.col(key)
    reads = [(s.index, df.filter((k >= F.lit(s.low)) & (k <= F.lit(min(s.high, hi))))) for s in slices if s.index in filled]
    if None in filled:
        reads.append((NO_SLICE, df.filter(k.isNull())))
    for_each_table(lambda item: item[1].write.parquet(f"{folder}/slice={item[0]}"), reads)
    return slices


# --- slices of equal row counts -------------------------------------------------------

ROWS_PER_SLICE = 10_000
ERROR = 100     # a slice misses its row count by about two parts in so many


def even_bounds(df: DataFrame, key: str, rows_per_slice: int = ROWS_PER_SLICE) -> list[int]:
    """Largest key of every slice but the last, so that slices hold nearly equally many rows.

    Each task summarises the keys it reads, and Spark merges the summaries, so the
    table is neither sorted nor shuffled.
    """
    n = -(-df.count() // rows_per_slice)
    if n < 2:
        return []
    found = df.agg(F.percentile_approx(key, [i / n for i in range(1, n)], ERROR * n)).first()[0]
    return sorted(set(found or []))


def slice_number(key: Column, bounds: list[int]) -> Column:
    """How many of the sorted ``bounds`` lie below a key, found by looking at about twice the square root of them."""
    step = max(1, isqrt(len(bounds)))
    every = F.array(*[F.lit(b) for b in bounds]).cast("array<bigint>")
    coarse = F.array(*[F.lit(b) for b in bounds[step - 1::step]]).cast("array<bigint>")
    below = F.size(F.filter(coarse, lambda b: b < key)) * step
    return below + F.size(F.filter(F.slice(every, below + 1, F.lit(step)), lambda b: b < key))


def extract_even_slices(df: DataFrame, key: str, folder: str, rows_per_slice: int = ROWS_PER_SLICE) -> DataFrame:
    """Extract a table into key ranges of nearly equal row counts, one sub-folder each, in one scan.

    Returns ``slice`` (from 0, by ascending key), ``low_key``, ``high_key`` and ``n_rows``,
    read from the files written.  Rows of one key stay together, so a key with many rows
    makes its slice larger.  Slices without rows are left out.
    """
    if df.isEmpty():
        return df.sparkSession.createDataFrame([], "slice int, low_key bigint, high_key bigint, n_rows bigint")
    bounds = even_bounds(df, key, rows_per_slice)
    df.withColumn("slice", slice_number(F.col(key), bounds)).write.partitionBy("slice").parquet(folder)
    return (df.sparkSession.read.parquet(folder).groupBy(F.col("slice").cast("int").alias("slice"))
            .agg(F.min(key).alias("low_key"), F.max(key).alias("high_key"), F.count(F.lit(1)).alias("n_rows")))
