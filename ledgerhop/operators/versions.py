"""Choosing one row per key among repeated rows or versions.

The helpers that pick a row are one aggregation on the key: Spark combines
map-side before the shuffle, and a key appears in exactly one reduce task,
so no key's versions are ever collected as a group.  They move whole rows;
:func:`among_repeated` confines that to the rows whose key is repeated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerhop.session import stored

SENT_KEYS = 2_000_000     # up to so many repeated keys are sent to every task


def _pick(df: DataFrame, key: str, order: str, latest: bool) -> DataFrame:
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    # NULL order values rank below every real value.
    rank = F.struct(F.col(order).isNotNull(), F.col(order))
    chosen = F.max_by(row, rank) if latest else F.min_by(row, rank)
    return df.groupBy(key).agg(chosen.alias("_row")).select(*[F.col("_row")[c].alias(c) for c in cols])


def latest_version(df: DataFrame, key: str = "rowid", order: str = "tms") -> DataFrame:
    """The row with the largest ``order`` value for each ``key``."""
    return _pick(df, key, order, latest=True)


def earliest_version(df: DataFrame, key: str = "rowid", order: str = "tms") -> DataFrame:
    """The row with the smallest ``order`` value for each ``key``.

    This is what an insert that ignores duplicate keys keeps when versions are
    read in ``order``: the first one loaded wins.
    """
    return _pick(df, key, order, latest=False)


def distinct_on_key(df: DataFrame, key: str = "rowid") -> DataFrame:
    """One row per key, for tables whose rows with equal keys are copies."""
    return df.dropDuplicates([key])


def among_repeated(df: DataFrame, key: str, pick: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``pick(df)``, where ``pick`` keeps one row per key, without moving rows whose key is not repeated.

    The keys are counted at once, which shuffles nothing else.  Only the rows of
    repeated keys then go through ``pick``; if these keys are too many to send to
    every task, all rows do.  NULL is a key like any other.
    """
    counted = df.groupBy(F.col(key).alias("_repeated")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    repeated = stored(counted.select("_repeated"), "repeated-keys")
    n = repeated.count()
    if n == 0:
        return df
    if n > SENT_KEYS:
        return pick(df)
    same, sent = F.col(key).eqNullSafe(F.col("_repeated")), F.broadcast(repeated)
    return df.join(sent, same, "left_anti").unionByName(pick(df.join(sent, same, "left_semi")))
