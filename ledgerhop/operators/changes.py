"""Finding the rows in which two states of a table differ, by key and row digest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhop.session import stored

INSERTED, DELETED, UPDATED, UNCHANGED = "inserted", "deleted", "updated", "unchanged"


def row_digest(columns: list[str]) -> Column:
    """128 bits that stand for a row: two 64-bit hashes of its values and of which of them are NULL."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return F.struct(F.xxhash64(nulls, *columns).alias("a"), F.xxhash64(F.lit(1), *columns, nulls).alias("b"))


def table_digest(df: DataFrame, columns: list[str]) -> tuple[int, int, int]:
    """Rows of a table and the combined digests of all of them, in any order and without a shuffle."""
    return combined_digest(df.select(row_digest(columns).alias("d")))


def combined_digest(digests: DataFrame) -> tuple[int, int, int]:
    """Number and combination of row digests (column ``d``)."""
    d = digests.agg(F.count(F.lit(1)), F.sum(F.pmod("d.a", F.lit(1 << 31))), F.bit_xor("d.b")).first()
    return d[0], d[1] or 0, d[2] or 0


def row_changes(old: DataFrame, new: DataFrame, key: str = "rowid") -> DataFrame:
    """``key`` and ``change`` of every row of two states of a table; each state holds a key once.

    Rows are equal when all columns of ``new`` are, NULL equal to NULL and text byte
    for byte.  Only keys and digests are shuffled.
    """
    digest = row_digest([c for c in new.columns if c != key])
    a = old.select(F.col(key), digest.alias("_old"))
    b = new.select(F.col(key), digest.alias("_new"))
    change = (F.when(F.col("_old").isNull(), INSERTED).when(F.col("_new").isNull(), DELETED)
              .when(F.col("_old") == F.col("_new"), UNCHANGED).otherwise(UPDATED))
    return a.join(b, key, "full_outer").select(key, change.alias("change"))


# --- differences in a copy that is mostly right ---------------------------------------

FANOUT = 256                  # keys of a narrow range, and narrow ranges of a wide one
SENT_RANGES = 1_000_000       # up to so many differing ranges are sent to every task


def _range_digests(df: DataFrame, key: str) -> DataFrame:
    """Row count and combined digest of every narrow key range, stored; each task combines its own rows first."""
    digests = df.select(F.expr(f"floor(`{key}` / {FANOUT})").cast("bigint").alias("range"), row_digest(df.columns).alias("d"))
    return stored(digests.groupBy("range").agg(F.count(F.lit(1)).alias("n"), F.bit_xor("d.a").alias("a"), F.bit_xor("d.b").alias("b")),
                  "range-digests")


def _unlike(source: DataFrame, copy: DataFrame) -> DataFrame:
    """The ranges whose digests differ, or that only one side has."""
    a, b = (df.select("range", F.struct("n", "a", "b").alias(name)) for df, name in ((source, "_source"), (copy, "_copy")))
    return a.join(b, "range", "full_outer").where(~F.col("_source").eqNullSafe(F.col("_copy"))).select("range")


def differing_ranges(source: DataFrame, copy: DataFrame, key: str = "rowid") -> DataFrame:
    """The narrow key ranges (``range``: the key divided by ``FANOUT``) in which two tables differ.

    Each table is read once, and only digests of ranges are shuffled.  Wide ranges
    are compared first, by the combined digests of their parts; the parts are
    compared only where a wide range differs.
    """
    wide = F.expr(f"floor(range / {FANOUT})").cast("bigint")
    narrow = [_range_digests(df.select(*source.columns), key) for df in (source, copy)]
    combined = [df.groupBy(wide.alias("range")).agg(F.sum("n").alias("n"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b")) for df in narrow]
    within = _unlike(*combined).withColumnRenamed("range", "_wide")
    return _unlike(*[df.join(within, wide == F.col("_wide"), "left_semi") for df in narrow])


def locate_differences(source: DataFrame, copy: DataFrame, key: str = "rowid") -> DataFrame:
    """Rows in which a copy differs from its source, and the columns that differ.

    Returns ``row_id``, ``difference`` (missing: only in the source, extra: only in
    the copy, changed) and ``columns_differing`` (for changed rows, in table order).
    Each side holds a key once.  Only rows of differing key ranges are compared.
    """
    ranges = stored(differing_ranges(source, copy, key), "differing-ranges")
    if ranges.count() <= SENT_RANGES:
        ranges = F.broadcast(ranges)
    others = [c for c in source.columns if c != key]

    def searched(df: DataFrame, name: str) -> DataFrame:
        inside = df.join(ranges, F.expr(f"floor(`{key}` / {FANOUT})").cast("bigint") == F.col("range"), "left_semi")
        return inside.select(F.col(key).cast("bigint").alias("row_id"), F.struct(F.lit(1), *others).alias(name))

    both = searched(source, "_source").join(searched(copy, "_copy"), "row_id", "full_outer")
    differing = [F.when(~F.col("_source")[c].eqNullSafe(F.col("_copy")[c]), F.lit(c)) for c in others]
    changed = F.col("_source").isNotNull() & F.col("_copy").isNotNull()
    names = F.when(changed, F.array_compact(F.array(*differing))).otherwise(F.array().cast("array<string>"))
    kind = F.when(F.col("_copy").isNull(), "missing").when(F.col("_source").isNull(), "extra").otherwise("changed")
    return (both.select("row_id", kind.alias("difference"), names.alias("columns_differing"))
            .where((F.col("difference") != "changed") | (F.size("columns_differing") > 0)))
