"""Checks run before, during and after a migration.

Table sets are ``dict[str, DataFrame]``.  Checks over several tables build
one small result per table and union them, so a whole audit is one Spark
job whose stages run side by side.  Only catalogue rows (bounded by the
schema, not by the data) are brought to the driver to plan the checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import MYSQL, POSTGRES, check_dialect
from ledgerhop.operators.changes import row_digest
from ledgerhop.sources.tables import count_rows

__all__ = [
    "approx_distinct_keys", "compare_rows", "count_rows", "default_coverage", "duplicate_keys",
    "foreign_key_orphans", "foreign_keys", "lost_keys", "next_keys", "reconcile_counts", "reconcile_summary",
    "duplicate_third_parties", "orphan_rows", "required_columns", "required_nulls", "serial_columns",
]


def _union(parts: list[DataFrame], schema: str) -> DataFrame:
    if not parts:
        return SparkSession.getActiveSession().createDataFrame([], schema)
    return reduce(DataFrame.unionByName, parts)


def reconcile_counts(src_counts: DataFrame, dst_counts: DataFrame) -> DataFrame:
    """Source and target row counts per source table; a missing target counts 0."""
    d = dst_counts.select("table_name", F.col("n").alias("n_dst"))
    return (src_counts.select("table_name", F.col("n").alias("n_src"))
            .join(d, "table_name", "left")
            .select("table_name", "n_src",
                    F.coalesce("n_dst", F.lit(0)).cast("bigint").alias("n_dst"),
                    (F.col("n_src") == F.coalesce("n_dst", F.lit(0))).alias("matches")))


def reconcile_summary(report: DataFrame, listed: int = 5) -> DataFrame:
    """Totals, mismatch count, the first mismatching names, and the verdict."""
    mismatch = ~F.col("matches")
    n_mismatch = F.count_if(mismatch).cast("int")
    return report.agg(
        F.coalesce(F.sum("n_src"), F.lit(0)).cast("bigint").alias("total_src"),
        F.coalesce(F.sum("n_dst"), F.lit(0)).cast("bigint").alias("total_dst"),
        n_mismatch.alias("n_mismatch"),
        F.slice(F.sort_array(F.collect_list(F.when(mismatch, F.col("table_name")))), 1, listed)
        .alias("first_mismatches"),
        ((n_mismatch == 0) & (F.count(F.lit(1)) > 0)).alias("passed"),
    )


def serial_columns(catalogue: DataFrame, dialect: str) -> list[tuple[str, str]]:
    """(table, column) of the serial key columns the catalogue declares.

    PostgreSQL: every column whose default calls ``nextval``.  MySQL: per
    table, the first ``auto_increment`` column by position.
    """
    check_dialect(dialect)
    cat = catalogue.filter(F.col("source_dialect") == dialect)
    if dialect == POSTGRES:
        rows = (cat.filter(F.col("column_default").contains("nextval"))
                .select("table_name", "column_name").distinct().collect())
        return sorted((r[0], r[1]) for r in rows)
    rows = (cat.filter(F.col("extra") == "auto_increment")
            .groupBy("table_name")
            .agg(F.min_by("column_name", "ordinal_position").alias("column_name"))
            .collect())
    return sorted((r[0], r[1]) for r in rows)


def next_keys(tables: dict[str, DataFrame], catalogue: DataFrame, dialect: str = POSTGRES) -> DataFrame:
    """Next value of each serial key: largest key plus one, 1 for an empty or absent table.

    PostgreSQL sequences never restart below 1; MySQL auto-increment has no
    such floor.  One aggregate per table covers all of its serial columns.
    """
    serial = serial_columns(catalogue, dialect)
    by_table: dict[str, list[str]] = {}
    for t, c in serial:
        by_table.setdefault(t, []).append(c)
    spark = SparkSession.getActiveSession()
    parts = []
    for table, cols in sorted(by_table.items()):
        df = tables.get(table)
        present = [c for c in cols if df is not None and c in df.columns]
        missing = [c for c in cols if c not in present]
        if present:
            agg = df.agg(*[F.max(c).cast("bigint").alias(f"k{i}") for i, c in enumerate(present)])
            parts.append(agg.select(F.explode(F.array(*[
                F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                         F.col(f"k{i}").alias("m")) for i, c in enumerate(present)])).alias("r"))
                .select("r.*"))
        if missing:
            parts.append(spark.createDataFrame([(table, c, None) for c in missing],
                                               "table_name string, column_name string, m bigint"))
    out = _union(parts, "table_name string, column_name string, m bigint")
    nxt = F.coalesce(F.col("m"), F.lit(0)) + 1
    if dialect == POSTGRES:
        nxt = F.greatest(nxt, F.lit(1))
    return out.select("table_name", "column_name", nxt.cast("bigint").alias("next_value"))


def default_coverage(catalogue: DataFrame) -> DataFrame:
    """Non-serial columns that carry a default, and their distinct tables, per dialect."""
    d = F.col("source_dialect")
    serial = (((d == MYSQL) & F.col("extra").contains("auto_increment"))
              | ((d == POSTGRES) & F.col("column_default").contains("nextval")))
    counted = F.col("column_default").isNotNull() & ~F.coalesce(serial, F.lit(False))
    return (catalogue.groupBy("source_dialect")
            .agg(F.count_if(counted).alias("n_columns"),
                 F.countDistinct(F.when(counted, F.col("table_name"))).alias("n_tables")))


def foreign_keys(catalogue: DataFrame, dialect: str = MYSQL, unnamed: bool = False) -> list[dict]:
    """Declared foreign keys of the catalogue: constraint, child and parent columns.

    A constraint that names no parent table declares no foreign key; with ``unnamed``
    it is listed all the same.
    """
    parent = F.lit(True) if unnamed else F.col("referenced_table_name").isNotNull()
    rows = (catalogue.filter((F.col("source_dialect") == dialect) & F.col("constraint_name").isNotNull() & parent)
            .select("constraint_name", "table_name", "column_name", "referenced_table_name",
                    "referenced_column_name").distinct().collect())
    return sorted((r.asDict() for r in rows), key=lambda r: r["constraint_name"])


def orphan_rows(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Child rows whose non-NULL key finds no parent (left anti join).

    Parent keys may repeat.  They are not made distinct first: an aggregate
    between the shuffle and the join would keep Spark from splitting a hot key.
    """
    keys = parent.select(F.col(parent_column).alias("_parent_key"))
    return (child.filter(F.col(column).isNotNull())
            .join(keys, F.col(column) == F.col("_parent_key"), "left_anti"))


def lost_keys(src: DataFrame, dst: DataFrame, key: str = "rowid") -> DataFrame:
    """How many distinct keys of ``src`` are absent from ``dst``: ``n_lost`` per 64 neighbouring keys, to be summed.

    Each task notes the keys it reads as bits of one number per 64 neighbours, so
    far fewer rows than keys are shuffled where keys are dense.  NULL in ``src``
    counts as one lost key.
    """
    def noted(df: DataFrame, side: str) -> DataFrame:
        bit = F.expr(f"shiftleft(1L, cast(`{key}` & 63 AS int))")
        return df.select(F.expr(f"shiftright(cast(`{key}` AS bigint), 6)").alias("neighbours"),
                         *[(bit if side == name else F.lit(0).cast("bigint")).alias(name) for name in ("src", "dst")])

    held = noted(src, "src").unionByName(noted(dst, "dst")).groupBy("neighbours").agg(
        F.bit_or("src").alias("src"), F.bit_or("dst").alias("dst"), F.count_if(F.col("src").isNull()).alias("n_null"))
    absent = F.bit_count(F.col("src").bitwiseAND(F.bitwise_not("dst")))
    return held.select(F.when(F.col("neighbours").isNull(), (F.col("n_null") > 0).cast("int")).otherwise(absent).cast("bigint").alias("n_lost"))


def foreign_key_orphans(tables: dict[str, DataFrame], catalogue: DataFrame, dialect: str = MYSQL) -> DataFrame:
    """Distinct child rowids per constraint whose key matches no parent row.

    NULL keys are never orphans; a child stored twice counts once; repeated
    parent keys are harmless (the anti join only asks whether one exists).
    A parent table that is absent has no keys, so every non-NULL child key is then
    an orphan.  A constraint that names no parent table gives no row.
    """
    spark = SparkSession.getActiveSession()
    parts = []
    for fk in foreign_keys(catalogue, dialect):
        child = tables.get(fk["table_name"])
        parent = tables.get(fk["referenced_table_name"])
        label = [F.lit(fk["constraint_name"]).alias("constraint_name"),
                 F.lit(fk["table_name"]).alias("table_name"),
                 F.lit(fk["column_name"]).alias("column_name")]
        if child is None:
            parts.append(spark.range(1).select(*label, F.lit(0).cast("bigint").alias("n_orphans")))
            continue
        if parent is None or fk["referenced_column_name"] is None:
            orphans = child.filter(F.col(fk["column_name"]).isNotNull())
        else:
            orphans = orphan_rows(child, fk["column_name"], parent, fk["referenced_column_name"])
        parts.append(orphans.agg(F.countDistinct("rowid").alias("n_orphans")).select(*label, "n_orphans"))
    return _union(parts, "constraint_name string, table_name string, column_name string, n_orphans bigint")


def _multiset_difference(src: DataFrame, dst: DataFrame) -> DataFrame:
    """Rows missing from ``dst`` and rows extra in it, counting multiplicity.

    Rows are told apart by a digest of 128 bits, so the shuffle carries no row itself
    (NULL equals NULL, strings count byte for byte).
    """
    digest = row_digest(src.columns).alias("row")
    both = src.select(digest, F.lit(1).alias("_s"), F.lit(0).alias("_d")).unionByName(
        dst.select(digest, F.lit(0).alias("_s"), F.lit(1).alias("_d")))
    per_row = both.groupBy("row.a", "row.b").agg(F.sum("_s").alias("ns"), F.sum("_d").alias("nd"))
    return per_row.agg(
        F.coalesce(F.sum(F.greatest(F.col("ns") - F.col("nd"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_missing"),
        F.coalesce(F.sum(F.greatest(F.col("nd") - F.col("ns"), F.lit(0))), F.lit(0)).cast("bigint").alias("rows_extra"))


def compare_rows(src: dict[str, DataFrame], dst: dict[str, DataFrame]) -> DataFrame:
    """Row-by-row comparison of each source table with its copy, as multisets."""
    spark = SparkSession.getActiveSession()
    parts = []
    for name, s in sorted(src.items()):
        d = dst.get(name)
        if d is None:
            d = spark.createDataFrame([], s.schema)
        d = d.select(*s.columns)
        parts.append(_multiset_difference(s, d).select(
            F.lit(name).alias("table_name"), "rows_missing", "rows_extra",
            ((F.col("rows_missing") == 0) & (F.col("rows_extra") == 0)).alias("identical")))
    return _union(parts, "table_name string, rows_missing bigint, rows_extra bigint, identical boolean")


def duplicate_keys(tables: dict[str, DataFrame], key: str = "rowid") -> DataFrame:
    """Key values stored in two or more rows, with the number of distinct versions.

    Keys are counted first (a shuffle of the key column only); only the rows
    of repeated keys are then grouped on all columns to count versions.
    """
    parts = []
    for name, df in sorted(tables.items()):
        repeated = (df.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))
                    .filter(F.col("n_rows") >= 2))
        versions = (df.join(repeated.select(key), key, "left_semi").dropDuplicates()
                    .groupBy(key).agg(F.count(F.lit(1)).alias("n_versions")))
        parts.append(repeated.join(versions, key).select(
            F.lit(name).alias("table_name"), F.col(key).cast("bigint").alias("rowid"),
            "n_rows", "n_versions"))
    return _union(parts, "table_name string, rowid bigint, n_rows bigint, n_versions bigint")


def required_columns(catalogue: DataFrame, dialect: str = MYSQL) -> dict[str, list[str]]:
    rows = (catalogue.filter((F.col("source_dialect") == dialect) & (F.col("is_nullable") == "NO"))
            .select("table_name", "column_name", "ordinal_position").distinct().collect())
    out: dict[str, list[tuple[int, str]]] = {}
    for r in rows:
        out.setdefault(r["table_name"], []).append((r["ordinal_position"], r["column_name"]))
    return {t: [c for _, c in sorted(v)] for t, v in out.items()}


def required_nulls(tables: dict[str, DataFrame], catalogue: DataFrame, dialect: str = MYSQL) -> DataFrame:
    """NULL counts in columns declared NOT NULL; columns without NULLs give no row.

    One pass per table counts the NULLs of all its required columns at once.
    """
    required = required_columns(catalogue, dialect)
    parts = []
    for name, df in sorted(tables.items()):
        cols = [c for c in required.get(name, []) if c in df.columns]
        if not cols:
            continue
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"n{i}").cast("bigint").alias("n_nulls")) for i, c in enumerate(cols)])).alias("r"))
            .select("r.*"))
    return _union(parts, "table_name string, column_name string, n_nulls bigint").filter(F.col("n_nulls") > 0)


def approx_distinct_keys(tables: dict[str, DataFrame], key: str = "rowid", lg_k: int = 16) -> DataFrame:
    """Exact rows and estimated distinct keys per table, one pass each.

    The estimate is a mergeable HyperLogLog sketch with 2^``lg_k`` buckets
    (about 0.4% relative error at 16); each task builds a compact binary
    sketch, so only small sketches cross the shuffle.
    """
    parts = [df.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_k)).cast("double").alias("n_keys"))
             .select(F.lit(name).alias("table_name"), "n_rows", "n_keys")
             for name, df in sorted(tables.items())]
    return _union(parts, "table_name string, n_rows bigint, n_keys double")


# Collation under which two third-party names denote the same company: case-
# and accent-insensitive, so precomposed and decomposed accents also match.
NAME_COLLATION = "UNICODE_CI_AI"


def duplicate_third_parties(societe: DataFrame) -> DataFrame:
    """Third parties stored under several rowids with the same name.

    Names match after trimming and collapsing inner spaces, ignoring case
    and accents.  One row per rowid of each such group: the group's id (its
    smallest rowid), the rowid, the name as stored and the group size.
    Blank names are no names.  Groups are counted with a map-side-combined
    aggregation, dealt out evenly and joined back on the collated name, so Spark
    can split a very common name.
    """
    key = F.collate(F.regexp_replace(F.trim(F.col("nom")), r"\s+", " "), NAME_COLLATION)
    named = societe.filter(F.trim(F.regexp_replace("nom", r"\s+", " ")) != "").select("rowid", "nom", key.alias("_name_key"))
    groups = (named.groupBy("_name_key")
              .agg(F.count(F.lit(1)).alias("n_rowids"), F.min("rowid").alias("groupe_id"))
              .filter(F.col("n_rowids") >= 2)
              .repartition(int(societe.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return named.join(groups, "_name_key").select("groupe_id", "rowid", "nom", "n_rowids")

