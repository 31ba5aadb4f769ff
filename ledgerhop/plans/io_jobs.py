"""Sources and sinks: scanning, slicing, writing, cloning, snapshots, publishing, copies.

Writes go to folders under the shared work folder.  Row counts of a write are
taken with ``DataFrame.observe`` while the data is written, so counting needs
no second pass; read-back counts come from the Parquet footers.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import POSTGRES
from ledgerhop.operators import conform
from ledgerhop.operators.defaults import default_rules_mysql, default_rules_pg
from ledgerhop.operators.typemap import mysql_to_pg_types, pg_spark_types, table_types
from ledgerhop.plans import mart
from ledgerhop.plans.conform_jobs import catalogue_rows
from ledgerhop.session import for_each_table, new_run_folder
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.ranges import extract_even_slices, extract_ranges
from ledgerhop.sources.store import HadoopFiles, VersionStore, counts_of, new_version_id
from ledgerhop.sources.tables import (
    CATALOGUE_TABLE,
    DEFAULT_PREFIX,
    erp_table_set,
    list_table_names,
    load_table_set,
    read_table,
    scan_tables,
)

SNAPSHOTS_KEPT = 5

log = logging.getLogger(__name__)


def reason(name: str, error: Exception) -> str:
    """The first line of an error, logged with the name of what failed."""
    text = f"{type(error).__name__}: {str(error).strip().splitlines()[0] if str(error).strip() else ''}"
    log.warning("%s failed: %s", name, text)
    return text


def scan_source(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    return scan_tables(spark, root, prefix)


def slice_largest_table(spark: SparkSession, root: str, n: int = 16) -> DataFrame:
    """The sales lines, the largest table, extracted in ``n`` key slices."""
    return extract_ranges(spark, ErpSource(spark, root)["facturedet"], "rowid", n, new_run_folder(spark, "slices"))


def slice_every_table(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Every table of the source, extracted in key ranges of nearly equal row counts."""
    folder = new_run_folder(spark, "even-slices")
    tables = load_table_set(spark, root, prefix)
    parts = for_each_table(lambda item: extract_even_slices(item[1], "rowid", f"{folder}/{item[0]}")
                           .select(F.lit(item[0]).alias("table_name"), "slice", "low_key", "high_key", "n_rows"), sorted(tables.items()))
    if not parts:
        return spark.createDataFrame([], "table_name string, slice int, low_key bigint, high_key bigint, n_rows bigint")
    return reduce(DataFrame.unionByName, parts)


def written_with_count(df: DataFrame, folder: str, compression: str = "snappy") -> int:
    """Write ``df`` as Parquet and return the rows written, counted during the write."""
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.option("compression", compression).parquet(folder)
    return int(obs.get["rows"])


# --- single tables ----------------------------------------------------------------

def write_table(spark: SparkSession, df: DataFrame, store_root: str, name: str) -> DataFrame:
    """Replace a table in a versioned sink and read it back.

    The new rows become a new version and the sink's pointer moves to it, so
    a reader sees the old rows or the new ones, and writing twice leaves the
    same rows, never twice as many.  For a database sink use
    :func:`ledgerhop.sources.store.write_jdbc`, which sends inserts in
    batches of 500 rows.
    """
    store = VersionStore(spark, store_root)
    store.point_to(store.stage({name: df}))
    return store.read_current(name)


def rewrite_tickets(spark: SparkSession, root: str) -> DataFrame:
    """Tickets written twice to a versioned sink and read back."""
    sink = new_run_folder(spark, "write-table")
    t = ErpSource(spark, root)["ticket"]
    write_table(spark, t, sink, "llx_ticket")
    return write_table(spark, t, sink, "llx_ticket")


def clone_table(spark: SparkSession, df: DataFrame, archive_root: str, name: str) -> DataFrame:
    """Copy a table, schema and all rows, into an archive folder; read the copy back."""
    folder = f"{archive_root.rstrip('/')}/{name}.parquet"
    df.write.parquet(folder)
    return spark.read.parquet(folder)


def archive_invoices(spark: SparkSession, root: str) -> DataFrame:
    return clone_table(spark, ErpSource(spark, root)["facture"], new_run_folder(spark, "archive"), "llx_facture")


# --- snapshots ----------------------------------------------------------------------

def take_snapshot(spark: SparkSession, tables: dict[str, DataFrame], snapshot_root: str,
                  keep: int = SNAPSHOTS_KEPT, compression: str = "gzip") -> dict:
    """Compressed, time-stamped copy of every table, read back and counted.

    Each table is counted while it is written and again from the snapshot
    read back; the manifest is written last and says whether the snapshot
    is complete (every table matches, at least one row).  The retention
    index lists the ``keep`` newest complete snapshots; older ones drop out
    of it and are left for the storage lifecycle to remove.
    """
    files = HadoopFiles(spark)
    stamp = new_version_id()
    folder = f"{snapshot_root.rstrip('/')}/{stamp}"
    items = sorted(tables.items())
    counts = for_each_table(lambda item: written_with_count(item[1], f"{folder}/{item[0]}.parquet", compression), items)
    written = {n: c for (n, _), c in zip(items, counts)}
    back = counts_of({n: spark.read.parquet(f"{folder}/{n}.parquet") for n in written})
    complete = bool(back) and all(back[n] == written[n] for n in written) and sum(back.values()) > 0
    info = {"snapshot": stamp, "folder": folder, "complete": complete, "tables": back, "written": written}
    files.write_text(f"{folder}/_MANIFEST.json", json.dumps(info, sort_keys=True))
    index_root = f"{snapshot_root.rstrip('/')}/_INDEX"
    previous = kept_snapshots(spark, snapshot_root)
    retained = (previous + [stamp])[-keep:] if complete else previous
    files.publish_text(f"{index_root}/{stamp}.json", json.dumps({"kept": retained}))
    return info


def snapshot_tables(spark: SparkSession, tables: dict[str, DataFrame], snapshot_root: str,
                    keep: int = SNAPSHOTS_KEPT, compression: str = "gzip") -> DataFrame:
    """Snapshot manifest rows: table, rows read back, and whether they match the source."""
    info = take_snapshot(spark, tables, snapshot_root, keep, compression)
    rows = [(n, info["tables"][n], info["tables"][n] == info["written"][n]) for n in sorted(info["tables"])]
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, matches boolean")


def kept_snapshots(spark: SparkSession, snapshot_root: str) -> list[str]:
    """The snapshots the retention index keeps, oldest first."""
    files = HadoopFiles(spark)
    index_root = f"{snapshot_root.rstrip('/')}/_INDEX"
    entries = [e for e in files.list_names(index_root) if e.endswith(".json")]
    return json.loads(files.read_text(f"{index_root}/{entries[-1]}"))["kept"] if entries else []


def snapshot_source(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_tables(spark, erp_table_set(spark, root), new_run_folder(spark, "snapshots"))


# --- publishing -----------------------------------------------------------------------

def publish_verified(spark: SparkSession, tables: dict[str, DataFrame], store_root: str) -> tuple[DataFrame, bool]:
    """Stage a table set as a new version and make it current only if its counts match.

    Returns the per-table audit and whether the version was published.  A
    refused version stays stored but unreferenced; the previous current
    version stays current.  After publishing, one table is counted through
    the pointer and must equal its staged count.
    """
    store = VersionStore(spark, store_root)
    version = store.stage(tables)
    src = counts_of(tables)
    staged = counts_of(store.tables(version))
    rows = [(n, src[n], staged.get(n, 0), src[n] == staged.get(n, 0)) for n in sorted(src)]
    ok = bool(staged) and all(m for *_, m in rows)
    if ok:
        store.point_to(version)
        probe = sorted(staged)[0]
        if store.read_current(probe).count() != staged[probe]:
            raise RuntimeError(f"{probe} read through the current pointer differs from staging")
    report = spark.createDataFrame(rows, "table_name string, rows_source bigint, rows_staged bigint, matches boolean")
    return report, ok


def publish_source(spark: SparkSession, root: str) -> DataFrame:
    report, _ = publish_verified(spark, erp_table_set(spark, root), new_run_folder(spark, "publish"))
    return report


def load_report(spark: SparkSession, tables: dict[str, DataFrame], sink_root: str) -> DataFrame:
    """Rows written per table during a copy, plus a TOTAL row that fails when it is 0."""
    items = sorted(tables.items())
    counts = for_each_table(lambda item: written_with_count(item[1], f"{sink_root.rstrip('/')}/{item[0]}.parquet"),
                            items)
    rows = [(name, n, "ok" if n > 0 else "empty") for (name, _), n in zip(items, counts)]
    total = sum(n for _, n, _ in rows)
    rows.append(("TOTAL", total, "ok" if total > 0 else "failed"))
    return spark.createDataFrame(rows, "table_name string, rows bigint, status string")


def copy_report(spark: SparkSession, root: str) -> DataFrame:
    return load_report(spark, erp_table_set(spark, root), new_run_folder(spark, "copy"))


# --- copies between dialects --------------------------------------------------------

def with_defaults_metadata(df: DataFrame, defaults: dict[str, str | None]) -> DataFrame:
    """Record each column's translated default in the column metadata of the schema."""
    return df.select(*[
        F.col(c).alias(c, metadata={"default": defaults[c]}) if defaults.get(c) is not None else F.col(c)
        for c in df.columns])


def defaults_by_table(rules: DataFrame, value_col: str) -> dict[str, dict[str, str | None]]:
    out: dict[str, dict[str, str | None]] = {}
    for r in rules.collect():
        out.setdefault(r["table_name"], {})[r["column_name"]] = r[value_col]
    return out


def conform_mysql_to_pg(tables: dict[str, DataFrame], catalogue: DataFrame) -> dict[str, DataFrame]:
    """Each table cast to its PostgreSQL-side Spark types, lower-cased, defaults recorded."""
    types = mysql_to_pg_types(catalogue)
    defaults = defaults_by_table(default_rules_mysql(catalogue), "default_sql")
    cast = {n: with_defaults_metadata(conform.cast_to_types(df, table_types(types, n)), defaults.get(n, {}))
            for n, df in tables.items()}
    return conform.lowercase_names(cast)


def observed_write(df: DataFrame, folder: str) -> dict[str, int]:
    """Write ``df`` and gather its statistics in the same pass: rows and NULLs per column."""
    obs = Observation()
    metrics = [F.count(F.lit(1)).alias("rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"nulls:{c}") for c in df.columns]
    df.observe(obs, *metrics).write.parquet(folder)
    return {k: int(v) for k, v in obs.get.items()}


def copy_mysql_to_pg(spark: SparkSession, tables: dict[str, DataFrame], catalogue: DataFrame,
                     target_root: str) -> DataFrame:
    """Bulk copy to PostgreSQL types with lower-cased names; rows and columns written per table.

    Table statistics (rows and NULLs per column) are gathered while each
    table is written and stored in the version manifest.
    """
    store = VersionStore(spark, target_root)
    version = new_version_id()
    items = sorted(conform_mysql_to_pg(tables, catalogue).items())
    folders = {name: f"{store.version_folder(version)}/{name}.parquet" for name, _ in items}
    observed = for_each_table(lambda item: observed_write(item[1], folders[item[0]]), items)
    stats = {name: s for (name, _), s in zip(items, observed)}
    rows = [(name, stats[name]["rows"], len(df.columns)) for name, df in items]
    if sum(r[1] for r in rows) == 0:
        raise RuntimeError("the copy wrote no rows")
    store.seal(version, folders, {"statistics": stats})
    return spark.createDataFrame(rows, "table_name string, n_rows bigint, n_columns int")


def catalogue_tables(spark: SparkSession, root: str, catalogue: DataFrame, dialect: str) -> dict[str, DataFrame]:
    """The tables of a source database as its catalogue lists them (those stored)."""
    listed = {r[0] for r in catalogue.filter(F.col("source_dialect") == dialect)
              .select("table_name").distinct().collect()}
    return {n: read_table(spark, root, n) for n in list_table_names(spark, root) if n in listed}


def copy_whole_source_to_pg(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    cat = t.catalogue()
    return copy_mysql_to_pg(spark, catalogue_tables(spark, root, cat, "mysql"), cat,
                            new_run_folder(spark, "copy-to-pg"))


def conform_pg_to_mysql(df: DataFrame, catalogue: DataFrame, table: str) -> DataFrame:
    """One table as a lenient MySQL load stores it.

    Values are fitted into the MySQL column widths and ranges first, then one
    row per key is kept (the first loaded), then columns take their MySQL-side
    Spark types with booleans as 0/1.
    """
    rows = catalogue_rows(catalogue.filter(F.col("source_dialect") == POSTGRES), table)
    fitted = conform.coerce_lenient(df, conform.width_rules_pg_to_mysql(rows), flag_column=None)
    if "rowid" in fitted.columns:
        fitted = conform.dedupe_on_key(fitted, "rowid", "tms")
    return conform.cast_to_types(fitted, table_types(pg_spark_types(catalogue), table))


def copy_pg_to_mysql(spark: SparkSession, tables: dict[str, DataFrame], catalogue: DataFrame,
                     target_root: str, extra: dict | None = None) -> tuple[DataFrame, str]:
    """Copy each table to MySQL types; a failing table is reported and the rest go on.

    ``extra`` is stored in the manifest of the version.
    """
    store = VersionStore(spark, target_root)
    version = new_version_id()
    defaults = defaults_by_table(default_rules_pg(catalogue), "value")
    read = counts_of(tables)
    def copy_one(item):
        name, df = item
        try:
            out = with_defaults_metadata(conform_pg_to_mysql(df, catalogue, name), defaults.get(name, {}))
            folder = f"{store.version_folder(version)}/{name}.parquet"
            return name, folder, written_with_count(out, folder)
        except Exception as error:  # a failed table is reported and does not stop the others
            failures[name] = reason(name, error)
            return name, None, None

    failures: dict[str, str] = {}
    rows, folders = [], {}
    for name, folder, written in for_each_table(copy_one, sorted(tables.items())):
        if folder is None:
            rows.append((name, read[name], 0, "failed"))
        else:
            folders[name] = folder
            rows.append((name, read[name], written, "ok"))
    store.seal(version, folders, {"failures": failures, **(extra or {})})
    report = spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, status string")
    return report, version


def copy_prefixed_to_mysql(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    tables = {n: df for n, df in load_table_set(spark, root, DEFAULT_PREFIX).items() if n != CATALOGUE_TABLE}
    report, _ = copy_pg_to_mysql(spark, tables, t.catalogue(), new_run_folder(spark, "copy-to-mysql"))
    return report


# --- building the reporting views ---------------------------------------------------

def _view_builders(spark: SparkSession, tables: dict[str, DataFrame], prefix: str, dialect: str,
                   today: dt.date | None):
    def t(name):
        return tables[prefix + name]
    return {
        "dim_client": lambda: mart.dim_client(t("societe"), t("c_country"), dialect),
        "dim_produit": lambda: mart.dim_produit(t("product"), dialect),
        "dim_fournisseur": lambda: mart.dim_fournisseur(t("societe"), t("c_country"), dialect),
        "dim_date": lambda: mart.dim_date(spark, today=today, dialect=dialect),
        "fact_ventes": lambda: mart.fact_ventes(t("facturedet"), t("facture"), t("user"), dialect),
        "fact_achats": lambda: mart.fact_achats(t("facture_fourn_det"), t("facture_fourn"), dialect),
        "pipeline": lambda: mart.pipeline(t("propal"), t("user"), dialect),
        "stock": lambda: mart.stock(t("product_stock"), t("product"), t("entrepot")),
        "tickets": lambda: mart.tickets(t("ticket"), t("societe"), t("user"), dialect),
    }


def build_mart(spark: SparkSession, tables: dict[str, DataFrame], out_root: str,
               prefix: str = DEFAULT_PREFIX, dialect: str = POSTGRES, today: dt.date | None = None) -> DataFrame:
    """Build the nine ``v_bi_`` views as tables; a view that cannot be built is reported.

    Each built view is written to ``<out_root>/v_bi_<name>.parquet`` and
    registered as a temporary view of the same name.
    """
    def build_one(item):
        name, build = item
        view = f"v_bi_{name}"
        try:
            return view, written_with_count(build(), f"{out_root.rstrip('/')}/{view}.parquet"), "ok"
        except Exception as error:  # a view that cannot be built is reported and skipped
            reason(view, error)
            return view, None, "failed"

    rows = for_each_table(build_one, list(_view_builders(spark, tables, prefix, dialect, today).items()))
    for view, _, status in rows:
        if status == "ok":
            spark.read.parquet(f"{out_root.rstrip('/')}/{view}.parquet").createOrReplaceTempView(view)
    return spark.createDataFrame(rows, "view_name string, n_rows bigint, status string")


def build_reporting_views(spark: SparkSession, root: str) -> DataFrame:
    tables = load_table_set(spark, root, DEFAULT_PREFIX)
    return build_mart(spark, tables, new_run_folder(spark, "mart"))

