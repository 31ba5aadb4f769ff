"""End-to-end migrations, verification, rollback, upserts and exports.

A migration run keeps its state on the shared file system, never in the
driver's memory::

    <store>/runs/<run>/snapshot/...        compressed snapshot of the source, read back and counted
    <store>/runs/<run>/done/<table>.json   one marker per table copied, naming its folder
    <store>/versions/<run>/...             the copied tables; sealed by a manifest at the end

Tables are copied from the snapshot, so every table reads one quiet,
consistent state of the source.  A run that stops part way leaves markers
for the tables it finished and, at worst, one unreferenced partial folder;
starting the same run again skips the finished tables, writes the others to
fresh folders and only then audits, seals and (when the audit passes)
points the store's current version at the result.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhop.functions.dates import MYSQL, POSTGRES
from ledgerhop.operators import audit, conform
from ledgerhop.operators.defaults import default_rules_mysql, default_rules_pg, fill_omitted
from ledgerhop.operators.typemap import mysql_to_pg_types, pg_spark_types
from ledgerhop.operators.versions import latest_version
from ledgerhop.plans import io_jobs
from ledgerhop.plans.copies import key_preserving_copy, load_each_key_once
from ledgerhop.session import for_each_table, new_run_folder, stored
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.store import HadoopFiles, VersionStore, counts_of, new_version_id
from ledgerhop.sources.tables import DEFAULT_PREFIX, erp_table_set, load_table_set

REPORT_SCHEMA = ("table_name string, rows_source bigint, rows_target bigint, matches boolean, "
                 "next_key bigint, published boolean")


def next_row_keys(tables: dict[str, DataFrame], floor_at_one: bool) -> dict[str, int]:
    """Largest rowid plus one per table (1 when empty), in one job."""
    parts = [df.agg(F.max("rowid").cast("bigint").alias("m")).select(F.lit(n).alias("t"), "m")
             for n, df in sorted(tables.items()) if "rowid" in df.columns]
    out = {}
    if parts:
        for r in reduce(DataFrame.unionByName, parts).collect():
            nxt = (r["m"] or 0) + 1 if r["m"] is not None else 1
            out[r["t"]] = max(nxt, 1) if floor_at_one else nxt
    return out


def declared_foreign_keys(catalogue: DataFrame, dialect: str) -> dict:
    """The source's foreign keys for the manifest of a migrated version, so that they can be created again after loading it."""
    columns = ["constraint_name", "table_name", "column_name", "referenced_table_name", "referenced_column_name", "update_rule", "delete_rule"]
    named = catalogue.filter((F.col("source_dialect") == dialect) & F.col("constraint_name").isNotNull() & F.col("referenced_table_name").isNotNull())
    return {"foreign_keys": [r.asDict() for r in named.select(*columns).distinct().orderBy(*columns).collect()]}


class MigrationRun:
    """State of one migration run in a version store."""

    def __init__(self, spark: SparkSession, store_root: str, run_id: str):
        self.spark = spark
        self.store = VersionStore(spark, store_root)
        self.files = HadoopFiles(spark)
        self.run_id = run_id
        self.folder = f"{self.store.root}/runs/{run_id}"

    def snapshot(self, tables: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, int], bool]:
        """The run's snapshot of the source (taken once), its counts and completeness."""
        snap_root = f"{self.folder}/snapshot"
        marker = f"{self.folder}/snapshot.json"
        if not self.files.exists(marker):
            info = io_jobs.take_snapshot(self.spark, tables, snap_root)
            self.files.publish_text(marker, json.dumps(info, sort_keys=True))
        info = json.loads(self.files.read_text(marker))
        snap = {n: self.spark.read.parquet(f"{info['folder']}/{n}.parquet") for n in info["tables"]}
        return snap, info["tables"], info["complete"]

    def done(self) -> dict[str, str]:
        names = self.files.list_names(f"{self.folder}/done")
        return {n[: -len(".json")]: json.loads(self.files.read_text(f"{self.folder}/done/{n}"))["folder"]
                for n in names if n.endswith(".json")}

    def mark_done(self, name: str, folder: str) -> None:
        self.files.publish_text(f"{self.folder}/done/{name}.json", json.dumps({"folder": folder}))

    def copy(self, conformed: dict[str, DataFrame], max_tables: int | None) -> bool:
        """Write the tables not yet done; stop after ``max_tables``.  True when all are done."""
        finished = self.done()
        todo = [(n, df) for n, df in sorted(conformed.items()) if n not in finished]
        batch = todo if max_tables is None else todo[:max_tables]
        for_each_table(lambda item: self.mark_done(item[0], self.store.write_table(self.run_id, item[0], item[1])),
                       batch)
        return len(batch) == len(todo)


def _finish(run: MigrationRun, source_counts: dict[str, int], floor_at_one: bool,
            snapshot_ok: bool, failed: set[str] = frozenset(), extra: dict | None = None) -> DataFrame:
    """Audit the written tables, seal the version and publish it when the audit passes."""
    spark = run.spark
    folders = run.done()
    written = {n: spark.read.parquet(p) for n, p in folders.items()}
    target = counts_of(written)
    keys = next_row_keys(written, floor_at_one)
    names = sorted(set(source_counts) | set(folders))
    rows = [(n, source_counts.get(n, 0), target.get(n, 0), source_counts.get(n, 0) == target.get(n, 0),
             keys.get(n, 1)) for n in names]
    published = (snapshot_ok and bool(rows) and not failed and all(r[3] for r in rows)
                 and sum(target.values()) > 0)
    if not run.store.is_sealed(run.run_id):
        run.store.seal(run.run_id, folders, {"next_keys": keys, "audit_passed": published, **(extra or {})})
    if published and run.run_id not in run.store.history():  # a rerun never undoes a newer version
        run.store.point_to(run.run_id)
    return spark.createDataFrame([(*r, published) for r in rows], REPORT_SCHEMA)


def migrate_mysql_to_postgres(spark: SparkSession, source_root: str, store_root: str,
                              run_id: str | None = None, max_tables: int | None = None) -> DataFrame | None:
    """Copy the whole MySQL-typed source to PostgreSQL types and publish it if it verifies.

    The source is every table its catalogue describes.  Returns the report,
    or None when ``max_tables`` stopped the run before every table was
    copied (run it again with the same ``run_id`` to continue).
    """
    run = MigrationRun(spark, store_root, run_id or new_version_id())
    src = ErpSource(spark, source_root)
    cat = src.catalogue()
    snap, counts, ok = run.snapshot(io_jobs.catalogue_tables(spark, source_root, cat, MYSQL))
    conformed = io_jobs.conform_mysql_to_pg(snap, cat)
    counts = {n.lower(): c for n, c in counts.items()}
    if ok and not run.copy(conformed, max_tables):
        return None
    return _finish(run, counts, floor_at_one=True, snapshot_ok=ok, extra=declared_foreign_keys(cat, MYSQL))


def migrate_postgres_to_mysql(spark: SparkSession, source_root: str, store_root: str,
                              prefix: str = DEFAULT_PREFIX, run_id: str | None = None) -> DataFrame:
    """Copy the prefixed PostgreSQL-typed tables to MySQL types with lenient loading.

    Each key is loaded once, so a source with repeated keys does not verify
    and is not published.  A table that fails is reported and the others
    are still copied.
    """
    run = MigrationRun(spark, store_root, run_id or new_version_id())
    cat = ErpSource(spark, source_root).catalogue()
    snap, counts, ok = run.snapshot(load_table_set(spark, source_root, prefix))
    defaults = io_jobs.defaults_by_table(io_jobs.default_rules_pg(cat), "value")
    finished = run.done()

    def copy_one(item):
        name, df = item
        try:
            out = io_jobs.with_defaults_metadata(io_jobs.conform_pg_to_mysql(df, cat, name), defaults.get(name, {}))
            run.mark_done(name, run.store.write_table(run.run_id, name, out))
            return name, None
        except Exception as error:  # a failed table is reported and does not stop the others
            return name, io_jobs.reason(name, error)

    failures = {n: why for n, why in for_each_table(copy_one, [i for i in sorted(snap.items()) if i[0] not in finished]) if why}
    return _finish(run, counts, floor_at_one=False, snapshot_ok=ok, failed=set(failures), extra={"failures": failures, **declared_foreign_keys(cat, POSTGRES)})


def migrate_source_to_postgres(spark: SparkSession, root: str) -> DataFrame:
    return migrate_mysql_to_postgres(spark, root, new_run_folder(spark, "migrate-to-pg"))


def migrate_source_to_mysql(spark: SparkSession, root: str) -> DataFrame:
    return migrate_postgres_to_mysql(spark, root, new_run_folder(spark, "migrate-to-mysql"))


def migrate_in_steps(spark: SparkSession, root: str, tables_per_step: int = 4) -> DataFrame:
    """MySQL-to-PostgreSQL migration run as a series of bounded invocations.

    Each invocation copies at most ``tables_per_step`` tables and returns;
    the next one resumes from the progress stored by the previous ones, so
    the final report equals that of one uninterrupted run.
    """
    store_root = new_run_folder(spark, "migrate-in-steps")
    run_id = new_version_id()
    while True:
        report = migrate_mysql_to_postgres(spark, root, store_root, run_id, max_tables=tables_per_step)
        if report is not None:
            return report


# --- verification -----------------------------------------------------------------

def verify_migration(src: dict[str, DataFrame], dst: dict[str, DataFrame], catalogue: DataFrame) -> DataFrame:
    """Counts, lost keys and dangling foreign keys of a copy, per source table.

    Every measure is a small aggregate tagged with its table and name; they
    are unioned and pivoted into one row per table in a single job.
    """
    spark = SparkSession.getActiveSession()
    fks = audit.foreign_keys(catalogue)

    def measure(name: str, what: str, df: DataFrame, agg) -> DataFrame:
        return df.agg(agg.cast("bigint").alias("v")).select(
            F.lit(name).alias("t"), F.lit(what).alias("m"), "v")

    parts = []
    for name, s in sorted(src.items()):
        d = dst.get(name)
        if d is None:
            d = spark.createDataFrame([], s.schema)
        dangling = []
        for fk in [f for f in fks if f["table_name"] == name]:
            parent = dst.get(fk["referenced_table_name"])
            if parent is None or fk["referenced_column_name"] is None:
                dangling.append(d.filter(F.col(fk["column_name"]).isNotNull()).select("rowid"))
            else:
                dangling.append(audit.orphan_rows(d, fk["column_name"], parent, fk["referenced_column_name"])
                                .select("rowid"))
        parts += [measure(name, "rows_source", s, F.count(F.lit(1))),
                  measure(name, "rows_target", d, F.count(F.lit(1))),
                  measure(name, "keys_lost", audit.lost_keys(s, d), F.sum("n_lost"))]
        if dangling:
            parts.append(measure(name, "orphans", reduce(DataFrame.unionByName, dangling), F.countDistinct("rowid")))
    long = reduce(DataFrame.unionByName, parts)
    wide = long.groupBy("t").agg(*[
        F.coalesce(F.max(F.when(F.col("m") == m, F.col("v"))), F.lit(0)).cast("bigint").alias(m)
        for m in ("rows_source", "rows_target", "keys_lost", "orphans")])
    rows = [(r["t"], r["rows_source"], r["rows_target"], r["keys_lost"],
             r["rows_source"] == r["rows_target"], r["orphans"]) for r in wide.collect()]
    passed = bool(rows) and all(r[4] for r in rows)
    return spark.createDataFrame([(*r, passed) for r in sorted(rows)],
                                 "table_name string, rows_source bigint, rows_target bigint, keys_lost bigint, "
                                 "matches boolean, orphans bigint, passed boolean")


def verify_key_preserving_copy(spark: SparkSession, root: str) -> DataFrame:
    src = erp_table_set(spark, root)
    return verify_migration(src, key_preserving_copy(spark, src, "verify"), ErpSource(spark, root).catalogue())


# --- rollback -----------------------------------------------------------------------

def rollback_after_second_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publish the tables as stored (A), then a load-once copy (B), then roll back to A."""
    store_root = new_run_folder(spark, "rollback")
    a = erp_table_set(spark, root)
    _, ok_a = io_jobs.publish_verified(spark, a, store_root)
    _, ok_b = io_jobs.publish_verified(spark, load_each_key_once(a), store_root)
    if not (ok_a and ok_b):
        raise RuntimeError("both versions must publish before the rollback")
    store = VersionStore(spark, store_root)
    store.rollback()
    current = store.current_tables()
    diff = {r["table_name"]: r["identical"] for r in audit.compare_rows(a, current).collect()}
    counts = counts_of(current)
    return spark.createDataFrame([(n, counts[n], diff[n]) for n in sorted(current)],
                                 "table_name string, n_rows bigint, same_as_before boolean")


# --- upserts ------------------------------------------------------------------------

def merge_versions(current: DataFrame, changes: DataFrame, key: str = "rowid", order: str = "tms") -> DataFrame:
    """Upsert ``changes`` into ``current``: per key, the row with the latest ``order`` wins.

    Rows whose key has no change pass through a left anti join; only the
    keys the change set touches are regrouped.  Applying the same changes
    again, or in another order, gives the same table.
    """
    keys = changes.select(key).distinct()
    untouched = current.join(keys, key, "left_anti")
    touched = latest_version(current.join(keys, key, "left_semi").unionByName(changes), key, order)
    return untouched.unionByName(touched)


def upsert_table(store: VersionStore, name: str, changes: DataFrame) -> DataFrame:
    """Merge changes into the current version of a table and publish the result."""
    merged = merge_versions(store.read_current(name), changes)
    store.point_to(store.stage({name: merged}))
    return store.read_current(name)


def upsert_invoice_versions(spark: SparkSession, root: str) -> DataFrame:
    """Publish the first version of each invoice, then merge the later versions in, twice."""
    facture = ErpSource(spark, root)["facture"]
    store = VersionStore(spark, new_run_folder(spark, "invoices"))
    first = conform.dedupe_on_key(facture, "rowid", "tms")
    store.point_to(store.stage({"llx_facture": first}))
    changes = facture.join(first.select("rowid", "tms"), ["rowid", "tms"], "left_anti")
    upsert_table(store, "llx_facture", changes)
    return upsert_table(store, "llx_facture", changes)


# --- export with quarantine ---------------------------------------------------------

def export_table_set(spark: SparkSession, tables: dict[str, DataFrame], catalogue: DataFrame,
                     out_root: str, dialect: str = MYSQL) -> DataFrame:
    """Write each table to its folder, rows with NULL in a NOT NULL column to a quarantine.

    Quarantined rows keep their table name, the names of the offending
    columns and the row itself as JSON, so every table shares one
    quarantine schema.
    """
    cat = catalogue.filter(F.col("source_dialect") == dialect)
    declared: dict[str, list[str]] = {}
    for r in cat.select("table_name", "column_name").distinct().collect():
        declared.setdefault(r[0], []).append(r[1])
    required = audit.required_columns(catalogue, dialect)
    read = counts_of(tables)

    def export_one(item):
        name, df = item
        missing = sorted(c for c in declared.get(name, []) if c not in df.columns)
        checks = [F.when(F.col(c).isNull(), F.lit(c)) for c in required.get(name, []) if c in df.columns]
        offending = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
        tagged = df.withColumn("_offending", offending)
        clean = tagged.filter(F.size("_offending") == 0).drop("_offending")
        bad = tagged.filter(F.size("_offending") > 0).select(
            F.lit(name).alias("table_name"), F.col("_offending").alias("columns"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
        n_clean = io_jobs.written_with_count(clean, f"{out_root}/{name}.parquet")
        n_bad = io_jobs.written_with_count(bad, f"{out_root}/_quarantine/{name}.parquet")
        return name, read[name], n_clean, n_bad, missing

    rows = for_each_table(export_one, sorted(tables.items()))
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint, "
                                       "rows_quarantined bigint, missing_columns array<string>")


def export_source(spark: SparkSession, root: str) -> DataFrame:
    return export_table_set(spark, erp_table_set(spark, root), ErpSource(spark, root).catalogue(),
                            new_run_folder(spark, "export"))


# --- defaults for omitted columns ---------------------------------------------------

def _default_plan(catalogue: DataFrame, source_dialect: str):
    """Per table: target column order and types, and the translated defaults (one pass each)."""
    if source_dialect == MYSQL:
        types, rules, value = mysql_to_pg_types(catalogue), default_rules_mysql(catalogue), "default_sql"
    else:
        types, rules, value = pg_spark_types(catalogue), default_rules_pg(catalogue), "value"
    columns: dict[str, list[tuple[int, str, str]]] = {}
    for r in types.collect():
        if r["spark_type"] is not None:
            columns.setdefault(r["table_name"], []).append((r["ordinal_position"], r["column_name"], r["spark_type"]))
    defaults: dict[str, dict[str, str | None]] = {}
    for r in rules.collect():
        defaults.setdefault(r["table_name"], {})[r["column_name"]] = r[value]
    targets = {t: T.StructType([T.StructField(c, T._parse_datatype_string(ty)) for _, c, ty in sorted(cols)])
               for t, cols in columns.items()}
    return targets, defaults


def load_with_defaults(df: DataFrame, table: str, catalogue: DataFrame, now: dt.datetime,
                       source_dialect: str = MYSQL, plan=None) -> DataFrame:
    """Rows of ``table`` loaded into its full catalogue schema, omitted columns defaulted.

    From a MySQL source the target takes the PostgreSQL-side Spark types and
    the translated MySQL defaults; from a PostgreSQL source, the MySQL-side
    types and the translated PostgreSQL defaults.
    """
    targets, defaults = plan or _default_plan(catalogue.filter(F.col("table_name") == table), source_dialect)
    return fill_omitted(df, targets[table], defaults.get(table, {}), now, quoted=source_dialect == MYSQL)


def defaults_report(spark: SparkSession, tables: dict[str, DataFrame], catalogue: DataFrame,
                    now: dt.datetime) -> DataFrame:
    """Load rows that omit columns into the full tables, and report what the translated defaults filled.

    The filled rows are written, and the counts are taken from the tables read back.
    """
    rules = {(r["table_name"], r["column_name"]): (r["rule"], r["default_sql"])
             for r in default_rules_mysql(catalogue).collect()}
    plan = _default_plan(catalogue, MYSQL)
    parts = []
    for name, df in sorted(tables.items()):
        loaded = stored(load_with_defaults(df, name, catalogue, now, MYSQL, plan), f"filled-{name}")
        omitted = [c for c in loaded.columns if c not in df.columns]
        if not omitted:
            continue
        agg = loaded.agg(F.count(F.lit(1)).alias("n"), *[F.count(c).alias(f"f{i}") for i, c in enumerate(omitted)])
        parts.append(agg.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.lit(rules.get((name, c), (None, None))[0]).cast("int").alias("rule"),
                     F.lit(rules.get((name, c), (None, None))[1]).cast("string").alias("default_sql"),
                     F.col(f"f{i}").cast("bigint").alias("rows_filled"), F.col("n").alias("n_rows"))
            for i, c in enumerate(omitted)])).alias("r")).select("r.*"))
    if not parts:
        return spark.createDataFrame([], "table_name string, column_name string, rule int, default_sql string, "
                                         "rows_filled bigint, n_rows bigint")
    return reduce(DataFrame.unionByName, parts)



def load_filled(spark: SparkSession, df: DataFrame, table: str, catalogue: DataFrame, store_root: str,
                source_dialect: str = MYSQL, now: dt.datetime | None = None) -> DataFrame:
    """Load rows that omit columns into the full table, defaults filled in, and read the table back."""
    filled = load_with_defaults(df, table, catalogue, now or dt.datetime.now(), source_dialect)
    return io_jobs.write_table(spark, filled, store_root, table)
