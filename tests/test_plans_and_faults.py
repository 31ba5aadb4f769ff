"""Physical plan checks, and publishing under injected faults."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from ledgerhop.plans import  io_jobs, views
from ledgerhop.sources.store import VersionStore
from ledgerhop.sources.tables import erp_table_set


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_filters_and_projections_reach_the_scan(spark, sf001):
    plan = plan_text(views.client_dimension(spark, sf001))
    assert "PushedFilters: [In(client, [1,2,3])]" in plan
    schemas = [ln for ln in plan.splitlines() if "ReadSchema" in ln]
    assert len(schemas) == 2 and all("tms:" not in ln and "entity:" not in ln for ln in schemas)


def test_publish_refuses_a_lost_row_and_keeps_the_previous_version(spark, sf001, tmp_path, monkeypatch):
    tables = erp_table_set(spark, sf001)
    root = str(tmp_path / "store")
    _, ok = io_jobs.publish_verified(spark, tables, root)
    assert ok
    store = VersionStore(spark, root)
    before = store.current()
    original = VersionStore.write_table

    def lossy(self, version, name, df, compression="snappy"):
        # Injected fault: the sink drops one row of the ticket table.
        if name == "llx_ticket":
            df = df.limit(df.count() - 1)
        return original(self, version, name, df, compression)

    monkeypatch.setattr(VersionStore, "write_table", lossy)
    report, ok = io_jobs.publish_verified(spark, tables, root)
    assert not ok
    assert {r["table_name"] for r in report.filter(~F.col("matches")).collect()} == {"llx_ticket"}
    assert store.current() == before
    assert store.read_current("llx_ticket").count() == tables["llx_ticket"].count()


def test_publish_refuses_an_empty_table_set(spark, tmp_path):
    report, ok = io_jobs.publish_verified(spark, {}, str(tmp_path / "store"))
    assert not ok and report.count() == 0
    assert VersionStore(spark, str(tmp_path / "store")).current() is None


def test_load_report_fails_when_nothing_is_loaded(spark, tmp_path):
    empty = {"t": spark.createDataFrame([], "rowid bigint")}
    rows = {r["table_name"]: r for r in io_jobs.load_report(spark, empty, str(tmp_path / "sink")).collect()}
    assert (rows["t"]["status"], rows["TOTAL"]["rows"], rows["TOTAL"]["status"]) == ("empty", 0, "failed")


def test_missing_target_table_counts_zero(spark, sf001):
    from ledgerhop.operators import audit
    src = erp_table_set(spark, sf001)
    dst = {n: df for n, df in src.items() if n != "llx_user"}
    rows = {r["table_name"]: r for r in audit.reconcile_counts(audit.count_rows(src), audit.count_rows(dst)).collect()}
    assert (rows["llx_user"]["n_dst"], rows["llx_user"]["matches"]) == (0, False)


def test_rollback_keeps_every_version(spark, sf001, tmp_path):
    from ledgerhop.plans.copies import load_each_key_once
    tables = erp_table_set(spark, sf001)
    root = str(tmp_path / "store")
    io_jobs.publish_verified(spark, tables, root)
    io_jobs.publish_verified(spark, load_each_key_once(tables), root)
    store = VersionStore(spark, root)
    first, second = store.history()
    assert store.rollback() == first
    assert store.current() == first and store.is_sealed(second)
    assert store.tables(second)["llx_facture"].count() < tables["llx_facture"].count()


def test_migration_resumes_after_a_crash_mid_table(spark, sf001, tmp_path):
    from ledgerhop.plans import migrate

    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    straight = migrate.migrate_mysql_to_postgres(spark, sf001, str(tmp_path / "straight"))
    root = str(tmp_path / "store")
    assert migrate.migrate_mysql_to_postgres(spark, sf001, root, run_id="run1", max_tables=3) is None
    store = VersionStore(spark, root)
    assert store.current() is None
    # Injected fault: a task died while writing the next table, leaving part of it behind.
    partial = f"{store.version_folder('run1')}/llx_product-partial.parquet"
    spark.read.parquet(f"{sf001}/llx_product.parquet").limit(10).write.parquet(partial)
    resumed = migrate.migrate_mysql_to_postgres(spark, sf001, root, run_id="run1")
    assert rows(resumed) == rows(straight)
    assert store.current() == "run1"
    assert partial not in store.manifest("run1")["tables"].values()
    assert store.read_current("llx_product").count() == spark.read.parquet(f"{sf001}/llx_product.parquet").count()
    # Running the finished run again changes nothing.
    assert rows(migrate.migrate_mysql_to_postgres(spark, sf001, root, run_id="run1")) == rows(straight)
    assert store.history() == ["run1"]
