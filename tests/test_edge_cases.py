import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhop.functions.dates import days_between
from ledgerhop.operators import audit
from ledgerhop.operators.conform import cast_column
from ledgerhop.plans import io_jobs, migrate, reports
from ledgerhop.sources.store import HadoopFiles, VersionStore
from ledgerhop.sources.tables import scan_tables
from ledgerhop.streaming.jobs import BucketedUpsert, apply_invoice_changes


def test_only_zero_dates_become_null(spark):
    dates = spark.createDataFrame([("0000-00-00",), ("0000-00-00 00:00:00",), ("2024-02-29",), (None,)], "d string")
    cast = cast_column(F.col("d"), T.StringType(), "date")
    assert [r[0] for r in dates.select(cast).collect()] == [None, None, dt.date(2024, 2, 29), None]
    with pytest.raises(PySparkException, match="CAST_INVALID_INPUT"):  # made-up broken date
        spark.createDataFrame([("2024-13-77",)], "d string").select(cast).collect()


def test_days_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        rows = spark.createDataFrame([(dt.datetime(2024, 10, 26, 12), dt.datetime(2024, 10, 27, 11, 45)),
                                      (dt.datetime(2024, 3, 30, 12), dt.datetime(2024, 3, 31, 12))], "a timestamp_ntz, b timestamp_ntz")
        assert [r[0] for r in rows.select(days_between(F.col("a"), F.col("b"))).collect()] == [0, 1]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_dialect_without_defaults_has_a_row(spark):
    catalogue = spark.createDataFrame([("mysql", "t", "a", None, ""), ("postgres", "t", "a", "1", "")],
                                      "source_dialect string, table_name string, column_name string, column_default string, extra string")
    assert sorted(map(tuple, audit.default_coverage(catalogue).collect())) == [("mysql", 0, 0), ("postgres", 1, 1)]


def test_blank_names_are_no_company(spark):
    parties = spark.createDataFrame([(1, " "), (2, ""), (3, None), (4, "Été  SA"), (5, "ete sa ")], "rowid bigint, nom string")
    assert sorted((r.groupe_id, r.rowid) for r in audit.duplicate_third_parties(parties).collect()) == [(4, 4), (4, 5)]


def test_orphans_with_a_hot_key_and_repeated_parents(spark):
    child = spark.range(3000).select("id", F.when(F.col("id") < 2900, 1).otherwise(F.col("id")).alias("k"))
    parent = spark.createDataFrame([(1,), (1,), (2999,)], "rowid bigint")
    orphans = audit.orphan_rows(child, "k", parent, "rowid")
    assert orphans.count() == 99
    assert "Aggregate" not in orphans._jdf.queryExecution().optimizedPlan().toString()


def test_rerun_of_an_old_migration_keeps_the_newer_version(spark, odd, tmp_path):
    store = VersionStore(spark, str(tmp_path))
    tables = {"t": spark.createDataFrame([(1, "x")], "rowid bigint, a string")}
    runs = [migrate.MigrationRun(spark, str(tmp_path), name) for name in ("r1", "r2")]
    for run in (*runs, runs[0]):
        run.copy(tables, None)
        migrate._finish(run, {"t": 1}, floor_at_one=True, snapshot_ok=True)
    assert store.current() == "r2" and store.history() == ["r1", "r2"]


def test_empty_stream_batches_write_no_version(spark, tmp_path):
    store = VersionStore(spark, str(tmp_path / "store"))
    BucketedUpsert(store, "t", "rowid", "tms")(spark.createDataFrame([], "rowid bigint, tms bigint"), 0)
    assert store.current() is None
    spark.createDataFrame([], "rowid bigint, tms timestamp_ntz").write.parquet(str(tmp_path / "in"))
    out = apply_invoice_changes(spark, str(tmp_path / "in"), str(tmp_path / "target"), str(tmp_path / "checkpoint"))
    assert out.columns == ["rowid", "tms"] and out.count() == 0


def test_scan_reads_rows_of_every_prefixed_table(spark, tmp_path):
    spark.range(7).select("id", F.lit("x").alias("b")).write.parquet(str(tmp_path / "llx_a.parquet"))
    spark.range(3).write.parquet(str(tmp_path / "llxb.parquet"))
    assert [tuple(r) for r in scan_tables(spark, str(tmp_path)).collect()] == [("llx_a", 2, 7)]


def test_failed_copy_keeps_its_reason(spark, odd, tmp_path):
    from ledgerhop.sources.erp import ErpSource
    catalogue = ErpSource(spark, odd).catalogue()
    broken = spark.range(2).select(F.col("id").alias("rowid"), F.raise_error(F.lit("made-up fault")).cast("string").alias("label"))
    report, version = io_jobs.copy_pg_to_mysql(spark, {"llx_c_country": broken}, catalogue, str(tmp_path))
    assert report.first().status == "failed"
    assert "llx_c_country" in VersionStore(spark, str(tmp_path)).manifest(version)["failures"]
    assert HadoopFiles(spark).exists(str(tmp_path))


def test_retention_counts_clients_once_per_month(spark):
    day = dt.date
    sales = [(1, day(2024, 1, 5)), (1, day(2024, 1, 9)), (1, day(2024, 3, 1)), (2, day(2024, 1, 31)), (3, day(2024, 3, 2)), (4, None),
             (5, day(1900, 1, 1))]
    fact = spark.createDataFrame([(c, d, "Payée") for c, d in sales] + [(6, day(2024, 1, 1), "Brouillon")],
                                 "client_id bigint, date_facture date, statut_facture string")
    assert sorted(map(tuple, reports.client_cohort_retention(fact).collect())) == [
        ("2024-01", 0, 2, 2, 1.0), ("2024-01", 2, 2, 1, 0.5), ("2024-03", 0, 1, 1, 1.0)]


def test_reorder_takes_the_last_purchase(spark):
    stock = spark.createDataFrame([(1, Decimal(2)), (1, Decimal(1)), (2, None), (3, Decimal(50))], "produit_id bigint, quantite_reelle decimal(12,2)")
    product = spark.createDataFrame([(i, f"P{i}", Decimal(5), Decimal(10)) for i in (1, 2, 3)],
                                    "rowid bigint, ref string, seuil_stock_alerte decimal(12,2), desiredstock decimal(12,2)")
    day = dt.date(2024, 5, 1)
    purchases = spark.createDataFrame(
        [(1, 1, 7, day, Decimal("1.5"), "Payée"), (2, 1, 8, day, Decimal("1.25"), "Validée"), (3, 1, 9, dt.date(2025, 1, 1), Decimal(9), "Brouillon")],
        "ligne_id bigint, produit_id bigint, fournisseur_id bigint, date_facture date, prix_unitaire_ht decimal(18,4), statut_facture string")
    out = {r.produit_id: r for r in reports.reorder_proposal(stock, product, purchases).collect()}
    assert set(out) == {1, 2}
    assert (out[1].quantite_a_commander, out[1].fournisseur_id, out[1].montant_estime) == (Decimal(7), 8, Decimal("8.75"))
    assert (out[2].quantite_reelle, out[2].quantite_a_commander, out[2].prix_dernier_achat) == (Decimal(0), Decimal(10), None)
