"""Migration steps with failures at different points, streamed stock, and slices of equal size."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerhop import sqltext
from ledgerhop.plans import steps
from ledgerhop.plans.copies import load_latest
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.ranges import extract_even_slices, slice_number
from ledgerhop.sources.store import VersionStore
from ledgerhop.sources.tables import erp_table_set
from ledgerhop.streaming.stock import maintain_stock
from tests.support import assert_same_rows

NAMES = ["check", "backup", "staging", "migrate", "defaults", "seqfix", "verify", "swap", "done"]


def outcome(journal):
    rows = sorted(journal.collect())
    assert [(r["step_number"], r["step"]) for r in rows] == list(enumerate(NAMES, 1))
    return [r["status"] for r in rows], next((r for r in rows if r["status"] == "failed"), None)


def test_steps_stop_at_the_first_failure_and_publish_only_after_verifying(spark, sf001, tmp_path):
    catalogue, store = ErpSource(spark, sf001).catalogue(), VersionStore(spark, str(tmp_path))
    tables = {n: df for n, df in erp_table_set(spark, sf001).items() if n in ("llx_user", "llx_facture", "llx_product")}
    status, failed = outcome(steps.migrate_step_by_step(spark, load_latest(tables), catalogue, store.root))
    assert status == ["ok"] * 9 and failed is None
    published = store.current()
    assert store.manifest(published)["next_keys"].keys() == tables.keys()
    assert {"llx_facture": "fk_soc"}.items() <= {k["table_name"]: k["column_name"] for k in store.manifest(published)["foreign_keys"]
                                                if k["referenced_table_name"] == "llx_societe"}.items()

    status, failed = outcome(steps.migrate_step_by_step(spark, tables, catalogue, store.root))   # invoices repeat keys
    assert status == ["ok"] * 6 + ["failed"] + ["skipped"] * 2
    assert failed["tables_failed"] == ["llx_facture"] and "llx_facture" in failed["reason"]

    broken = tables | {"llx_user": tables["llx_user"].withColumn("admin", F.lit("no number")), "llx_extra": spark.createDataFrame([(1,)], "x int")}
    status, failed = outcome(steps.migrate_step_by_step(spark, broken, catalogue, store.root))
    assert status == ["failed"] + ["skipped"] * 8 and failed["tables_failed"] == ["llx_extra"]
    del broken["llx_extra"]
    status, failed = outcome(steps.migrate_step_by_step(spark, broken, catalogue, store.root))
    assert status.index("failed") < 6 and failed["tables_failed"] == ["llx_user"]
    status, failed = outcome(steps.migrate_step_by_step(spark, {n: df.limit(0) for n, df in tables.items()}, catalogue, store.root))
    assert status[0] == "failed" and failed["tables_failed"] == [] and failed["reason"]
    assert store.current() == published


def test_stock_counts_each_movement_once_across_restarts_repeats_and_late_rows(spark, sf001, tmp_path):
    t = ErpSource(spark, sf001)
    moved, inbox = t["stock_mouvement"], str(tmp_path / "inbox")
    lookups = t["product_stock"], t["product"], t["entrepot"], str(tmp_path / "t")
    late = F.month("datem") == 2
    for arriving, checkpoint in ((moved.where(~late), "a"), (moved.where(late | F.col("datem").isNull() | (F.col("rowid") % 3 == 0)), "a"),
                                 (moved.where("rowid % 7 = 0"), "a"), (None, "b")):   # the last start has lost its checkpoint
        if arriving is not None:
            arriving.repartition(3).write.mode("append").parquet(inbox)
        out = maintain_stock(spark, inbox, *lookups, str(tmp_path / checkpoint), max_files_per_trigger=2)
    assert_same_rows(out, sqltext.statement("stream_stock_positions"), sf001)


def test_slices_of_equal_size_on_uneven_keys(spark, tmp_path):
    random.seed(6)
    keys = [int(1.01 ** random.uniform(0, 2000)) for _ in range(20_000)] + [77] * 900 + list(range(-500, 0))
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "rowid bigint, x int").repartition(7)
    found = sorted(extract_even_slices(df, "rowid", str(tmp_path / "s"), 1000).collect())
    assert [r["slice"] for r in found] == list(range(len(found))) and sum(r["n_rows"] for r in found) == len(keys)
    assert all(a["high_key"] < b["low_key"] for a, b in zip(found, found[1:]))
    most = max(map(keys.count, set(keys)))
    even = len(keys) / -(-len(keys) // 1000)
    assert all(0.9 * even - most <= r["n_rows"] <= 1.1 * even + most for r in found)
    back = spark.read.parquet(str(tmp_path / "s")).drop("slice")
    assert back.count() == df.count() and df.exceptAll(back).isEmpty()
    assert extract_even_slices(df.limit(0), "rowid", str(tmp_path / "e")).collect() == []


@pytest.mark.parametrize("size", [0, 1, 2, 9, 50])
def test_slice_number_counts_smaller_bounds(spark, size):
    bounds = [3 * i for i in range(size)]
    out = spark.range(-2, 160).select("id", slice_number(F.col("id"), bounds).alias("n")).collect()
    assert all(r["n"] == sum(b < r["id"] for b in bounds) for r in out)
