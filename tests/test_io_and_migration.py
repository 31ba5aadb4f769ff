import glob
from pathlib import Path

import pytest
from ledgerhop.plans import io_jobs, migrate
from tests.support import data_root, duck_rows

JOBS = {
    "extract_ranges": io_jobs.slice_largest_table,
    "write_table": io_jobs.rewrite_tickets,
    "clone_table": io_jobs.archive_invoices,
    "snapshot_tables": io_jobs.snapshot_source,
    "publish_verified": io_jobs.publish_source,
    "load_report": io_jobs.copy_report,
    "copy_mysql_to_pg": io_jobs.copy_whole_source_to_pg,
    "build_mart": io_jobs.build_reporting_views,
    "migrate_mysql_to_postgres": migrate.migrate_source_to_postgres,
    "resume_migration_after_stop": migrate.migrate_in_steps,
    "verify_migration": migrate.verify_key_preserving_copy,
    "rollback_to_previous_version": migrate.rollback_after_second_publish,
    "upsert_invoice_versions": migrate.upsert_invoice_versions,
    "export_table_set": migrate.export_source,
}


def per_table(folder):
    """Columns, rows, distinct keys and largest key of every prefixed table stored in a folder."""
    out = {}
    for path in glob.glob(f"{folder}/llx_*.parquet"):
        _, [(rows, keys, largest)] = duck_rows(f"SELECT count(*), count(DISTINCT rowid), max(rowid) FROM '{path}'", folder)
        out[Path(path).stem] = len(duck_rows(f"SELECT * FROM '{path}' LIMIT 0", folder)[0]), rows, keys, largest
    return out


def test_scan_finds_every_prefixed_table(spark, sf001):
    found = {r["table_name"]: (r["n_columns"], r["n_rows"]) for r in io_jobs.scan_source(spark, sf001).collect()}
    assert found == {name: facts[:2] for name, facts in per_table(sf001).items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_key_is_loaded_once_into_mysql_types(spark, folder):
    folder = f"{data_root()}/{folder}"
    facts = per_table(folder)
    copied = io_jobs.copy_prefixed_to_mysql(spark, folder).collect()
    assert sorted(map(tuple, copied)) == sorted((name, rows, keys, "ok") for name, (_, rows, keys, _) in facts.items())
    migrated = migrate.migrate_source_to_mysql(spark, folder).collect()
    assert sorted(map(tuple, migrated)) == sorted(
        (name, rows, keys, rows == keys, largest + 1, False) for name, (_, rows, keys, largest) in facts.items())


def test_key_slices_written_in_one_pass_hold_every_row_once(spark, odd, tmp_path):
    from pyspark.sql import functions as F

    from ledgerhop.sources.ranges import extract_ranges, write_key_slices
    from ledgerhop.sources.tables import read_table
    lines = read_table(spark, odd, "llx_facturedet")
    folder = str(tmp_path / "slices")
    slices = write_key_slices(lines, "rowid", 16, folder)
    back = spark.read.parquet(folder)
    assert back.drop("slice").exceptAll(lines).count() == 0
    assert lines.exceptAll(back.drop("slice")).count() == 0
    per_slice = {r["slice"]: r["count"] for r in back.groupBy("slice").count().collect()}
    expected = {r["slice"]: r["n_rows"] for r in extract_ranges(spark, lines, "rowid", 16, str(tmp_path / "again")).collect()}
    assert {k: v for k, v in expected.items() if v} == per_slice
    for s in slices:
        rows = back.filter(F.col("slice") == s.index)
        assert rows.filter((F.col("rowid") < s.low) | (F.col("rowid") > s.high)).count() == 0


def test_key_slices_are_written_without_sorting_rows(spark, monkeypatch, tmp_path):
    from pyspark.sql import DataFrameWriter

    from ledgerhop.sources.ranges import write_key_slices

    def sorts(*_):
        raise AssertionError("a partitioned write sorts all rows of a task")

    monkeypatch.setattr(DataFrameWriter, "partitionBy", sorts)
    keys = [None, None, -7, -7, 0, 1, 2**40]
    write_key_slices(spark.createDataFrame([(k,) for k in keys], "rowid bigint"), "rowid", 4, str(tmp_path / "slices"))
    found = {(r["slice"], r["rowid"]): r["count"] for r in spark.read.parquet(str(tmp_path / "slices")).groupBy("slice", "rowid").count().collect()}
    assert found == {(None, None): 2, (0, -7): 2, (0, 0): 1, (0, 1): 1, (3, 2**40): 1}


def test_lost_keys_are_counted_by_neighbours(spark):
    from ledgerhop.operators.audit import lost_keys

    def lost(src, dst):
        found = lost_keys(*[spark.createDataFrame([(k,) for k in keys], "rowid bigint") for keys in (src, dst)])
        return sum(r["n_lost"] for r in found.collect())

    assert lost([1, 1, 63, 64, -1, -64, -65, 2**62], [1, 64, -64, 5]) == 4
    assert lost([None, None, 3], [None, 3]) == 1 and lost([3], [None, 3]) == 0 and lost([], [1]) == 0 and lost([1, 2], []) == 2
    dense = spark.range(6400).withColumnRenamed("id", "rowid")
    assert lost_keys(dense, dense.where("rowid % 64 <> 63")).collect() == [(1,)] * 100


def test_a_migrated_version_names_the_foreign_keys_of_its_source(spark, sf001, tmp_path):
    from ledgerhop.sources.store import VersionStore
    migrate.migrate_mysql_to_postgres(spark, sf001, str(tmp_path))
    store = VersionStore(spark, str(tmp_path))
    keys = {(k["table_name"], k["column_name"], k["referenced_table_name"]) for k in store.manifest(store.current())["foreign_keys"]}
    assert ("llx_facturedet", "fk_facture", "llx_facture") in keys


def test_the_index_keeps_the_five_newest_snapshots(spark, tmp_path):
    table = {"t": spark.createDataFrame([(1,)], "rowid int")}
    taken = [io_jobs.take_snapshot(spark, table, str(tmp_path))["snapshot"] for _ in range(6)]
    assert not io_jobs.take_snapshot(spark, {"t": table["t"].limit(0)}, str(tmp_path))["complete"]
    assert io_jobs.kept_snapshots(spark, str(tmp_path)) == taken[1:]
    assert all(spark.read.parquet(f"{tmp_path}/{stamp}/t.parquet").count() == 1 for stamp in taken)


def test_versions_published_at_once_are_both_kept(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    from ledgerhop.sources.store import VersionStore
    store = VersionStore(spark, str(tmp_path))
    versions = [store.stage({"t": spark.createDataFrame([(i,)], "rowid int")}) for i in range(6)]
    with ThreadPoolExecutor(6) as pool:
        list(pool.map(store.point_to, versions))
    assert sorted(store.history()) == sorted(versions) and store.current() == store.history()[-1]
