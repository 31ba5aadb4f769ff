"""Updating a stored copy, locating differences and refusing rows, on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from ledgerhop.operators import changes
from ledgerhop.operators.changes import locate_differences, row_changes
from ledgerhop.plans import strict_load, sync
from ledgerhop.sources.store import VersionStore

ROW = "rowid bigint, a string, b int"


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_null_and_text_forms_count_as_changes(spark):
    old = spark.createDataFrame([(1, None, 1), (2, "x", None), (3, "é", 3), (4, "x ", 4), (5, "1", None), (6, None, None)], ROW)
    new = spark.createDataFrame([(1, None, 1), (2, None, None), (3, "é", 3), (4, "x", 4), (5, None, 1), (7, None, None)], ROW)
    assert dict(rows_of(row_changes(old, new))) == {
        1: "unchanged", 2: "updated", 3: "updated", 4: "updated", 5: "updated", 6: "deleted", 7: "inserted"}


def test_syncing_applies_changes_in_layers_until_nothing_differs(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sync, "MOST_LAYERS", 2)
    random.seed(3)
    store, table = VersionStore(spark, str(tmp_path)), {k: ("x", 0) for k in range(50)}
    for turn in range(5):
        source = {"t": spark.createDataFrame([(k, *v) for k, v in table.items()], ROW), "empty": spark.createDataFrame([], ROW)}
        before = store.current()
        old = rows_of(store.read_current("t")) if before else []
        report = {r["table_name"]: r for r in sync.sync_changed_rows(spark, source, store.root).collect()}
        assert rows_of(store.read_current("t")) == rows_of(source["t"]) and report["t"]["rows_final"] == len(table)
        if before:
            assert report["t"]["n_inserted"] == report["t"]["n_deleted"] == report["t"]["n_updated"] == 3
            assert rows_of(store.tables(before)["t"]) == old          # the version before stays as it was
        current = store.current()
        again = {r["table_name"]: r for r in sync.sync_changed_rows(spark, source, store.root).collect()}
        assert (again["t"]["n_unchanged"], again["t"]["n_updated"]) == (len(table), 0) and store.current() == current
        chosen = random.sample(sorted(table), 6)
        for k in chosen[:3]:
            del table[k]
        table |= {k: (None, turn + 1) for k in chosen[3:]} | {1000 * (turn + 1) + k: ("new", None) for k in range(3)}
    wider = {"t": source["t"].withColumn("c", F.lit(1))}
    sync.sync_changed_rows(spark, wider, store.root)
    assert rows_of(store.read_current("t")) == rows_of(wider["t"])
    assert store.read_current("empty").count() == 0                   # a table that the source no longer lists is kept


@pytest.mark.parametrize("sent", [0, 1_000_000])
def test_differences_are_found_wherever_they_lie(spark, monkeypatch, sent):
    monkeypatch.setattr(changes, "SENT_RANGES", sent)
    source = {k: ("x", k % 7) for k in [*range(-300, 3000), 2 ** 62, 10 ** 9]}
    copy = dict(source)
    del copy[5], copy[2 ** 62]
    copy |= {-300: (None, source[-300][1]), 2999: ("X", None), 70_000_000: ("x", 1)}
    a, b = (spark.createDataFrame([(k, *v) for k, v in t.items()], ROW) for t in (source, copy))
    assert {r[0]: tuple(r)[1:] for r in locate_differences(a, b.select("b", "rowid", "a")).collect()} == {
        5: ("missing", []), 2 ** 62: ("missing", []), 70_000_000: ("extra", []), -300: ("changed", ["a"]), 2999: ("changed", ["a", "b"])}
    assert locate_differences(a, a).collect() == []
    assert locate_differences(a.limit(0), a.limit(0)).collect() == []
    ranges = {r[0] for r in changes.differing_ranges(a, b).collect()}
    assert ranges == {k // changes.FANOUT for k in (5, 2 ** 62, 70_000_000, -300, 2999)}


def test_a_refused_row_takes_its_children_with_it(spark, tmp_path):
    def column(table, name, nullable="YES", parent=None, target=None, constraint="fk"):
        return "mysql", table, name, nullable, f"{constraint}_{table}_{name}" if parent or constraint == "odd" else None, parent, target

    catalogue = spark.createDataFrame([
        column("client", "rowid", "NO"), column("client", "name", "NO"), column("client", "boss", parent="client", target="rowid"),
        column("invoice", "rowid", "NO"), column("invoice", "client", parent="client", target="rowid"), column("invoice", "code"),
        column("line", "invoice", parent="invoice", target="rowid"), column("line", "code", parent="invoice", target="code"),
        column("line", "other", constraint="odd"), column("line", "lost", parent="nowhere", target="rowid")],
        "source_dialect string, table_name string, column_name string, is_nullable string, constraint_name string, "
        "referenced_table_name string, referenced_column_name string").withColumn("ordinal_position", F.lit(1))
    tables = {
        "client": spark.createDataFrame([(1, "a", None), (2, None, None), (3, "c", 2), (4, "d", 3), (5, "e", 5), (6, None, 99)],
                                        "rowid bigint, name string, boss bigint"),
        "invoice": spark.createDataFrame([(10, 1, "p"), (11, 2, "q"), (12, None, "q"), (13, 4, "r")], "rowid bigint, client bigint, code string"),
        "line": spark.createDataFrame([(20, 10, "p", 7, None), (21, 11, "q", None, None), (22, 12, "q", None, None), (23, 12, "r", None, None),
                                       (24, None, None, None, 1)], "rowid bigint, invoice bigint, code string, other bigint, lost bigint")}
    refused = strict_load.strict_load(spark, tables, catalogue, str(tmp_path))
    assert {(r[0], r[1]): (r[2], r[3]) for r in refused.collect()} == {
        ("client", 2): (1, ["name"]), ("client", 6): (1, ["boss", "name"]), ("client", 3): (2, ["boss"]), ("client", 4): (3, ["boss"]),
        ("invoice", 11): (2, ["client"]), ("invoice", 13): (4, ["client"]),
        ("line", 24): (1, ["lost"]), ("line", 21): (3, ["invoice"]), ("line", 23): (5, ["code"])}
    store = VersionStore(spark, str(tmp_path))
    assert {n: sorted(r["rowid"] for r in df.collect()) for n, df in store.current_tables().items()} == {
        "client": [1, 5], "invoice": [10, 12], "line": [20, 22]}
    aside = store.manifest(store.current())["quarantine"]
    assert [r["row_id"] for r in spark.read.parquet(f"{aside}/invoice.parquet").orderBy("row_id").collect()] == [11, 13]
