"""Keeping one row per key, on small rows built here."""

import pytest
from pyspark.sql import functions as F

from ledgerhop.operators import versions
from ledgerhop.operators.changes import combined_digest, row_digest, table_digest
from ledgerhop.operators.conform import dedupe_on_key
from ledgerhop.plans import mart
from ledgerhop.plans.copies import load_latest
from ledgerhop.plans.sync import sync_changed_rows
from ledgerhop.sources.store import VersionStore
from tests.test_plans_and_faults import plan_text

ROW = "rowid bigint, tms int, note string"


@pytest.mark.parametrize("sent", [0, 2_000_000])
def test_one_row_per_key_stays_whether_keys_repeat_or_are_null(spark, monkeypatch, sent):
    monkeypatch.setattr(versions, "SENT_KEYS", sent)
    rows = [(1, 5, "only"), (2, 1, "first"), (2, 3, "last"), (2, 2, None), (None, 9, "late"), (None, 8, "early"), (3, None, "undated"), (3, 1, "dated")]
    df = spark.createDataFrame(rows, ROW)
    assert {r["rowid"]: r["note"] for r in dedupe_on_key(df).collect()} == {1: "only", 2: "first", None: "early", 3: "undated"}
    found = load_latest({"t": df, "copies": df.drop("tms")})
    assert sorted(map(str, found["t"].select("note").collect())) == sorted(map(str, df.where("note IN ('only', 'last', 'late', 'dated')").select("note").collect()))
    assert found["copies"].count() == 4 and found["copies"].columns == ["rowid", "note"]


def test_rows_whose_key_is_not_repeated_are_not_shuffled(spark):
    df = spark.range(100).select(F.col("id").alias("rowid"), F.lit(1).alias("tms"), F.lit("x").alias("note"))
    for once in (dedupe_on_key(df), dedupe_on_key(df.drop("tms")), load_latest({"t": df})["t"]):
        assert "Exchange" not in plan_text(once) and once.count() == 100


def test_sales_lines_are_shuffled_for_their_header_only(spark, sf001):
    t = {n: spark.read.parquet(f"{sf001}/llx_{n}.parquet") for n in ("facturedet", "facture", "user")}
    lines = t["facturedet"].dropDuplicates(["rowid"]).localCheckpoint()
    plan = plan_text(mart.fact_ventes(lines, t["facture"], t["user"]))
    assert "hashpartitioning(rowid" not in plan.split("fk_facture")[0]


def test_a_layered_table_is_compared_by_keys_and_digests(spark, tmp_path):
    store, columns = VersionStore(spark, str(tmp_path)), ["rowid", "tms", "note"]
    for rows in ([(k, 0, "a") for k in range(9)], [(k, k % 2, "a") for k in range(1, 10)]):
        source = spark.createDataFrame(rows, ROW)
        sync_changed_rows(spark, {"t": source}, store.root)
    where = store.manifest(store.current())["tables"]["t"]
    digests = store.read(where, ["rowid", row_digest(columns).alias("d")])
    assert where["layers"] and digests.columns == ["rowid", "d"]
    assert combined_digest(digests) == table_digest(source, columns)
