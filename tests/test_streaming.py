"""Streams stopped and restarted over files that arrive in several drops."""

from pyspark.sql import functions as F

from ledgerhop import sqltext
from ledgerhop.plans import mart
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.store import VersionStore
from ledgerhop.streaming import jobs as streaming
from tests.support import assert_same_rows
from tests.test_plans_and_faults import plan_text


def _drop(df, folder, first):
    df.write.mode("overwrite" if first else "append").parquet(folder)


def test_ticket_mart_survives_restart_and_late_rows(spark, sf001, tmp_path):
    t = ErpSource(spark, sf001)
    tickets = t["ticket"]
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    # Tickets opened before 2022 arrive first; the rest, including late ones, after a restart.
    _drop(tickets.filter(F.col("datec") < "2022-01-01"), inbox, True)
    streaming.maintain_ticket_mart(spark, inbox, t["societe"], t["user"], f"{work}/t", f"{work}/c")
    _drop(tickets.filter(~(F.col("datec") < "2022-01-01") | F.col("datec").isNull()), inbox, False)
    out = streaming.maintain_ticket_mart(spark, inbox, t["societe"], t["user"], f"{work}/t", f"{work}/c")
    view = mart.tickets(tickets, t["societe"], t["user"])
    assert out.columns == view.columns and out.count() == view.count()
    assert out.exceptAll(view).isEmpty()


def test_daily_totals_corrected_by_late_lines(spark, sf001, tmp_path):
    t = ErpSource(spark, sf001)
    lines = t["facturedet"]
    inbox, work = str(tmp_path / "inbox"), str(tmp_path / "work")
    headers = streaming.current_headers_folder(spark, t["facture"], f"{work}/h")
    _drop(lines.filter(F.col("rowid") % 2 == 0), inbox, True)
    streaming.maintain_daily_sales(spark, inbox, headers, f"{work}/d", f"{work}/c")
    _drop(lines.filter(F.col("rowid") % 2 == 1), inbox, False)
    _drop(lines.filter(F.col("rowid") % 5 == 0), inbox, False)
    out = streaming.maintain_daily_sales(spark, inbox, headers, f"{work}/d", f"{work}/c")
    assert_same_rows(out, sqltext.statement("stream_daily_sales"), sf001)


def test_bucketed_upsert_appends_inserts_and_rewrites_only_changed_buckets(spark, tmp_path):
    from ledgerhop.sources.store import VersionStore
    store = VersionStore(spark, str(tmp_path / "store"))
    upsert = streaming.BucketedUpsert(store, "t", "k", "v", n_buckets=4, compact_after=3)

    def batch(rows):
        return spark.createDataFrame(rows, "k bigint, v bigint, x string")

    upsert(batch([(k, 1, "a") for k in range(40)]), 0)
    first = store.manifest(store.current())["buckets"]
    upsert(batch([(k, 1, "b") for k in range(40, 80)]), 1)        # new keys only: files added, none rewritten
    second = store.manifest(store.current())["buckets"]
    assert all(second[b][:len(first[b])] == first[b] for b in first)
    upsert(batch([(3, 2, "c"), (3, 0, "old")]), 2)                # one key changed twice in one batch
    upsert(batch([(3, 2, "c")]), 3)                                # replay
    out = {r["k"]: (r["v"], r["x"]) for r in store.read_current("t").collect()}
    assert len(out) == 80 and out[3] == (2, "c") and out[50] == (1, "b")
    assert all(len(v) <= 3 for v in store.manifest(store.current())["buckets"].values())


def test_lines_are_split_by_header_also_when_many_headers_are_missing(spark, tmp_path, monkeypatch):
    lines = spark.createDataFrame([(1, 10), (2, 10), (3, 11), (4, None), (5, 12)], "rowid bigint, fk_facture bigint")
    headers = spark.createDataFrame([(10,), (12,)], "rowid bigint")
    for sent in (0, 2_000_000):
        monkeypatch.setattr(streaming, "SENT_KEYS", sent)
        store, taken = VersionStore(spark, f"{tmp_path}/{sent}"), []
        streaming.EarlyLines(store, headers, lambda batch, _: taken.append((plan_text(batch), {r["rowid"] for r in batch.collect()})))(lines, 0)
        assert taken[0][1] == {1, 2, 5} and [r["rowid"] for r in store.read_current("lines").collect()] == [3]
    assert "hashpartitioning(fk_facture" not in taken[-1][0]     # the lines themselves are not shuffled
