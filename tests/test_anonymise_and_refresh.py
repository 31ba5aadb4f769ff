import base64
import hashlib
import hmac

import pytest
from pyspark.sql import functions as F

from ledgerhop.plans.anonymise import PERSONAL, anonymised_copy, third_parties_without_names
from ledgerhop.plans.refresh import refresh_mart, views_of
from ledgerhop.sources.store import VersionStore
from ledgerhop.sources.tables import load_table_set, read_table

SECRET = b"made up for this test"


def test_replacements_are_keyed_digests_that_keep_joins_and_duplicates(spark, tmp_path):
    names = ["Dupont", "dupont", "Dupont ", None, "", "Dupont"]
    tables = {"p": spark.createDataFrame([(i, n, n) for i, n in enumerate(names)], "rowid int, nom string, town string")}
    out = anonymised_copy(spark, tables, SECRET, str(tmp_path / "a"), {"p": ("nom",)})["p"].orderBy("rowid").collect()
    assert [r.town for r in out] == names
    assert [r.nom for r in out] == [None if n is None else base64.b64encode(
        hmac.new(SECRET, b"p.nom:" + n.encode(), hashlib.sha256).digest()).decode()[:20] for n in names]
    with pytest.raises(ValueError):
        anonymised_copy(spark, tables, b"short", str(tmp_path / "b"))


def test_third_parties_keep_everything_but_their_names(spark, odd):
    source, copy = read_table(spark, odd, "llx_societe"), third_parties_without_names(spark, odd)
    hidden = PERSONAL["llx_societe"]
    assert copy.dtypes == source.dtypes
    assert copy.drop(*hidden).exceptAll(source.drop(*hidden)).isEmpty() and copy.count() == source.count()
    for c in hidden:
        both = source.select("rowid", F.col(c).alias("a")).join(copy.select("rowid", F.col(c).alias("b")), "rowid").where("a IS NOT NULL OR b IS NOT NULL")
        counts = both.agg(F.countDistinct("a"), F.countDistinct("b"), F.countDistinct("a", "b"), F.count_if(F.col("a").isNull() != F.col("b").isNull())).first()
        assert counts[0] == counts[1] == counts[2] and counts[3] == 0


def test_a_refreshed_mart_equals_one_built_afresh(spark, odd, tmp_path):
    tables, store = load_table_set(spark, odd), VersionStore(spark, str(tmp_path))
    refresh_mart(spark, tables | {"llx_facture": tables["llx_facture"].where("rowid % 9 <> 1")}, store.root)
    renamed = F.when(F.col("rowid") == 1, "Other").otherwise(F.col("lastname"))
    today = tables | {"llx_user": tables["llx_user"].withColumn("lastname", renamed), "llx_societe": tables["llx_societe"].where("rowid <> 3")}
    report = {r.view_name: r for r in refresh_mart(spark, today, store.root).collect()}
    for name, view in views_of(today).items():
        stored = store.read_current(name)
        assert stored.exceptAll(view).isEmpty() and view.exceptAll(stored).isEmpty()
        assert report[name].n_rows == view.count()
    assert report["fact_ventes"].n_inserted > 0 and report["fact_ventes"].n_updated > 0    # new lines, and a salesperson's new name
    assert report["dim_produit"][1:4] == (0, 0, 0)
    version = store.current()
    assert all(r[1:4] == (0, 0, 0) for r in refresh_mart(spark, today, store.root).collect()) and store.current() == version
