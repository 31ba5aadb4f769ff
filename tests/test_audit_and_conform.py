import pytest


def test_duplicate_third_parties_on_made_up_names(spark):
    # Made-up company names: case, accent form, inner spacing and a distinct name.
    rows = [(1, "Café  Dupont"), (2, "CAFE DUPONT"), (3, "Café Dupont "), (4, "Café Durand"), (5, None)]
    soc = spark.createDataFrame(rows, "rowid bigint, nom string")
    from ledgerhop.operators import audit
    got = sorted(tuple(r) for r in audit.duplicate_third_parties(soc).collect())
    assert got == [(1, 1, "Café  Dupont", 3), (1, 2, "CAFE DUPONT", 3), (1, 3, "Café Dupont ", 3)]
