"""Analyses of sales and stock against plain SQL, and on small rows built here."""

import datetime as dt
import random
from decimal import Decimal

import pytest

from ledgerhop import sqltext
from ledgerhop.plans import analyses, reports
from tests.support import assert_same_rows
from tests.test_plans_and_faults import plan_text

JOBS = {
    "product_companions": analyses.companions,
    "stock_at_month_end": analyses.stock_by_month,
    "fifo_margin": analyses.sales_at_oldest_cost,
    "sales_cube": analyses.sales_on_every_level,
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_analysis_matches_sql(spark, request, name, folder):
    folder = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, folder), sqltext.statement(name), folder)


def test_sums_of_clients_are_dealt_out_evenly_before_they_count_on_every_level(spark, sf001):
    plan = plan_text(analyses.sales_on_every_level(spark, sf001))
    assert "REPARTITION_BY_NUM" in plan


def test_companions_of_a_huge_invoice_meet_in_cells(spark):
    random.seed(1)
    baskets = {1: range(1, 120), 2: [5, 9], 3: [9, 5, 7], 4: [7], 5: [200, 201]}
    sales = spark.createDataFrame([(i, p, "Payée") for i, products in baskets.items() for p in products for _ in range(random.choice((1, 2)))]
                                  + [(6, 5, "Brouillon"), (6, 7, "Brouillon"), (2, 900, "Payée"), (2, None, "Payée")],
                                  "facture_id bigint, produit_id bigint, statut_facture string")
    product = spark.createDataFrame([(p, 0) for p in range(1, 300)] + [(900, 1)], "rowid bigint, fk_product_type int")
    found = {tuple(r) for r in analyses.product_companions(sales, product, cell=7).collect()}
    sets = [set(b) for b in baskets.values()]
    want = set()
    for p in set().union(*sets):
        shared = {q: sum(p in b and q in b for b in sets) for q in set().union(*sets) - {p}}
        best = min(shared, key=lambda q: (-shared[q], q))
        if shared[best]:
            want.add((p, best, shared[best], sum(p in b for b in sets)))
    assert found == want


def test_sales_take_the_oldest_units_even_in_parts(spark, monkeypatch):
    monkeypatch.setattr(analyses, "LINES_PER_CELL", 1)
    day = lambda n: dt.date(2026, 1, n)
    sales = spark.createDataFrame([(1, 7, day(2), Decimal("1.50"), Decimal(100), "Payée"), (2, 7, day(2), Decimal("3.00"), None, "Payée"),
                                   (3, 7, day(3), Decimal("2.00"), Decimal(9), "Payée"), (4, 8, day(1), Decimal("1.00"), Decimal(9), "Payée")],
                                  "ligne_id bigint, produit_id bigint, date_facture date, quantite decimal(12,2), montant_ht decimal(18,4), statut_facture string")
    purchases = spark.createDataFrame([(1, 7, day(9), Decimal("4.00"), Decimal(10), "Payée"), (2, 7, day(1), Decimal("1.00"), Decimal(2), "Payée")],
                                      "ligne_id bigint, produit_id bigint, date_facture date, quantite decimal(12,2), prix_unitaire_ht decimal(18,4), statut_facture string")
    out = {r.ligne_id: (r.quantite_couverte, r.cout_fifo, r.marge_fifo) for r in analyses.fifo_margin(sales, purchases).collect()}
    # One unit at 2 and half a unit at 10, then three at 10, then half a unit of two.
    assert out == {1: (Decimal("1.5"), 7, 93), 2: (3, 30, -30), 3: (Decimal("0.5"), 5, None), 4: (0, 0, None)}


def test_working_days_equal_a_count_day_by_day(spark):
    random.seed(2)
    start = dt.date(1969, 12, 20)
    pairs = [(start + dt.timedelta(random.randrange(40000)), random.randrange(-30, 60)) for _ in range(300)]
    rows = [(i, "x", a, a + dt.timedelta(n)) for i, (a, n) in enumerate(pairs)] + [(-1, None, start, None), (-2, None, None, start)]
    tickets = spark.createDataFrame(rows, "ticket_id int, priorite string, date_creation date, date_cloture date")
    for r in analyses.ticket_working_days(tickets).collect():
        if r.date_creation is None or r.date_cloture is None:
            assert r.jours_ouvres is None
            continue
        low, high = sorted((r.date_creation, r.date_cloture))
        days = sum((low + dt.timedelta(i + 1)).weekday() < 5 for i in range((high - low).days))
        assert r.jours_ouvres == (days if r.date_cloture >= r.date_creation else -days)


def test_resolution_by_priority(spark):
    tickets = spark.createDataFrame([("Haute", 1, 4), ("Haute", 0, None), ("Haute", 1, 1), (None, 0, None)],
                                    "priorite string, est_resolu int, delai_resolution_jours int")
    assert {tuple(r) for r in reports.ticket_resolution_by_priority(tickets).collect()} == {("Haute", 3, 2, 2.5), (None, 1, 0, None)}
