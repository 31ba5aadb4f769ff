import pytest

from ledgerhop import sqltext
from ledgerhop.plans import report_jobs
from tests.support import assert_same_rows, duck_rows

REPORT_JOBS = {
    "proposal_conversion_by_month": report_jobs.proposal_conversion,
    "stock_alerts": report_jobs.stock_alert_list,
    "stock_value_by_warehouse": report_jobs.stock_value_per_warehouse,
    "open_tickets_by_client": report_jobs.open_tickets_per_client,
    "ticket_backlog_by_month": report_jobs.ticket_backlog,
    "client_activity_span": report_jobs.client_activity,
    "sales_by_month": report_jobs.monthly_sales,
    "margin_by_product": report_jobs.product_margins,
    "revenue_by_country": report_jobs.country_revenue,
    "top_clients_by_revenue": report_jobs.top_clients,
    "salesperson_sales": report_jobs.salesperson_totals,
    "vat_balance_by_month": report_jobs.vat_balance,
    "receivables_overdue": report_jobs.overdue_receivables,
    "purchases_by_supplier_month": report_jobs.supplier_purchases_by_month,
    "product_sales_vs_purchases": report_jobs.product_sold_and_bought,
    "sales_by_weekday": report_jobs.weekday_sales,
    "invoice_totals_vs_lines": report_jobs.invoice_header_line_gaps,
}


@pytest.mark.parametrize("name", sorted(REPORT_JOBS))
def test_report_matches_sql(spark, sf001, name):
    assert_same_rows(REPORT_JOBS[name](spark, sf001), sqltext.statement(name), sf001)


@pytest.mark.parametrize("name", ["sales_by_month", "ticket_backlog_by_month", "revenue_by_country",
                                  "top_clients_by_revenue", "invoice_totals_vs_lines"])
def test_report_matches_sql_on_odd_rows(spark, odd, name):
    assert_same_rows(REPORT_JOBS[name](spark, odd), sqltext.statement(name), odd)


def test_distinct_clients_estimate_within_five_percent(spark, sf001):
    est = {r["annee_mois"]: r["n_clients"] for r in report_jobs.distinct_clients_estimate(spark, sf001).collect()}
    _, exact = duck_rows(
        "SELECT strftime(date_facture, '%Y-%m'), count(DISTINCT client_id) FROM "
        "(" + sqltext.statement("fact_ventes") + ") f WHERE statut_facture IN ('Validée', 'Payée') "
        "AND date_facture IS NOT NULL GROUP BY 1", sf001)
    assert set(est) == {m for m, _ in exact}
    for month, n in exact:
        assert abs(est[month] - n) <= 0.05 * n


def test_invoice_quantiles_rank_within_one_percent(spark, sf001):
    got = {r["annee"]: r for r in report_jobs.invoice_amount_quantiles(spark, sf001).collect()}
    _, rows = duck_rows(
        "WITH h AS (SELECT * FROM llx_facture QUALIFY row_number() OVER (PARTITION BY rowid ORDER BY tms DESC) = 1) "
        "SELECT year(datef), list(CAST(total_ttc AS DOUBLE) ORDER BY total_ttc) FROM h "
        "WHERE fk_statut IN (1, 2) AND total_ttc IS NOT NULL AND datef > TIMESTAMP '1900-01-01 00:00:00' GROUP BY 1",
        sf001)
    assert set(got) == {y for y, _ in rows}
    import math
    for year, values in rows:
        n = len(values)
        assert got[year]["n_factures"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            v = got[year][col]
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            slack = 0.01 * n
            assert lo - slack <= target <= hi + slack, (year, col)


def test_dialect_differences_week_numbers(spark, sf001):
    rows = {(r["view_name"], r["column_name"]): r["n_rows_differing"]
            for r in report_jobs.dialect_differences(spark, sf001).collect()}
    assert rows[("dim_date", "semaine_annee")] == 2148
    assert all(n > 0 for n in rows.values())
    assert ("tickets", "priorite") in rows
    assert ("fact_ventes", "montant_ht") not in rows
