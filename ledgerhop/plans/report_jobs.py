"""The aggregate reports as jobs over a source folder (PostgreSQL-form views)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import MYSQL, POSTGRES
from ledgerhop.plans import mart, reports
from ledgerhop.sources.erp import ErpSource

# Day on which receivables are aged unless another is given.
RECEIVABLES_AS_OF = dt.date(2026, 6, 30)


def sales_of(t: ErpSource) -> DataFrame:
    return mart.fact_ventes(t["facturedet"], t["facture"], t["user"])


def purchases_of(t: ErpSource) -> DataFrame:
    return mart.fact_achats(t["facture_fourn_det"], t["facture_fourn"])


def _stock(t: ErpSource) -> DataFrame:
    return mart.stock(t["product_stock"], t["product"], mart.warehouses_from_regions(t.plain("region")))


def tickets_of(t: ErpSource) -> DataFrame:
    return mart.tickets(t["ticket"], t["societe"], t["user"])


def proposal_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.proposal_conversion_by_month(mart.pipeline(t["propal"], t["user"]))


def stock_alert_list(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.stock_alerts(_stock(t), t["product"])


def stock_value_per_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return reports.stock_value_by_warehouse(_stock(ErpSource(spark, root)))


def ticket_resolution(spark: SparkSession, root: str) -> DataFrame:
    return reports.ticket_resolution_by_priority(tickets_of(ErpSource(spark, root)))


def open_tickets_per_client(spark: SparkSession, root: str) -> DataFrame:
    return reports.open_tickets_by_client(tickets_of(ErpSource(spark, root)))


def ticket_backlog(spark: SparkSession, root: str) -> DataFrame:
    return reports.ticket_backlog_by_month(spark, ErpSource(spark, root)["ticket"])


def client_activity(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_activity_span(sales_of(ErpSource(spark, root)))


def monthly_sales(spark: SparkSession, root: str) -> DataFrame:
    return reports.sales_by_month(sales_of(ErpSource(spark, root)))


def product_margins(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.margin_by_product(sales_of(t), t["product"])


def country_revenue(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.revenue_by_country(sales_of(t), mart.dim_client(t["societe"], t["c_country"]))


def top_clients(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.top_clients_by_revenue(sales_of(t), t["societe"])


def salesperson_totals(spark: SparkSession, root: str) -> DataFrame:
    return reports.salesperson_sales(sales_of(ErpSource(spark, root)))


def vat_balance(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.vat_balance_by_month(sales_of(t), purchases_of(t))


def overdue_receivables(spark: SparkSession, root: str, as_of: dt.date = RECEIVABLES_AS_OF) -> DataFrame:
    return reports.receivables_overdue(ErpSource(spark, root)["facture"], as_of)


def supplier_purchases_by_month(spark: SparkSession, root: str) -> DataFrame:
    return reports.purchases_by_supplier_month(purchases_of(ErpSource(spark, root)))


def product_sold_and_bought(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.product_sales_vs_purchases(sales_of(t), purchases_of(t))


def weekday_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.sales_by_weekday(sales_of(t), mart.dim_date(spark))


def distinct_clients_estimate(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_clients_by_month(sales_of(ErpSource(spark, root)))


def invoice_amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_invoice_amount_quantiles(ErpSource(spark, root)["facture"])


def invoice_header_line_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return reports.invoice_totals_vs_lines(t["facturedet"], t["facture"])


def dialect_differences(spark: SparkSession, root: str, today: dt.date | None = None) -> DataFrame:
    """Where the PostgreSQL and MySQL forms of five views disagree, per column.

    Both forms are computed side by side from the same joined rows, so each
    view is read and joined once, without the columns that both compute alike; a column counts the rows whose two values
    differ (NULL against a value differs, NULL against NULL does not).
    """
    t = ErpSource(spark, root)
    specs = [
        ("dim_client", mart.client_rows(t["societe"], t["c_country"]), mart.client_columns),
        ("dim_date", mart.calendar_rows(spark), lambda d: mart.calendar_columns(today, d)),
        ("fact_ventes", mart.sales_line_rows(t["facturedet"], t["facture"], t["user"]), mart.sales_columns),
        ("proposals", mart.proposal_rows(t["propal"], t["user"]), mart.proposal_columns),
        ("tickets", mart.ticket_rows(t["ticket"], t["societe"], t["user"]), mart.ticket_columns),
    ]
    parts = []
    for view, rows, columns in specs:
        forms = list(zip(rows.select(*columns(POSTGRES)).columns, columns(POSTGRES), columns(MYSQL)))
        forms = [(name, a, b) for name, a, b in forms if str(a) != str(b)]  # columns computed alike cannot differ
        names, pg, my = zip(*forms)
        both = rows.select(*[c.alias(f"p{i}") for i, c in enumerate(pg)],
                           *[c.alias(f"m{i}") for i, c in enumerate(my)])
        counts = both.agg(*[
            F.sum(F.when(F.col(f"p{i}").eqNullSafe(F.col(f"m{i}")), 0).otherwise(1)).alias(f"d{i}")
            for i in range(len(names))])
        parts.append(counts.select(F.explode(F.array(*[
            F.struct(F.lit(view).alias("view_name"), F.lit(n).alias("column_name"),
                     F.coalesce(F.col(f"d{i}"), F.lit(0)).cast("bigint").alias("n_rows_differing"))
            for i, n in enumerate(names)])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("n_rows_differing") > 0)


def cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.client_cohort_retention(sales_of(ErpSource(spark, root)))


def products_to_reorder(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    stock = mart.stock(t["product_stock"], t["product"], t["entrepot"])
    return reports.reorder_proposal(stock, t["product"], purchases_of(t))
