"""The reporting views as jobs over a source folder, one per view and dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhop.functions.dates import MYSQL, POSTGRES
from ledgerhop.plans import mart
from ledgerhop.sources.erp import ErpSource


def client_dimension(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    t = ErpSource(spark, root)
    return mart.dim_client(t["societe"], t["c_country"], dialect)


def client_dimension_mysql(spark: SparkSession, root: str) -> DataFrame:
    return client_dimension(spark, root, MYSQL)


def product_dimension(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    return mart.dim_produit(ErpSource(spark, root)["product"], dialect)


def supplier_dimension(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    t = ErpSource(spark, root)
    return mart.dim_fournisseur(t["societe"], t["c_country"], dialect)


def sales_fact(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    t = ErpSource(spark, root)
    return mart.fact_ventes(t["facturedet"], t["facture"], t["user"], dialect)


def sales_fact_mysql(spark: SparkSession, root: str) -> DataFrame:
    return sales_fact(spark, root, MYSQL)


def purchase_fact(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    t = ErpSource(spark, root)
    return mart.fact_achats(t["facture_fourn_det"], t["facture_fourn"], dialect)


def proposal_pipeline(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    t = ErpSource(spark, root)
    return mart.pipeline(t["propal"], t["user"], dialect)


def proposal_pipeline_mysql(spark: SparkSession, root: str) -> DataFrame:
    return proposal_pipeline(spark, root, MYSQL)


def stock_positions(spark: SparkSession, root: str) -> DataFrame:
    """Stock view of an extract without a warehouse table; regions stand in for it."""
    t = ErpSource(spark, root)
    return mart.stock(t["product_stock"], t["product"], mart.warehouses_from_regions(t.plain("region")))


def stock_in_warehouses(spark: SparkSession, root: str) -> DataFrame:
    """Stock view over the warehouse table."""
    t = ErpSource(spark, root)
    return mart.stock(t["product_stock"], t["product"], t["entrepot"])


def support_tickets(spark: SparkSession, root: str, dialect: str = POSTGRES) -> DataFrame:
    t = ErpSource(spark, root)
    return mart.tickets(t["ticket"], t["societe"], t["user"], dialect)


def support_tickets_mysql(spark: SparkSession, root: str) -> DataFrame:
    return support_tickets(spark, root, MYSQL)
