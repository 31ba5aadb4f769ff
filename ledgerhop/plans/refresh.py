"""Keeping a stored reporting mart up to date with the tables behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhop.plans import mart, sync
from ledgerhop.session import for_each_table, stored
from ledgerhop.sources.tables import DEFAULT_PREFIX

KEYS = {"dim_client": "client_id", "dim_produit": "produit_id", "dim_fournisseur": "fournisseur_id", "fact_ventes": "ligne_id",
        "fact_achats": "ligne_id", "proposals": "propal_id", "stock_with_warehouses": "stock_id", "tickets": "ticket_id"}


def views_of(tables: dict[str, DataFrame], prefix: str = DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """The views that a mart stores, by name."""
    def t(name: str) -> DataFrame:
        return tables[prefix + name]

    return {
        "dim_client": mart.dim_client(t("societe"), t("c_country")),
        "dim_produit": mart.dim_produit(t("product")),
        "dim_fournisseur": mart.dim_fournisseur(t("societe"), t("c_country")),
        "fact_ventes": mart.fact_ventes(t("facturedet"), t("facture"), t("user")),
        "fact_achats": mart.fact_achats(t("facture_fourn_det"), t("facture_fourn")),
        "proposals": mart.pipeline(t("propal"), t("user")),
        "stock_with_warehouses": mart.stock(t("product_stock"), t("product"), t("entrepot")),
        "tickets": mart.tickets(t("ticket"), t("societe"), t("user")),
    }


def refresh_mart(spark: SparkSession, tables: dict[str, DataFrame], store_root: str) -> DataFrame:
    """Bring the stored views up to date and report what changed in each.

    Any row of a view may depend on a looked-up row, so every view is computed once from
    the tables of today.  Only the rows that differ are then written to the mart, as a
    new version.  The first run builds the mart.  Where nothing changed, nothing is
    published.
    """
    views = sorted(views_of(tables).items())
    today = dict(zip([name for name, _ in views], for_each_table(lambda item: stored(item[1], f"view-{item[0]}"), views)))
    report = sync.sync_changed_rows(spark, today, store_root, KEYS)
    return report.selectExpr("table_name AS view_name", "n_inserted", "n_deleted", "n_updated", "rows_final AS n_rows")
