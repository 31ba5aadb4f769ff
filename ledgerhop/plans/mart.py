"""The reporting star schema: four dimensions, two facts, three subject views.

Each view is a function of DataFrames and a dialect.  The PostgreSQL form is
the default; the MySQL form differs where the two databases compute the same
SQL differently (old-date guard, week numbering, day differences and
case-insensitive code matching).  Output column names are the French names
the reports read.

Joins to small, bounded lookups (countries, users, warehouses) are broadcast
after a row-count check; joins between growing tables are left to Spark's
sort-merge join with adaptive skew splitting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import (
    MYSQL,
    POSTGRES,
    check_dialect,
    days_between,
    month_label,
    safe_date,
    week_number,
)
from ledgerhop.functions.labels import case_flag, decode_label, z
from ledgerhop.operators.versions import among_repeated, distinct_on_key, latest_version

# Labels the reports display, in French, exactly as the views define them.
THIRD_PARTY_STATUS = {0: "Fermé", 1: "Actif"}
CLIENT_TYPE = {1: "Client", 2: "Prospect", 3: "Client + Prospect"}
PRODUCT_TYPE = {0: "Produit", 1: "Service"}
YES_NO = {1: "Oui"}
SALES_INVOICE_STATUS = {0: "Brouillon", 1: "Validée", 2: "Payée", 3: "Abandonnée"}
PURCHASE_INVOICE_STATUS = {0: "Brouillon", 1: "Validée", 2: "Payée"}
PAYMENT_STATUS = {1: "Payée"}
PROPOSAL_STATUS = {0: "Brouillon", 1: "Validée", 2: "Signée", 3: "Refusée", 4: "Facturée"}
TICKET_SEVERITY = {"LOW": "Basse", "NORMAL": "Normale", "HIGH": "Haute", "BLOCKING": "Bloquante"}
TICKET_STATUS = {0: "Non lu", 1: "Lu", 3: "En cours", 5: "Assigné", 8: "Résolu", 9: "Fermé"}
STOCK_OUT, STOCK_ALERT, STOCK_OK = "Rupture", "Alerte", "OK"

# Calendar labels: month names January to December, weekday names Sunday to
# Saturday (Spark's dayofweek numbers Sunday 1 to Saturday 7).
MONTH_NAMES = ["Janvier", "Février", "Mars", "Avril", "Mai", "Juin", "Juillet",
               "Août", "Septembre", "Octobre", "Novembre", "Décembre"]
WEEKDAY_NAMES = ["Dimanche", "Lundi", "Mardi", "Mercredi", "Jeudi", "Vendredi", "Samedi"]

CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)

# The text collation under which MySQL compares codes: case-, accent- and
# trailing-space-insensitive.
MYSQL_CODE_COLLATION = "UNICODE_CI_AI_RTRIM"

VIEW_NAMES = ("dim_client", "dim_produit", "dim_fournisseur", "dim_date", "fact_ventes",
              "fact_achats", "pipeline", "stock", "tickets")


def _country_lookup(c_country: DataFrame) -> DataFrame:
    return c_country.select(
        F.col("rowid").alias("_country_id"), F.col("label").alias("pays"),
        F.col("code").alias("code_pays"))


def _user_lookup(user: DataFrame, name: str) -> DataFrame:
    return user.select(F.col("rowid").alias("_user_id"),
                                         F.col("lastname").alias(name))


def client_rows(societe: DataFrame, c_country: DataFrame) -> DataFrame:
    """Third parties flagged client or prospect, with their country columns."""
    s = societe.filter(F.col("client").isin(1, 2, 3))
    return s.join(_country_lookup(c_country), F.col("fk_pays") == F.col("_country_id"), "left")


def client_columns(dialect: str = POSTGRES) -> list[Column]:
    check_dialect(dialect)
    return [
        F.col("rowid").alias("client_id"),
        F.col("nom").alias("nom_client"),
        F.col("name_alias").alias("alias_client"),
        F.col("code_client"),
        F.col("address").alias("adresse"),
        F.col("zip").alias("code_postal"),
        F.col("town").alias("ville"),
        F.col("pays"), F.col("code_pays"),
        F.col("phone").alias("telephone"),
        F.col("email"), F.col("tva_intra"),
        decode_label(F.col("status"), THIRD_PARTY_STATUS, "Inconnu").alias("statut"),
        decode_label(F.col("client"), CLIENT_TYPE, "Autre").alias("type_client"),
        safe_date(F.col("datec"), dialect).alias("date_creation"),
    ]


def dim_client(societe: DataFrame, c_country: DataFrame, dialect: str = POSTGRES) -> DataFrame:
    """Clients and prospects (``client`` 1, 2 or 3) with their country."""
    return client_rows(societe, c_country).select(*client_columns(dialect))


def dim_produit(product: DataFrame, dialect: str = POSTGRES) -> DataFrame:
    """Every product and service with prices, stock levels and flags."""
    check_dialect(dialect)
    return product.select(
        F.col("rowid").alias("produit_id"),
        F.col("ref").alias("reference"),
        F.col("label").alias("nom_produit"),
        decode_label(F.col("fk_product_type"), PRODUCT_TYPE, "Autre").alias("type_produit"),
        F.col("price").alias("prix_ht"),
        "price_ttc",
        F.col("cost_price").alias("prix_revient"),
        "pmp",
        F.col("tva_tx").alias("taux_tva"),
        F.col("stock").alias("stock_actuel"),
        F.col("desiredstock").alias("stock_souhaite"),
        F.col("seuil_stock_alerte").alias("seuil_alerte"),
        decode_label(F.col("tosell"), YES_NO, "Non").alias("en_vente"),
        decode_label(F.col("tobuy"), YES_NO, "Non").alias("achetable"),
        F.col("accountancy_code_sell").alias("compte_vente"),
        F.col("accountancy_code_buy").alias("compte_achat"),
        safe_date(F.col("datec"), dialect).alias("date_creation"),
    )


def dim_fournisseur(societe: DataFrame, c_country: DataFrame, dialect: str = POSTGRES) -> DataFrame:
    """Suppliers (``fournisseur`` 1) with their country."""
    check_dialect(dialect)
    s = societe.filter(F.col("fournisseur") == 1)
    j = s.join(_country_lookup(c_country), F.col("fk_pays") == F.col("_country_id"), "left")
    return j.select(
        F.col("rowid").alias("fournisseur_id"),
        F.col("nom").alias("nom_fournisseur"),
        "code_fournisseur",
        F.col("code_compta_fournisseur").alias("code_compta"),
        F.col("address").alias("adresse"),
        F.col("zip").alias("code_postal"),
        F.col("town").alias("ville"),
        "pays", "code_pays",
        F.col("phone").alias("telephone"),
        "email", "tva_intra",
        decode_label(F.col("status"), THIRD_PARTY_STATUS, "Inconnu").alias("statut"),
        safe_date(F.col("datec"), dialect).alias("date_creation"),
    )


def calendar_rows(spark: SparkSession, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``, both included (column ``date_id``)."""
    n_days = (end - start).days + 1
    return spark.range(0, n_days, 1, 1).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("date_id"))


def calendar_columns(today: dt.date | None = None, dialect: str = POSTGRES) -> list[Column]:
    check_dialect(dialect)
    today_col = F.lit(today) if today is not None else F.current_date()
    d = F.col("date_id")
    months = F.array(*[F.lit(m) for m in MONTH_NAMES])
    weekdays = F.array(*[F.lit(w) for w in WEEKDAY_NAMES])
    return [
        d,
        F.date_format(d, "yyyy-MM-dd").alias("date_iso"),
        F.year(d).alias("annee"),
        F.quarter(d).alias("trimestre"),
        F.month(d).alias("mois"),
        F.dayofmonth(d).alias("jour"),
        F.concat(F.year(d).cast("string"), F.lit("-T"), F.quarter(d).cast("string")).alias("annee_trimestre"),
        F.date_format(d, "yyyy-MM").alias("annee_mois"),
        F.element_at(months, F.month(d)).alias("nom_mois"),
        F.element_at(weekdays, F.dayofweek(d)).alias("jour_semaine"),
        F.dayofweek(d).alias("num_jour_semaine"),
        week_number(d, dialect).alias("semaine_annee"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Semaine")).alias("type_jour"),
        case_flag(d == today_col).alias("est_aujourdhui"),
        case_flag(F.year(d) == F.year(today_col)).alias("est_annee_courante"),
    ]


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END,
             today: dt.date | None = None, dialect: str = POSTGRES) -> DataFrame:
    """Daily calendar from ``start`` to ``end``, both included, with French labels.

    ``today`` defaults to the current date; pass it explicitly for
    reproducible flags.
    """
    return calendar_rows(spark, start, end).select(*calendar_columns(today, dialect))


def current_invoices(facture: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One header per invoice: the version with the latest change stamp.

    Pass ``columns`` to keep only those: the versions are compared as whole
    rows, so projecting first keeps long text out of the shuffle.
    """
    if columns is not None:
        keep = ["rowid"] + [c for c in columns if c not in ("rowid", "tms")] + ["tms"]
        facture = facture.select(*keep)
    return latest_version(facture, "rowid", "tms")


HEADER_COLUMNS = ["ref", "fk_soc", "datef", "date_valid", "date_lim_reglement", "fk_statut",
                  "paye", "fk_user_author", "entity"]


def sales_line_rows(facturedet: DataFrame, facture: DataFrame, user: DataFrame) -> DataFrame:
    """Distinct invoice lines joined to their current header and its author.

    Repeated copies of a line (equal rowid) count once; each invoice
    contributes its latest version; lines whose invoice is missing are
    dropped.  Only repeated lines are grouped by their key, so lines are
    shuffled once, for the header join on the invoice key, where adaptive
    execution splits an invoice with very many lines.
    """
    lines = among_repeated(facturedet.select(
        "rowid", "fk_facture", "fk_product", "qty", "subprice", "tva_tx",
        "total_ht", "total_tva", "total_ttc", "buy_price_ht"), "rowid", distinct_on_key)
    return lines_with_headers(lines, current_invoices(facture, HEADER_COLUMNS), user)


def lines_with_headers(lines: DataFrame, headers: DataFrame, user: DataFrame) -> DataFrame:
    """Invoice lines joined to their header (one row per invoice) and its author."""
    headers = headers.select(F.col("rowid").alias("_facture_id"), *HEADER_COLUMNS)
    return (lines.drop(*HEADER_COLUMNS).join(headers, F.col("fk_facture") == F.col("_facture_id"), "inner")
            .join(_user_lookup(user, "nom_commercial"),
                  F.col("fk_user_author") == F.col("_user_id"), "left"))


def sales_columns(dialect: str = POSTGRES) -> list[Column]:
    check_dialect(dialect)
    return [
        F.col("rowid").alias("ligne_id"),
        F.col("_facture_id").alias("facture_id"),
        F.col("ref").alias("ref_facture"),
        F.col("fk_soc").alias("client_id"),
        F.col("fk_product").alias("produit_id"),
        safe_date(F.col("datef"), dialect).alias("date_facture"),
        safe_date(F.col("date_valid"), dialect).alias("date_validation"),
        safe_date(F.col("date_lim_reglement"), dialect).alias("date_echeance"),
        decode_label(F.col("fk_statut"), SALES_INVOICE_STATUS, "Autre").alias("statut_facture"),
        decode_label(F.col("paye"), PAYMENT_STATUS, "Non payée").alias("statut_paiement"),
        F.col("qty").alias("quantite"),
        F.col("subprice").alias("prix_unitaire_ht"),
        F.col("tva_tx").alias("taux_tva"),
        F.col("total_ht").alias("montant_ht"),
        F.col("total_tva").alias("montant_tva"),
        F.col("total_ttc").alias("montant_ttc"),
        F.col("buy_price_ht").alias("prix_achat_ht"),
        (z(F.col("total_ht")) - z(F.col("buy_price_ht")) * z(F.col("qty"))).alias("marge_brute"),
        F.col("nom_commercial"),
        F.col("entity").alias("entite"),
    ]


def fact_ventes(facturedet: DataFrame, facture: DataFrame, user: DataFrame,
                dialect: str = POSTGRES) -> DataFrame:
    """Sales invoice lines with their header, labels, amounts and gross margin.

    No status filter: drafts and abandoned invoices stay.
    """
    return sales_line_rows(facturedet, facture, user).select(*sales_columns(dialect))


def fact_achats(facture_fourn_det: DataFrame, facture_fourn: DataFrame,
                dialect: str = POSTGRES) -> DataFrame:
    """Supplier invoice lines with their header and derived VAT."""
    check_dialect(dialect)
    headers = facture_fourn.select(
        F.col("rowid").alias("_facture_id"), "ref", "fk_soc", "datef", "fk_statut",
        "paye", "entity")
    j = facture_fourn_det.join(headers, F.col("fk_facture_fourn") == F.col("_facture_id"), "inner")
    return j.select(
        F.col("rowid").alias("ligne_id"),
        F.col("_facture_id").alias("facture_id"),
        F.col("ref").alias("ref_facture"),
        F.col("fk_soc").alias("fournisseur_id"),
        F.col("fk_product").alias("produit_id"),
        safe_date(F.col("datef"), dialect).alias("date_facture"),
        decode_label(F.col("fk_statut"), PURCHASE_INVOICE_STATUS, "Autre").alias("statut_facture"),
        decode_label(F.col("paye"), PAYMENT_STATUS, "Non payée").alias("statut_paiement"),
        F.col("qty").alias("quantite"),
        F.col("pu_ht").alias("prix_unitaire_ht"),
        F.col("tva_tx").alias("taux_tva"),
        F.col("total_ht").alias("montant_ht"),
        (z(F.col("total_ttc")) - z(F.col("total_ht"))).alias("montant_tva"),
        F.col("total_ttc").alias("montant_ttc"),
        F.col("entity").alias("entite"),
    )


def proposal_rows(propal: DataFrame, user: DataFrame) -> DataFrame:
    return propal.join(_user_lookup(user, "nom_commercial"),
                       F.col("fk_user_author") == F.col("_user_id"), "left")


def proposal_columns(dialect: str = POSTGRES) -> list[Column]:
    check_dialect(dialect)
    st = F.col("fk_statut")
    return [
        F.col("rowid").alias("propal_id"),
        F.col("ref").alias("ref_propal"),
        F.col("fk_soc").alias("client_id"),
        safe_date(F.col("datep"), dialect).alias("date_propal"),
        safe_date(F.col("fin_validite"), dialect).alias("date_expiration"),
        decode_label(st, PROPOSAL_STATUS, "Autre").alias("statut_propal"),
        F.col("total_ht").alias("montant_ht"),
        F.col("total_ttc").alias("montant_ttc"),
        case_flag(st.isin(2, 4)).alias("est_gagnee"),
        case_flag(st == 3).alias("est_perdue"),
        case_flag(st == 1).alias("est_en_cours"),
        F.col("nom_commercial"),
        F.col("entity").alias("entite"),
    ]


def pipeline(propal: DataFrame, user: DataFrame, dialect: str = POSTGRES) -> DataFrame:
    """Commercial proposals flagged won (signed or invoiced), lost or open."""
    return proposal_rows(propal, user).select(*proposal_columns(dialect))


def warehouses_from_regions(region: DataFrame) -> DataFrame:
    """Warehouse table for extracts that lack one: one warehouse per region.

    rowid is the region key plus one, ref the region name, no town; the
    warehouse of region 4 is closed.
    """
    return region.select(
        (F.col("r_regionkey").cast("bigint") + 1).alias("rowid"),
        F.col("r_name").alias("ref"),
        F.lit(None).cast("string").alias("town"),
        F.when(F.col("r_regionkey") == 4, F.lit(0)).otherwise(F.lit(1)).alias("statut"),
    )


def stock(product_stock: DataFrame, product: DataFrame, entrepot: DataFrame) -> DataFrame:
    """Stock per product and open warehouse with alert level and valuations."""
    reel = F.col("reel")
    wh = entrepot.filter(F.col("statut") == 1).select(
        F.col("rowid").alias("_entrepot_id"), F.col("ref").alias("nom_entrepot"),
        F.col("town").alias("ville_entrepot"))
    prod = product.select(F.col("rowid").alias("_produit_id"), F.col("ref").alias("ref_produit"),
                          F.col("label").alias("nom_produit"), "price", "pmp", "cost_price",
                          "seuil_stock_alerte")
    j = (product_stock.join(prod, F.col("fk_product") == F.col("_produit_id"), "inner")
         .join(wh, F.col("fk_entrepot") == F.col("_entrepot_id"), "inner"))
    unit_cost = F.coalesce(F.nullif(F.col("pmp"), F.lit(0)), F.col("cost_price"), F.lit(0))
    return j.select(
        F.col("rowid").alias("stock_id"),
        F.col("fk_product").alias("produit_id"),
        F.col("fk_entrepot").alias("entrepot_id"),
        "nom_entrepot", "ville_entrepot",
        reel.alias("quantite_reelle"),
        F.when(reel <= 0, F.lit(STOCK_OUT))
         .when(reel <= z(F.col("seuil_stock_alerte")), F.lit(STOCK_ALERT))
         .otherwise(F.lit(STOCK_OK)).alias("statut_stock"),
        (z(F.col("price")) * reel).alias("valeur_stock_vente"),
        (unit_cost * reel).alias("valeur_stock_cout"),
        "ref_produit", "nom_produit",
    )


def _severity_label(code: Column, dialect: str) -> Column:
    if dialect == MYSQL:
        key = F.collate(code, MYSQL_CODE_COLLATION)
        out = None
        for k, label in TICKET_SEVERITY.items():
            cond = key == F.collate(F.lit(k), MYSQL_CODE_COLLATION)
            out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
        return out.when(code.isNull(), F.lit("Non définie")).otherwise(code)
    return decode_label(code, TICKET_SEVERITY, None).when(
        code.isNull(), F.lit("Non définie")).otherwise(code)


def ticket_rows(ticket: DataFrame, societe: DataFrame, user: DataFrame) -> DataFrame:
    """Tickets with their client's name and their assignee's name."""
    clients = societe.select(F.col("rowid").alias("_soc_id"),
                                               F.col("nom").alias("nom_client"))
    return (ticket.join(clients, F.col("fk_soc") == F.col("_soc_id"), "left")
            .join(_user_lookup(user, "nom_assignee"), F.col("fk_user_assign") == F.col("_user_id"), "left"))


def ticket_columns(dialect: str = POSTGRES) -> list[Column]:
    check_dialect(dialect)
    st = F.col("fk_statut")
    return [
        F.col("rowid").alias("ticket_id"),
        F.col("ref").alias("ref_ticket"),
        F.col("subject").alias("sujet"),
        F.col("type_code").alias("type_ticket"),
        _severity_label(F.col("severity_code"), dialect).alias("priorite"),
        decode_label(st, TICKET_STATUS, "Autre").alias("statut_ticket"),
        case_flag(st.isin(8, 9)).alias("est_resolu"),
        case_flag(st.isNotNull() & ~st.isin(8, 9)).alias("est_ouvert"),
        F.col("fk_soc").alias("client_id"),
        F.col("nom_client"),
        F.col("fk_user_assign").alias("id_assignee"),
        F.col("nom_assignee"),
        safe_date(F.col("datec"), dialect).alias("date_creation"),
        safe_date(F.col("date_close"), dialect).alias("date_cloture"),
        month_label(F.col("datec")).alias("mois_creation"),
        days_between(F.col("datec"), F.col("date_close"), dialect).alias("delai_resolution_jours"),
        F.col("entity").alias("entite"),
    ]


def tickets(ticket: DataFrame, societe: DataFrame, user: DataFrame, dialect: str = POSTGRES) -> DataFrame:
    """Support tickets with priority and status labels, flags, names and delay."""
    return ticket_rows(ticket, societe, user).select(*ticket_columns(dialect))
