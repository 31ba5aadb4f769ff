"""Aggregate reports over the reporting views.

Every report groups with a hash aggregate that combines map-side, so a heavy
key (the large client, the shipping product) is reduced to one partial row
per task before the shuffle.  Lookups needed only for labels are joined after
aggregation, when one row per group remains.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhop.functions.dates import month_label, safe_date
from ledgerhop.operators.versions import distinct_on_key
from ledgerhop.plans import mart

# Invoice states whose lines count as sales or purchases in the reports.
BOOKED_STATES = ("Validée", "Payée")


def _sum0(c: str, alias: str | None = None):
    """Sum that skips NULLs and gives 0 when nothing is summed."""
    return F.coalesce(F.sum(c), F.lit(0)).alias(alias or c)


def booked(fact: DataFrame) -> DataFrame:
    """Fact lines of validated or paid invoices."""
    return fact.filter(F.col("statut_facture").isin(*BOOKED_STATES))


# --- proposals ---------------------------------------------------------------

def proposal_conversion_by_month(pipeline: DataFrame) -> DataFrame:
    """Proposals won, lost and open per month, and the won share of decided ones."""
    g = (pipeline.filter(F.col("date_propal").isNotNull())
         .groupBy(month_label(F.col("date_propal")).alias("annee_mois"))
         .agg(F.count(F.lit(1)).alias("n_proposals"),
              F.sum("est_gagnee").cast("bigint").alias("n_won"),
              F.sum("est_perdue").cast("bigint").alias("n_lost"),
              F.sum("est_en_cours").cast("bigint").alias("n_open")))
    decided = F.col("n_won") + F.col("n_lost")
    return g.withColumn("won_rate", F.when(decided > 0, F.col("n_won").cast("double") / decided))


# --- stock ---------------------------------------------------------------------

def stock_alerts(stock: DataFrame, product: DataFrame) -> DataFrame:
    """Stock positions out of stock or at or below their alert threshold."""
    thresholds = product.select(F.col("rowid").alias("_pid"),
                                F.col("seuil_stock_alerte").alias("seuil_alerte"))
    alerts = stock.filter(F.col("statut_stock").isin(mart.STOCK_OUT, mart.STOCK_ALERT))
    return (alerts.join(thresholds, F.col("produit_id") == F.col("_pid"), "left")
            .select("stock_id", "produit_id", "entrepot_id", "ref_produit", "quantite_reelle",
                    "seuil_alerte", "statut_stock"))


def stock_value_by_warehouse(stock: DataFrame) -> DataFrame:
    """Quantity and value at sale price and at cost per open warehouse."""
    return (stock.groupBy("entrepot_id", "nom_entrepot")
            .agg(F.countDistinct("produit_id").alias("n_produits"),
                 F.sum("quantite_reelle").alias("quantite"),
                 F.sum("valeur_stock_vente").alias("valeur_vente"),
                 F.sum("valeur_stock_cout").alias("valeur_cout")))


# --- tickets -------------------------------------------------------------------

def ticket_resolution_by_priority(tickets: DataFrame) -> DataFrame:
    """Tickets, resolved tickets and mean days to resolve per priority label."""
    return (tickets.groupBy("priorite")
            .agg(F.count(F.lit(1)).alias("n_tickets"),
                 F.sum("est_resolu").cast("bigint").alias("n_resolus"),
                 F.avg(F.col("delai_resolution_jours").cast("double")).alias("delai_moyen")))


def open_tickets_by_client(tickets: DataFrame) -> DataFrame:
    """Open tickets per client, with the creation date of the oldest."""
    return (tickets.filter(F.col("est_ouvert") == 1)
            .groupBy("client_id", "nom_client")
            .agg(F.count(F.lit(1)).alias("n_ouverts"),
                 F.min("date_creation").alias("plus_ancien")))


def _month_index(c):
    return F.year(c) * 12 + F.month(c) - 1


def ticket_backlog_by_month(spark: SparkSession, ticket: DataFrame,
                            first_month: str = "2018-01", last_month: str = "2026-12") -> DataFrame:
    """Tickets opened, closed and still open at month end, for every month of a range.

    Each ticket emits at most four month events (opened, closed, enters the
    backlog, leaves it); events are counted per month and the backlog is a
    running sum over the month spine, which holds one row per month of the
    range however many tickets there are.
    """
    y0, m0 = (int(x) for x in first_month.split("-"))
    y1, m1 = (int(x) for x in last_month.split("-"))
    lo, hi = y0 * 12 + m0 - 1, y1 * 12 + m1 - 1
    opened = _month_index(F.col("datec"))
    closed = _month_index(F.col("date_close"))
    # A ticket is in the backlog at the end of months opened..closed-1.
    in_backlog = F.col("datec").isNotNull() & (F.col("date_close").isNull() | (closed > opened))
    ev = ticket.select(
        F.explode(F.array(
            F.struct(opened.alias("m"), F.lit(1).alias("o"), F.lit(0).alias("f"), F.lit(0).alias("d")),
            F.struct(closed.alias("m"), F.lit(0).alias("o"), F.lit(1).alias("f"), F.lit(0).alias("d")),
            F.struct(F.when(in_backlog & (opened <= hi), F.greatest(opened, F.lit(lo))).alias("m"),
                     F.lit(0).alias("o"), F.lit(0).alias("f"), F.lit(1).alias("d")),
            F.struct(F.when(in_backlog & F.col("date_close").isNotNull() & (closed <= hi),
                            F.greatest(closed, F.lit(lo))).alias("m"),
                     F.lit(0).alias("o"), F.lit(0).alias("f"), F.lit(-1).alias("d")),
        )).alias("e"))
    counts = (ev.select("e.*").filter(F.col("m").between(lo, hi))
              .groupBy("m").agg(F.sum("o").alias("o"), F.sum("f").alias("f"), F.sum("d").alias("d")))
    months = spark.range(lo, hi + 1, 1, 1).select(F.col("id").cast("int").alias("m"))
    w = Window.orderBy("m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = months.join(F.broadcast(counts), "m", "left")
    return joined.select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12).cast("int"),
                        (F.col("m") % 12 + 1).cast("int")).alias("annee_mois"),
        F.coalesce("o", F.lit(0)).cast("bigint").alias("ouverts"),
        F.coalesce("f", F.lit(0)).cast("bigint").alias("fermes"),
        F.sum(F.coalesce("d", F.lit(0))).over(w).cast("bigint").alias("en_cours_fin"),
    )


# --- sales ---------------------------------------------------------------------

def client_activity_span(fact: DataFrame) -> DataFrame:
    """First and last invoice date and invoice count per client."""
    return (booked(fact).filter(F.col("date_facture").isNotNull())
            .groupBy("client_id")
            .agg(F.min("date_facture").alias("premiere_facture"),
                 F.max("date_facture").alias("derniere_facture"),
                 F.countDistinct("facture_id").alias("n_factures")))


def sales_by_month(fact: DataFrame) -> DataFrame:
    """Invoices, lines, net revenue and gross margin per invoice month."""
    return (booked(fact).filter(F.col("date_facture").isNotNull())
            .groupBy(month_label(F.col("date_facture")).alias("annee_mois"))
            .agg(F.countDistinct("facture_id").alias("n_invoices"),
                 F.count(F.lit(1)).alias("n_lines"),
                 _sum0("montant_ht"),
                 _sum0("marge_brute")))


def margin_by_product(fact: DataFrame, product: DataFrame) -> DataFrame:
    """Quantity, net revenue, gross margin and line count per product."""
    per_product = (booked(fact).filter(F.col("produit_id").isNotNull())
                   .groupBy("produit_id")
                   .agg(_sum0("quantite"), _sum0("montant_ht"), _sum0("marge_brute"),
                        F.count(F.lit(1)).alias("n_lines")))
    refs = product.select(F.col("rowid").alias("_pid"), F.col("ref").alias("reference"))
    return (per_product.join(refs, F.col("produit_id") == F.col("_pid"), "left")
            .select("produit_id", "reference", "quantite", "montant_ht", "marge_brute", "n_lines"))


def _revenue_per_client(fact: DataFrame) -> DataFrame:
    return booked(fact).groupBy("client_id").agg(F.sum("montant_ht").alias("montant_ht"))


def revenue_by_country(fact: DataFrame, clients: DataFrame) -> DataFrame:
    """Net revenue and buying clients per client country.

    Revenue is first summed per client, so the country join sees one row
    per client rather than one per line.
    """
    per_client = _revenue_per_client(fact)
    countries = clients.select(F.col("client_id").alias("_cid"), "code_pays", "pays")
    j = per_client.join(countries, F.col("client_id") == F.col("_cid"), "left")
    return (j.groupBy("code_pays", "pays")
            .agg(F.countDistinct("client_id").alias("n_clients"), _sum0("montant_ht"))
            .select("code_pays", "pays", "n_clients", F.col("montant_ht").cast("decimal(28,4)")))


def top_clients_by_revenue(fact: DataFrame, societe: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` clients with the largest net revenue, ties to the smaller id."""
    order = [F.col("montant_ht").desc_nulls_last(), F.col("client_id").asc()]
    top = _revenue_per_client(fact).orderBy(*order).limit(n)
    names = societe.select(F.col("rowid").alias("_cid"), F.col("nom").alias("nom_client"))
    ranked = top.withColumn("rang", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return (ranked.join(names, F.col("client_id") == F.col("_cid"), "left")
            .select("rang", "client_id", "nom_client", "montant_ht"))


def salesperson_sales(fact: DataFrame) -> DataFrame:
    """Invoices, net revenue and gross margin per salesperson name."""
    return (booked(fact).groupBy("nom_commercial")
            .agg(F.countDistinct("facture_id").alias("n_invoices"),
                 _sum0("montant_ht"), _sum0("marge_brute")))


def vat_balance_by_month(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """VAT collected on sales, deductible on purchases, and the balance, per month."""
    collected = (booked(sales).filter(F.col("date_facture").isNotNull())
                 .groupBy(month_label(F.col("date_facture")).alias("annee_mois"))
                 .agg(F.sum("montant_tva").alias("c")))
    deductible = (booked(purchases).filter(F.col("date_facture").isNotNull())
                  .groupBy(month_label(F.col("date_facture")).alias("annee_mois"))
                  .agg(F.sum("montant_tva").alias("d")))
    j = collected.join(deductible, "annee_mois", "full")
    c = F.coalesce("c", F.lit(0))
    d = F.coalesce("d", F.lit(0))
    return j.select("annee_mois",
                    c.cast("decimal(28,4)").alias("tva_collectee"),
                    d.cast("decimal(29,4)").alias("tva_deductible"),
                    (c - d).cast("decimal(30,4)").alias("solde"))


def receivables_overdue(facture: DataFrame, as_of: dt.date) -> DataFrame:
    """Validated, unpaid invoices whose due date is before ``as_of``, with days late."""
    due = safe_date(F.col("date_lim_reglement"))
    cur = mart.current_invoices(facture, ["ref", "fk_soc", "date_lim_reglement", "fk_statut", "paye",
                                          "total_ttc"]).filter(
        (F.col("fk_statut") == 1) & (F.col("paye") == 0))
    return (cur.withColumn("date_echeance", due)
            .filter(F.col("date_echeance") < F.lit(as_of))
            .select(F.col("rowid").alias("facture_id"), F.col("ref").alias("ref_facture"),
                    F.col("fk_soc").alias("client_id"), "date_echeance",
                    F.datediff(F.lit(as_of), F.col("date_echeance")).cast("int").alias("jours_retard"),
                    F.col("total_ttc").alias("montant_ttc")))


def purchases_by_supplier_month(purchases: DataFrame) -> DataFrame:
    """Invoices and amounts per supplier and invoice month."""
    return (booked(purchases).filter(F.col("date_facture").isNotNull())
            .groupBy("fournisseur_id", month_label(F.col("date_facture")).alias("annee_mois"))
            .agg(F.countDistinct("facture_id").alias("n_invoices"),
                 _sum0("montant_ht"), _sum0("montant_ttc")))


def product_sales_vs_purchases(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Quantities and amounts sold and bought per product, side by side."""
    sold = (booked(sales).filter(F.col("produit_id").isNotNull()).groupBy("produit_id")
            .agg(F.sum("quantite").alias("qv"), F.sum("montant_ht").alias("mv")))
    bought = (booked(purchases).filter(F.col("produit_id").isNotNull()).groupBy("produit_id")
              .agg(F.sum("quantite").alias("qa"), F.sum("montant_ht").alias("ma")))
    j = sold.join(bought, "produit_id", "full")
    return j.select(
        "produit_id",
        F.coalesce("qv", F.lit(0)).cast("decimal(22,2)").alias("qte_vendue"),
        F.coalesce("mv", F.lit(0)).cast("decimal(28,4)").alias("montant_vente"),
        F.coalesce("qa", F.lit(0)).cast("decimal(22,2)").alias("qte_achetee"),
        F.coalesce("ma", F.lit(0)).cast("decimal(28,4)").alias("montant_achat"))


def sales_by_weekday(fact: DataFrame, calendar: DataFrame) -> DataFrame:
    """Lines and net revenue per weekday, through the calendar dimension.

    The calendar has one row per day of a fixed range, so it is broadcast.
    """
    days = F.broadcast(calendar.select("date_id", "num_jour_semaine", "jour_semaine"))
    j = booked(fact).join(days, F.col("date_facture") == F.col("date_id"), "inner")
    return (j.groupBy("num_jour_semaine", "jour_semaine")
            .agg(F.count(F.lit(1)).alias("n_lines"), _sum0("montant_ht"))
            .select(F.col("num_jour_semaine").cast("int"), "jour_semaine", "n_lines", "montant_ht"))


# --- approximate ---------------------------------------------------------------

def approx_distinct_clients_by_month(fact: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buying clients per month.

    A HyperLogLog sketch with 2^``lg_k`` buckets (about 0.8% relative error at
    14) per month; sketches are built per task and merged, so a month with
    very many lines never gathers its client ids in one place.
    """
    return (booked(fact).filter(F.col("date_facture").isNotNull())
            .groupBy(month_label(F.col("date_facture")).alias("annee_mois"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("client_id", lg_k)).cast("double").alias("n_clients")))


def approx_invoice_amount_quantiles(facture: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of invoice gross amount per year."""
    inv = mart.current_invoices(facture, ["fk_statut", "total_ttc", "datef"]).filter(
        F.col("fk_statut").isin(1, 2) & F.col("total_ttc").isNotNull()
        & safe_date(F.col("datef")).isNotNull())
    q = F.percentile_approx(F.col("total_ttc").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (inv.groupBy(F.year("datef").alias("annee"))
            .agg(F.count(F.lit(1)).alias("n_factures"), q.alias("q"))
            .select("annee", "n_factures", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


# --- reconciliation of headers and lines ----------------------------------------

def invoice_totals_vs_lines(facturedet: DataFrame, facture: DataFrame) -> DataFrame:
    """Invoices whose header net total differs from the sum of their lines.

    Lines are summed per invoice first (distinct lines, NULL amounts
    skipped), then joined to the latest version of each header; an invoice
    without lines counts as a line total of 0.  Only invoices whose two
    totals differ (NULL header total included) are listed.
    """
    lines = (distinct_on_key(facturedet.select("rowid", "fk_facture", "total_ht"), "rowid")
             .groupBy("fk_facture")
             .agg(F.count(F.lit(1)).alias("n_lignes"),
                  F.coalesce(F.sum("total_ht"), F.lit(0)).cast("decimal(28,4)").alias("total_lignes")))
    heads = mart.current_invoices(facture, ["ref", "fk_soc", "fk_statut", "total_ht"])
    j = heads.join(lines, heads["rowid"] == lines["fk_facture"], "left")
    total_lines = F.coalesce(F.col("total_lignes"), F.lit(0).cast("decimal(28,4)"))
    return (j.select(F.col("rowid").alias("facture_id"), F.col("ref").alias("ref_facture"),
                     F.col("fk_soc").alias("client_id"), F.col("fk_statut").alias("statut"),
                     F.col("total_ht").alias("total_entete"),
                     total_lines.alias("total_lignes"),
                     F.coalesce(F.col("n_lignes"), F.lit(0)).cast("bigint").alias("n_lignes"),
                     (F.col("total_ht") - total_lines).cast("decimal(29,4)").alias("ecart"))
            .filter(~F.col("total_entete").eqNullSafe(F.col("total_lignes"))))



def client_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each month's new clients who buy again, by months since their first purchase."""
    month = F.trunc("date_facture", "month")
    bought = (booked(fact).filter(F.col("date_facture") > F.lit("1900-01-01").cast("date"))
              .select("client_id", month.alias("mois")).distinct())
    first = bought.groupBy("client_id").agg(F.min("mois").alias("debut"))
    sizes = first.groupBy("debut").agg(F.count("*").alias("n_clients"))
    elapsed = F.months_between("mois", "debut").cast("int").alias("mois_ecoules")
    active = bought.join(first, "client_id").groupBy("debut", elapsed).agg(F.count("*").alias("n_actifs"))
    return active.join(sizes, "debut").select(
        month_label(F.col("debut")).alias("cohorte"), "mois_ecoules", "n_clients", "n_actifs",
        (F.col("n_actifs") / F.col("n_clients")).alias("taux_retention"))


def reorder_proposal(stock: DataFrame, product: DataFrame, purchases: DataFrame) -> DataFrame:
    """What to order: products at their alert threshold, the missing quantity and the last purchase."""
    on_hand = stock.groupBy("produit_id").agg(F.coalesce(F.sum("quantite_reelle"), F.lit(0)).cast("decimal(22,2)").alias("quantite_reelle"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0))
    short = (on_hand.join(product.select(F.col("rowid").alias("produit_id"), F.col("ref").alias("ref_produit"),
                                         "seuil_stock_alerte", "desiredstock"), "produit_id")
             .filter((F.col("quantite_reelle") <= zero("seuil_stock_alerte")) & (F.col("quantite_reelle") < zero("desiredstock"))))
    last = (booked(purchases).filter("produit_id is not null and date_facture is not null and prix_unitaire_ht is not null")
            .groupBy("produit_id").agg(F.max(F.struct("date_facture", "ligne_id", "fournisseur_id", "prix_unitaire_ht")).alias("achat")))
    wanted = (zero("desiredstock") - F.col("quantite_reelle")).cast("decimal(23,2)")
    return short.join(last, "produit_id", "left").select(
        "produit_id", "ref_produit", "quantite_reelle", wanted.alias("quantite_a_commander"), "achat.fournisseur_id",
        F.col("achat.date_facture").alias("date_dernier_achat"), F.col("achat.prix_unitaire_ht").alias("prix_dernier_achat"),
        (wanted * F.col("achat.prix_unitaire_ht")).cast("decimal(38,6)").alias("montant_estime"))
