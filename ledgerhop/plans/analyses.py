"""Analyses of sales, purchases and stock that combine rows with each other.

Products, clients and warehouses differ widely in size, so no step sorts or pairs
all rows of one product in a single task: running totals are built in two levels,
by day or month first, and rows meet in small cells.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerhop.operators.versions import distinct_on_key
from ledgerhop.plans import mart
from ledgerhop.plans.report_jobs import purchases_of, sales_of, tickets_of
from ledgerhop.session import stored
from ledgerhop.sources.erp import ErpSource

BOOKED = ("Validée", "Payée")


def booked(fact: DataFrame) -> DataFrame:
    """Lines of validated and paid invoices."""
    return fact.where(F.col("statut_facture").isin(*BOOKED))


# --- products that sell together ------------------------------------------------------

CELL = 500     # products of one invoice that are paired in one place


def product_companions(sales: DataFrame, product: DataFrame, cell: int = CELL) -> DataFrame:
    """For each product, the other one on the most invoices with it (ties: the smaller id).

    Services are left out.  The products of an invoice are dealt into groups of about
    ``cell``, and each two groups meet on their own, so an invoice of very many
    products is spread over many tasks.  Each pair is counted once and then read both
    ways.
    """
    goods = product.where("fk_product_type = 0").select(F.col("rowid").alias("produit_id"))
    baskets = stored(booked(sales).select("facture_id", "produit_id").join(goods, "produit_id", "left_semi").distinct(), "baskets")
    groups = baskets.groupBy("facture_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    groups = groups.select("facture_id", F.ceil(F.col("n") / cell).cast("int").alias("groups"))
    own = F.pmod(F.xxhash64("produit_id"), F.col("groups")).cast("int")
    dealt = baskets.join(groups, "facture_id").withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("groups") - 1)))
    dealt = dealt.select("facture_id", "produit_id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own")
    # Two products of one group would meet in every cell of that group; they count in its own cell only.
    meets = F.expr("a.produit_id < b.produit_id AND (a.own <> b.own OR a.i = a.j)")
    pairs = (dealt.alias("a").join(dealt.alias("b"), ["facture_id", "i", "j"]).where(meets)
             .groupBy(F.col("a.produit_id").alias("p"), F.col("b.produit_id").alias("q")).agg(F.count(F.lit(1)).alias("n")))
    pairs = stored(pairs, "pairs")
    best = F.min(F.struct((-F.col("n")).alias("rank"), F.col("q").alias("id")))
    found = pairs.unionByName(pairs.select(F.col("q").alias("p"), F.col("p").alias("q"), "n")).groupBy("p").agg(best.alias("best"))
    sold = baskets.groupBy("produit_id").agg(F.count(F.lit(1)).alias("n_factures"))
    return (found.join(sold, F.col("p") == F.col("produit_id"))
            .select("produit_id", F.col("best.id").alias("produit_associe"), (-F.col("best.rank")).alias("n_factures_communes"), "n_factures"))


def companions(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return product_companions(sales_of(t), t["product"])


# --- stock through time ---------------------------------------------------------------

def stock_at_month_end(opening: DataFrame, movements: DataFrame, product: DataFrame, entrepot: DataFrame,
                       first: dt.date, last: dt.date) -> DataFrame:
    """Stock per product and open warehouse at the end of each month from ``first`` to ``last``, and what came and went.

    Movements are summed per month, and only these sums are added up over time.
    ``opening`` is the stock before all movements.  Movements without a date are left
    out, repeated ones count once, and a NULL quantity counts as 0.
    """
    pair = ["fk_product", "fk_entrepot"]
    value = F.coalesce("value", F.lit(0)).cast("decimal(12,2)")
    moved = distinct_on_key(movements.select("rowid", "datem", *pair, value.alias("value")))
    month = F.trunc("datem", "month")
    monthly = (moved.where(F.col("datem") < F.lit(last) + F.expr("INTERVAL 1 MONTH")).groupBy(*pair, month.alias("month"))
               .agg(F.sum(F.greatest("value", F.lit(0))).alias("entrees"), F.sum(-F.least("value", F.lit(0))).alias("sorties")))
    start = opening.groupBy(*pair).agg(F.coalesce(F.sum("reel"), F.lit(0)).alias("start"))
    before = monthly.where(F.col("month") < F.lit(first)).groupBy(*pair).agg(F.sum(F.col("entrees") - F.col("sorties")).alias("before"))
    known = start.select(*pair).union(moved.select(*pair)).distinct()
    known = (known.join(product.select(F.col("rowid").alias("fk_product")), "fk_product", "left_semi")
             .join(entrepot.where("statut = 1").select(F.col("rowid").alias("fk_entrepot")), "fk_entrepot", "left_semi"))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 MONTH")))
    rows = (known.join(start, pair, "left").join(before, pair, "left").withColumn("month", months)
            .join(monthly, [*pair, "month"], "left"))
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("decimal(22,2)")
    through = Window.partitionBy(*pair).orderBy("month")
    end = zero("start") + zero("before") + F.sum(zero("entrees") - zero("sorties")).over(through)
    return rows.select(F.col("fk_product").alias("produit_id"), F.col("fk_entrepot").alias("entrepot_id"),
                       F.date_format("month", "yyyy-MM").alias("annee_mois"), zero("entrees").alias("entrees"), zero("sorties").alias("sorties"),
                       end.cast("decimal(22,2)").alias("quantite_fin_mois"))


def stock_by_month(spark: SparkSession, root: str, first: dt.date = dt.date(2027, 1, 1), last: dt.date = dt.date(2027, 6, 1)) -> DataFrame:
    t = ErpSource(spark, root)
    return stock_at_month_end(t["product_stock"], t["stock_mouvement"], t["product"], t["entrepot"], first, last)


# --- cost of goods sold, oldest purchases first ---------------------------------------

LINES_PER_CELL = 500


def _in_line(lines: DataFrame) -> DataFrame:
    """``lines`` (produit_id, date_facture, ligne_id, units) with ``begin`` and ``end``, the product's units before and after each.

    Units are summed per day, then over the days, then within a day.
    """
    by_day = Window.partitionBy("produit_id").orderBy("date_facture")
    within = Window.partitionBy("produit_id", "date_facture").orderBy("ligne_id")
    days = lines.groupBy("produit_id", "date_facture").agg(F.sum("units").alias("day"))
    days = days.select("produit_id", "date_facture", (F.sum("day").over(by_day) - F.col("day")).alias("before"))
    end = F.sum("units").over(within)
    return (lines.withColumn("end", end).join(days, ["produit_id", "date_facture"])
            .withColumn("end", F.col("end") + F.col("before")).withColumn("begin", F.col("end") - F.col("units")).drop("before"))


def fifo_margin(sales: DataFrame, purchases: DataFrame) -> DataFrame:
    """Margin of each sale at the cost of the oldest bought units that earlier sales have not used.

    Sold and bought units of a product are numbered in order of date and line, in
    hundredths, and a sale costs what the purchases with the same numbers cost.  The
    numbers of a product are cut into cells of about ``LINES_PER_CELL`` lines, and only
    lines of one cell are compared.  A line without a positive quantity, a date or a
    product takes no part, nor does a purchase without a price.
    """
    units = (F.col("quantite") * 100).cast("bigint")
    usable = "produit_id IS NOT NULL AND date_facture IS NOT NULL AND quantite > 0"
    line = ["produit_id", "date_facture", "ligne_id", units.alias("units")]
    sold = stored(_in_line(booked(sales).where(usable).select(*line, "quantite", "montant_ht")), "sold")
    bought = stored(_in_line(booked(purchases).where(usable).where("prix_unitaire_ht IS NOT NULL").select(*line, "prix_unitaire_ht")), "bought")
    both = sold.select("produit_id", "end").unionByName(bought.select("produit_id", "end"))
    cells = both.groupBy("produit_id").agg(F.ceil(F.max("end") / F.ceil(F.count(F.lit(1)) / LINES_PER_CELL)).cast("bigint").alias("width"))

    def in_cells(lines: DataFrame, *columns: str) -> DataFrame:
        spanned = F.explode(F.sequence(F.expr("begin div width"), F.expr("(end - 1) div width")))
        return (lines.join(cells, "produit_id").withColumn("cell", spanned)
                .select("produit_id", "cell", F.greatest("begin", F.col("cell") * F.col("width")).alias("begin"),
                        F.least("end", (F.col("cell") + 1) * F.col("width")).alias("end"), *columns))

    a, b = in_cells(sold, "ligne_id").alias("a"), in_cells(bought, "prix_unitaire_ht").alias("b")
    part = ((F.least("a.end", "b.end") - F.greatest("a.begin", "b.begin")) / F.lit(100).cast("decimal(3,0)")).cast("decimal(14,2)")
    covered = (a.join(b, ["produit_id", "cell"]).where("a.begin < b.end AND b.begin < a.end")
               .select("ligne_id", part.alias("part"), "prix_unitaire_ht").groupBy("ligne_id")
               .agg(F.sum("part").alias("covered"), F.sum(F.col("part") * F.col("prix_unitaire_ht")).alias("cost")))
    cost, known = F.coalesce("cost", F.lit(0)).cast("decimal(38,6)"), F.coalesce("covered", F.lit(0)).cast("decimal(12,2)")
    margin = F.when(known == F.col("quantite"), (F.coalesce("montant_ht", F.lit(0)) - cost).cast("decimal(38,6)"))
    return sold.join(covered, "ligne_id", "left").select(
        "ligne_id", "produit_id", "quantite", known.alias("quantite_couverte"), cost.alias("cout_fifo"), margin.alias("marge_fifo"))


def sales_at_oldest_cost(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return fifo_margin(sales_of(t), purchases_of(t))


# --- totals on every level --------------------------------------------------------------

def sales_cube(sales: DataFrame, clients: DataFrame, products: DataFrame) -> DataFrame:
    """Sales by month, client country and product type, with the totals over every choice of the three.

    ``niveau`` adds 4 for totals over months, 2 over countries and 1 over product types.
    Lines are first summed per client, and all levels are built from these sums.  The
    sums are dealt out evenly by client, because each of them counts on eight levels.
    """
    partitions = int(sales.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lines = (booked(sales).join(products.select("produit_id", "type_produit"), "produit_id", "left")
             .withColumn("annee_mois", F.date_format("date_facture", "yyyy-MM")))
    summed = (lines.groupBy("annee_mois", "type_produit", "client_id").agg(
        F.sum("montant_ht").alias("montant_ht"), F.sum("marge_brute").alias("marge_brute"), F.count(F.lit(1)).alias("n_lignes"))
        .repartition(partitions, "client_id").join(clients.select("client_id", "code_pays"), "client_id", "left"))
    dimensions = ["annee_mois", "code_pays", "type_produit"]
    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    return summed.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("niveau"), total("montant_ht", "decimal(28,4)"), total("marge_brute", "decimal(38,6)"),
        total("n_lignes", "bigint"), F.countDistinct("client_id").alias("n_clients")).select(
            "niveau", *dimensions, "montant_ht", "marge_brute", "n_lignes", "n_clients")


def sales_on_every_level(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    return sales_cube(sales_of(t), mart.dim_client(t["societe"], t["c_country"]), mart.dim_produit(t["product"]))


# --- working days -----------------------------------------------------------------------

MONDAY = dt.date(1970, 1, 5)


def working_day_number(day: Column) -> Column:
    """Working days (Monday to Friday) from a fixed Monday up to and including ``day``; the weekend has Friday's number."""
    days = F.date_diff(day, F.lit(MONDAY))
    return (F.floor(days / 7) * 5 + F.least(F.pmod(days, F.lit(7)) + 1, F.lit(5))).cast("int")


def ticket_working_days(tickets: DataFrame) -> DataFrame:
    """Working days after each ticket's opening, up to and including its closing; negative where it closed first."""
    taken = working_day_number(F.col("date_cloture")) - working_day_number(F.col("date_creation"))
    return tickets.select("ticket_id", "priorite", "date_creation", "date_cloture", taken.alias("jours_ouvres"))


def working_days_per_ticket(spark: SparkSession, root: str) -> DataFrame:
    return ticket_working_days(tickets_of(ErpSource(spark, root)))
