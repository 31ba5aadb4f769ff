"""Edge rows for the dialect, label, default and type rules, built in the tests."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerhop.functions.dates import days_between, safe_date, week_number
from ledgerhop.operators import audit, conform
from ledgerhop.plans import mart, reports

TS = "timestamp_ntz"


def one_col(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_date_guard_by_dialect(spark):
    df = one_col(spark, [dt.datetime(1900, 1, 1), dt.datetime(1900, 1, 1, 0, 0, 1), None,
                         dt.datetime(2024, 5, 6, 23, 59)], TS)
    pg = [r[0] for r in df.select(safe_date(F.col("v"), "postgres")).collect()]
    my = [r[0] for r in df.select(safe_date(F.col("v"), "mysql")).collect()]
    assert pg == [None, dt.date(1900, 1, 1), None, dt.date(2024, 5, 6)]
    assert my == [dt.date(1900, 1, 1), dt.date(1900, 1, 1), None, dt.date(2024, 5, 6)]


def test_week_numbers_by_dialect(spark):
    df = one_col(spark, [dt.date(2021, 1, 1), dt.date(2021, 1, 3), dt.date(2024, 12, 30)], "date")
    assert [r[0] for r in df.select(week_number(F.col("v"), "postgres")).collect()] == [53, 53, 1]
    assert [r[0] for r in df.select(week_number(F.col("v"), "mysql")).collect()] == [0, 1, 52]


def test_days_to_resolve_across_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1, 23), dt.datetime(2024, 3, 2, 1)), (None, dt.datetime(2024, 1, 1))],
                               f"a {TS}, b {TS}")
    assert [r[0] for r in df.select(days_between(F.col("a"), F.col("b"), "postgres")).collect()] == [0, None]
    assert [r[0] for r in df.select(days_between(F.col("a"), F.col("b"), "mysql")).collect()] == [1, None]


def test_calendar_size_and_weekends(spark):
    cal = mart.dim_date(spark, today=dt.date(2024, 6, 1))
    assert cal.count() == 4018
    assert cal.filter(F.col("type_jour") == "Weekend").count() == 1148
    first = cal.filter(F.col("date_id") == dt.date(2024, 1, 1)).first()
    assert (first["annee_trimestre"], first["nom_mois"], first["jour_semaine"], first["num_jour_semaine"]) == \
        ("2024-T1", "Janvier", "Lundi", 2)
    assert cal.filter(F.col("est_aujourdhui") == 1).count() == 1


def _facture(spark, rows):
    return spark.createDataFrame(rows, "rowid bigint, ref string, fk_soc bigint, datef timestamp_ntz, "
                                       "date_valid timestamp_ntz, date_lim_reglement timestamp_ntz, fk_statut int, "
                                       "paye int, fk_user_author bigint, entity int, tms timestamp_ntz")


def _lines(spark, rows):
    return spark.createDataFrame(rows, "rowid bigint, fk_facture bigint, fk_product bigint, qty decimal(12,2), "
                                       "subprice decimal(18,4), tva_tx decimal(12,2), total_ht decimal(18,4), "
                                       "total_tva decimal(18,4), total_ttc decimal(18,4), buy_price_ht decimal(18,4)")


def test_gross_margin_and_joins(spark):
    d = dt.datetime(2024, 1, 10)
    fac = _facture(spark, [(1, "FA1", 7, d, d, d, 1, 0, 1, 1, d), (2, "FA2", 7, d, d, d, 2, 1, 99, 1, d),
                           (2, "FA2", 7, d, d, d, 3, 1, 99, 1, d - dt.timedelta(days=1))])
    q = Decimal("2.00")
    lines = _lines(spark, [(10, 1, 5, q, None, None, Decimal(100), None, None, Decimal(30)),
                           (11, 1, 5, q, None, None, Decimal(100), None, None, None),
                           (12, 2, 5, q, None, None, None, None, None, Decimal(30)),
                           (12, 2, 5, q, None, None, None, None, None, Decimal(30)),
                           (13, 3, 5, q, None, None, Decimal(1), None, None, None)])
    user = spark.createDataFrame([(1, "Martin")], "rowid bigint, lastname string")
    out = {r["ligne_id"]: r for r in mart.fact_ventes(lines, fac, user).collect()}
    assert sorted(out) == [10, 11, 12]            # line of a missing invoice dropped, copy counted once
    assert out[10]["marge_brute"] == Decimal(40)
    assert out[11]["marge_brute"] == Decimal(100)
    assert out[12]["marge_brute"] == Decimal(-60)
    assert out[12]["nom_commercial"] is None      # unknown author kept with no name
    assert out[12]["statut_facture"] == "Payée"   # latest version of the invoice
    assert out[10]["statut_paiement"] == "Non payée"


def test_purchase_vat_and_status_three(spark):
    d = dt.datetime(2024, 1, 10)
    head = spark.createDataFrame([(1, "SI1", 3, d, 3, 0, 2)], "rowid bigint, ref string, fk_soc bigint, "
                                 "datef timestamp_ntz, fk_statut int, paye int, entity int")
    det = spark.createDataFrame([(5, 1, None, None, None, None, Decimal(100), None)],
                                "rowid bigint, fk_facture_fourn bigint, fk_product bigint, qty decimal(12,2), "
                                "pu_ht decimal(18,4), tva_tx decimal(12,2), total_ht decimal(18,4), total_ttc decimal(18,4)")
    r = mart.fact_achats(det, head).first()
    assert (r["statut_facture"], r["montant_tva"]) == ("Autre", Decimal(-100))


def test_proposal_flags(spark):
    p = spark.createDataFrame([(1, 4), (2, 0), (3, None), (4, 3), (5, 1)], "rowid bigint, fk_statut int")
    p = p.select("rowid", F.lit("P").alias("ref"), F.lit(1).cast("bigint").alias("fk_soc"),
                 F.lit(None).cast(TS).alias("datep"), F.lit(None).cast(TS).alias("fin_validite"), "fk_statut",
                 F.lit(None).cast("decimal(18,4)").alias("total_ht"), F.lit(None).cast("decimal(18,4)").alias("total_ttc"),
                 F.lit(None).cast("bigint").alias("fk_user_author"), F.lit(1).alias("entity"))
    user = spark.createDataFrame([], "rowid bigint, lastname string")
    flags = {r["propal_id"]: (r["est_gagnee"], r["est_perdue"], r["est_en_cours"])
             for r in mart.pipeline(p, user).collect()}
    assert flags == {1: (1, 0, 0), 2: (0, 0, 0), 3: (0, 0, 0), 4: (0, 1, 0), 5: (0, 0, 1)}


def test_stock_levels_and_cost(spark):
    ps = spark.createDataFrame([(1, 1, 1, Decimal(0)), (2, 1, 1, Decimal(5)), (3, 1, 1, Decimal(6)),
                                (4, 1, 1, None), (5, 2, 1, Decimal(-2))],
                               "rowid bigint, fk_product bigint, fk_entrepot bigint, reel decimal(12,2)")
    prod = spark.createDataFrame([(1, "A", "a", Decimal(10), Decimal(3), Decimal(2), Decimal(5)),
                                  (2, "B", "b", None, Decimal(0), Decimal(4), None)],
                                 "rowid bigint, ref string, label string, price decimal(18,4), pmp decimal(18,4), "
                                 "cost_price decimal(18,4), seuil_stock_alerte decimal(12,2)")
    wh = spark.createDataFrame([(1, "W", None, 1)], "rowid bigint, ref string, town string, statut int")
    out = {r["stock_id"]: r for r in mart.stock(ps, prod, wh).collect()}
    assert [out[i]["statut_stock"] for i in (1, 2, 3, 4)] == ["Rupture", "Alerte", "OK", "OK"]
    assert out[5]["valeur_stock_cout"] == Decimal(-8)
    assert out[4]["valeur_stock_vente"] is None and out[4]["valeur_stock_cout"] is None


def test_ticket_priority_and_status_by_dialect(spark):
    # Made-up ticket codes covering exact, lower-case, padded, foreign and NULL severities.
    rows = [(1, "LOW", 8), (2, "low", 1), (3, "HIGH ", None), (4, None, None), (5, "ÉLEVÉ", 9), (6, "Normal", 2)]
    t = spark.createDataFrame(rows, "rowid bigint, severity_code string, fk_statut int")
    t = t.select("rowid", F.lit(1).alias("entity"), F.lit("T").alias("ref"), F.lit(None).cast("bigint").alias("fk_soc"),
                 F.lit(None).cast("bigint").alias("fk_user_assign"), F.lit("s").alias("subject"),
                 "fk_statut", F.lit("COM").alias("type_code"), "severity_code",
                 F.lit(None).cast(TS).alias("datec"), F.lit(None).cast(TS).alias("date_close"))
    soc = spark.createDataFrame([], "rowid bigint, nom string")
    user = spark.createDataFrame([], "rowid bigint, lastname string")
    pg = {r["ticket_id"]: r for r in mart.tickets(t, soc, user, "postgres").collect()}
    my = {r["ticket_id"]: r for r in mart.tickets(t, soc, user, "mysql").collect()}
    assert [pg[i]["priorite"] for i in range(1, 7)] == ["Basse", "low", "HIGH ", "Non définie", "ÉLEVÉ", "Normal"]
    assert [my[i]["priorite"] for i in range(1, 7)] == ["Basse", "Basse", "Haute", "Non définie", "ÉLEVÉ", "Normale"]
    assert (pg[4]["statut_ticket"], pg[4]["est_resolu"], pg[4]["est_ouvert"]) == ("Autre", 0, 0)
    assert (pg[1]["est_resolu"], pg[2]["est_ouvert"], pg[6]["statut_ticket"]) == (1, 1, "Autre")


def test_client_dimension_filters_and_lookups(spark):
    soc = spark.createDataFrame([(1, 0, 1, 1), (2, None, 1, 1), (3, 2, None, 241), (4, 3, 0, None)],
                                "rowid bigint, client int, status int, fk_pays bigint")
    cols = ["nom", "name_alias", "code_client", "address", "zip", "town", "phone", "email", "tva_intra"]
    soc = soc.select("*", *[F.lit(None).cast("string").alias(c) for c in cols], F.lit(None).cast(TS).alias("datec"))
    country = spark.createDataFrame([(1, "FR", "France")], "rowid bigint, code string, label string")
    out = {r["client_id"]: r for r in mart.dim_client(soc, country).collect()}
    assert sorted(out) == [3, 4]
    assert (out[3]["pays"], out[3]["statut"], out[3]["type_client"]) == (None, "Inconnu", "Prospect")
    assert (out[4]["statut"], out[4]["type_client"]) == ("Fermé", "Client + Prospect")


def test_reconciliation_summary(spark):
    counts = spark.createDataFrame([(f"t{i}", 3, 2 if i < 7 else 3) for i in range(9)],
                                   "table_name string, n bigint, n_dst bigint")
    report = audit.reconcile_counts(counts.select("table_name", "n"),
                                    counts.select("table_name", F.col("n_dst").alias("n")))
    s = audit.reconcile_summary(report).first()
    assert (s["n_mismatch"], s["first_mismatches"], s["passed"]) == (7, ["t0", "t1", "t2", "t3", "t4"], False)
    empty = audit.reconcile_summary(report.limit(0)).first()
    assert empty["passed"] is False


def test_target_only_table_not_reported(spark):
    src = spark.createDataFrame([("a", 3)], "table_name string, n bigint")
    dst = spark.createDataFrame([("a", 2), ("z", 5)], "table_name string, n bigint")
    rows = audit.reconcile_counts(src, dst).collect()
    assert [(r["table_name"], r["n_dst"], r["matches"]) for r in rows] == [("a", 2, False)]


def test_next_keys_floor_by_dialect(spark):
    cat = spark.createDataFrame(
        [("postgres", t, "rowid", 1, "nextval('s'::regclass)", "") for t in ("a", "b", "c")]
        + [("mysql", t, "rowid", 1, None, "auto_increment") for t in ("a", "b", "c")],
        "source_dialect string, table_name string, column_name string, ordinal_position int, "
        "column_default string, extra string")
    tables = {"a": one_col(spark, [3, 9], "bigint").toDF("rowid"),
              "b": one_col(spark, [], "bigint").toDF("rowid"),
              "c": one_col(spark, [-5], "bigint").toDF("rowid")}
    pg = {r["table_name"]: r["next_value"] for r in audit.next_keys(tables, cat, "postgres").collect()}
    my = {r["table_name"]: r["next_value"] for r in audit.next_keys(tables, cat, "mysql").collect()}
    assert pg == {"a": 10, "b": 1, "c": 1}
    assert my == {"a": 10, "b": 1, "c": -4}


def test_encode_booleans_leaves_text(spark):
    df = spark.createDataFrame([(True, "t"), (False, "f"), (None, None)], "b boolean, s string")
    assert [tuple(r) for r in conform.encode_booleans(df).collect()] == [(1, "t"), (0, "f"), (None, None)]


def test_lenient_fit_cuts_code_points_and_clamps(spark):
    # Made-up values: an accented name over its width and out-of-range small integers.
    df = spark.createDataFrame([("éééé", 300, Decimal("1000000000000")), ("ab", -5, None), (None, None, Decimal(1))],
                               "nom string, status int, amount decimal(18,4)")
    rules = {"nom": ("text", 3), "status": ("range", -128, 127), "amount": ("range", *conform.decimal_range(20, 8))}
    rows = conform.coerce_lenient(df, rules).collect()
    assert rows[0]["nom"] == "ééé" and rows[0]["status"] == 127
    assert rows[0]["amount"] == Decimal("999999999999.99999999")
    assert rows[0]["changed_columns"] == ["nom", "status", "amount"]
    assert rows[1]["changed_columns"] == [] and rows[2]["changed_columns"] == []


def test_lowercase_collision_raises(spark):
    a = spark.createDataFrame([(1, 2)], "Name int, other int").toDF("Name", "NAME")
    with pytest.raises(ValueError):
        conform.lowercase_names({"t": a})
    b = spark.createDataFrame([(1,)], "Name int")
    with pytest.raises(ValueError):
        conform.lowercase_names({"T": b, "t": b})


def test_zero_dates_read_as_text_become_null(spark):
    df = one_col(spark, ["0000-00-00 00:00:00", "2024-01-02 03:04:05", None], "string")
    out = [r[0] for r in conform.cast_to_types(df, {"v": "timestamp_ntz"}).collect()]
    assert out == [None, dt.datetime(2024, 1, 2, 3, 4, 5), None]


def test_ticket_backlog_counts(spark):
    # Made-up tickets: one closed the same month, one across months, one never closed, one without opening date.
    rows = [(dt.datetime(2018, 1, 5), dt.datetime(2018, 1, 20)), (dt.datetime(2018, 1, 31, 23), dt.datetime(2018, 3, 1)),
            (dt.datetime(1900, 1, 1), None), (None, dt.datetime(2018, 2, 2))]
    t = spark.createDataFrame(rows, f"datec {TS}, date_close {TS}")
    out = {r["annee_mois"]: tuple(r)[1:] for r in reports.ticket_backlog_by_month(spark, t).collect()}
    assert len(out) == 108
    assert out["2018-01"] == (2, 1, 2)
    assert out["2018-02"] == (0, 1, 2)
    assert out["2018-03"] == (0, 1, 1)
    assert out["2026-12"] == (0, 0, 1)


def test_omitted_columns_take_translated_defaults(spark):
    from ledgerhop.plans.migrate import load_with_defaults
    cat = spark.createDataFrame(
        [(d, "t", "rowid", 1, "bigint", None, "auto_increment" if d == "mysql" else "", "NO")
         for d in ("mysql", "postgres")]
        + [("mysql", "t", "flag", 2, "tinyint", "1.9", "", "YES"),
           ("mysql", "t", "note", 3, "varchar", "l'eau", "", "YES"),
           ("mysql", "t", "at", 4, "datetime", "CURRENT_TIMESTAMP(6)", "", "YES"),
           ("postgres", "t", "flag", 2, "boolean", "false", "", "YES"),
           ("postgres", "t", "note", 3, "character varying", "'l''eau'::text", "", "YES"),
           ("postgres", "t", "at", 4, "timestamp without time zone", "now()", "", "YES")],
        "source_dialect string, table_name string, column_name string, ordinal_position int, data_type string, "
        "column_default string, extra string, is_nullable string")
    cat = cat.withColumn("numeric_precision", F.lit(None).cast("int")).withColumn(
        "numeric_scale", F.lit(None).cast("int")).withColumn("character_maximum_length", F.lit(None).cast("bigint"))
    now = dt.datetime(2026, 6, 30, 12)
    rows = spark.createDataFrame([(1,), (2,)], "rowid bigint")
    my = load_with_defaults(rows, "t", cat, now, "mysql").collect()
    pg = load_with_defaults(rows, "t", cat, now, "postgres").collect()
    assert [tuple(r) for r in my] == [(1, 1, "l'eau", now), (2, 1, "l'eau", now)]
    assert [tuple(r) for r in pg] == [(1, 0, "l'eau", now), (2, 0, "l'eau", now)]
    kept = spark.createDataFrame([(3, None)], "rowid bigint, note string")
    assert load_with_defaults(kept, "t", cat, now, "mysql").first()["note"] is None


def test_filled_rows_are_read_back_in_both_directions(spark, tmp_path):
    from ledgerhop.plans.migrate import load_filled
    catalogue = spark.createDataFrame(
        [("mysql", "t", "rowid", 1, "bigint", None, "auto_increment"), ("mysql", "t", "rate", 2, "int", "20", ""),
         ("postgres", "t", "rowid", 1, "bigint", "nextval('t_seq'::regclass)", ""), ("postgres", "t", "rate", 2, "integer", "20", ""),
         ("mysql", "bad", "rowid", 1, "bigint", None, "auto_increment"), ("mysql", "bad", "at", 2, "date", "soon", "")],
        "source_dialect string, table_name string, column_name string, ordinal_position int, data_type string, column_default string, extra string"
    ).select("*", F.lit("YES").alias("is_nullable"), F.lit(None).cast("int").alias("numeric_precision"), F.lit(None).cast("int").alias("numeric_scale"),
             F.lit(None).cast("bigint").alias("character_maximum_length"))
    rows = spark.createDataFrame([(1,), (2,)], "rowid bigint")
    for dialect in ("mysql", "postgres"):
        assert sorted(map(tuple, load_filled(spark, rows, "t", catalogue, str(tmp_path / dialect), dialect).collect())) == [(1, 20), (2, 20)]
    with pytest.raises(Exception, match="soon"):   # a default that is no date fails the load
        load_filled(spark, rows, "bad", catalogue, str(tmp_path / "bad"))


def test_a_constraint_without_a_named_parent_declares_no_foreign_key(spark):
    catalogue = spark.createDataFrame([("mysql", "t", "a", "fk_a", "p", "rowid"), ("mysql", "t", "b", "fk_b", None, None),
                                       ("mysql", "t", "c", "fk_c", "absent", "rowid")],
                                      "source_dialect string, table_name string, column_name string, constraint_name string, "
                                      "referenced_table_name string, referenced_column_name string")
    tables = {"t": spark.createDataFrame([(1, 1, 9, 9), (2, 5, 9, None)], "rowid int, a int, b int, c int"), "p": spark.createDataFrame([(1,)], "rowid int")}
    found = audit.foreign_key_orphans(tables, catalogue).collect()
    assert {(r["constraint_name"], r["n_orphans"]) for r in found} == {("fk_a", 1), ("fk_c", 1)}
