"""Property checks of the slicing and calendar rules on generated inputs."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhop.functions.dates import week_number
from ledgerhop.sources.ranges import plan_slices


@given(lo=st.integers(-10**12, 10**12), span=st.integers(0, 10**9), n=st.integers(1, 64))
def test_slices_cover_every_key_once(lo, span, n):
    hi = lo + span
    slices = plan_slices(lo, hi, n)
    assert len(slices) == n
    assert slices[0].low == lo and slices[-1].high >= hi
    widths = {s.high - s.low + 1 for s in slices}
    assert len(widths) == 1
    for a, b in zip(slices, slices[1:]):
        assert b.low == a.high + 1


def sunday_week(d: dt.date) -> int:
    """Week of the year counted from the year's first Sunday, earlier days in week 0."""
    first = dt.date(d.year, 1, 1)
    first_sunday = first + dt.timedelta(days=(6 - first.weekday()) % 7)
    return 0 if d < first_sunday else (d - first_sunday).days // 7 + 1


@settings(max_examples=5, deadline=None)
@given(st.lists(st.dates(dt.date(1901, 1, 1), dt.date(2099, 12, 31)), min_size=1, max_size=200))
def test_week_numbers_match_their_definitions(spark, days):
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select("d", week_number(F.col("d"), "mysql").alias("m"),
                    week_number(F.col("d"), "postgres").alias("p")).collect()
    for r in got:
        assert r["m"] == sunday_week(r["d"])
        assert r["p"] == r["d"].isocalendar()[1]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=12)), min_size=1, max_size=60), st.integers(0, 8))
def test_lenient_fit_keeps_a_prefix_within_the_width(spark, values, width):
    from ledgerhop.operators.conform import coerce_lenient
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = {r["i"]: r for r in coerce_lenient(df, {"s": ("text", width)}).collect()}
    for i, v in enumerate(values):
        got = out[i]
        if v is None:
            assert got["s"] is None and got["changed_columns"] == []
        else:
            assert got["s"] == v[:width]
            assert got["changed_columns"] == (["s"] if len(v) > width else [])


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 9), st.integers(0, 10**6)), min_size=1, max_size=40, unique_by=lambda t: t),
       st.randoms())
def test_merging_versions_is_order_free_and_idempotent(spark, versions, rnd):
    from ledgerhop.plans.migrate import merge_versions
    rows = [(k, v, f"{k}-{v}") for k, v in versions]
    latest = {}
    for k, v, x in rows:
        if k not in latest or v > latest[k][0]:
            latest[k] = (v, x)
    schema = "k bigint, v bigint, x string"
    cut = rnd.randint(0, len(rows))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    first = spark.createDataFrame(shuffled[:cut], schema)
    rest = spark.createDataFrame(shuffled[cut:], schema)
    merged = merge_versions(merge_versions(first.limit(0), first, "k", "v"), rest, "k", "v")
    again = merge_versions(merged, rest, "k", "v")
    for table in (merged, again):
        got = {r["k"]: (r["v"], r["x"]) for r in table.collect()}
        assert got == latest
