"""Mixing sources to target weights by repeating or leaving out whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerhop.llm.shared import sent_if_small, settled

MOST_REPEATS = 3
MOST_NAMES = 8_000_000    # code points of source names that every task can get
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words of a text column; 0 for a NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def ranked_weights(sources: DataFrame, weights: tuple[int, ...]) -> DataFrame:
    """``sources`` (source, ...) with ``weight``: the weights in turn, by source in code point order, NULL last.

    Each range of sources is numbered on its own, from where the ranges before
    it end, so no task sees all of them.
    """
    ranges = settled(sources.repartitionByRange(F.col("source").asc_nulls_last()).withColumn("part", F.spark_partition_id()))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = ranges.groupBy("part").agg(F.count("*").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("begin"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(F.col("source").asc_nulls_last())) - 1 + F.col("begin")
    return ranges.join(begins, "part").select(
        *sources.columns, F.element_at(F.lit(list(weights)), (place % len(weights) + 1).cast("int")).cast("long").alias("weight"))


def source_targets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (source, source_size, weight) with ``target``, the words to take from each.

    The targets share the total size by weight.  None exceeds ``most`` times its
    source's size; what a source cannot give is shared among the others by
    weight, until none is above.
    """
    share = 0.0
    while True:  # each turn caps at least one more source or ends
        full = F.col("source_size") * most <= F.col("weight") * share
        left, weight = sources.agg(
            F.sum("source_size") - F.coalesce(F.sum(F.when(full, F.col("source_size") * most)), F.lit(0)),
            F.sum(F.when(~full, F.col("weight")))).first()
        if not weight or left / weight <= share:
            break
        share = left / weight
    return sources.withColumn("target", F.least(F.col("source_size") * float(most), F.col("weight") * share))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = MOST_REPEATS, seed: int = 7,
        id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """``docs`` with how often the mix takes each row, in a struct column ``mix``.

    Its fields are ``size`` (words), ``source_size``, ``target`` (the source's) and
    ``copies``.  The rate of a source is its target over its size.  Each row is
    taken floor(rate) times, and once more with the fraction as probability, drawn
    from a hash of its id, so reruns agree.  A NULL source is a source like any
    other.  A source without words has target 0 and its rows are not taken.
    Repeated rows each count and share their draw.  A column ``mix`` of
    ``docs`` is replaced.
    """
    source = F.col(source_column).cast("string")
    totals = docs.groupBy(source.alias("source")).agg(F.sum(word_count(text_column)).alias("source_size"))
    sources = settled(source_targets(settled(ranked_weights(totals, weights)), most))
    table = sources.select(F.struct("source", "source_size", "target").alias("mix"))
    if (sources.agg(F.sum(F.length("source"))).first()[0] or 0) <= MOST_NAMES:
        table = sent_if_small(table)
    rate = F.when(F.col("mix.source_size") > 0, F.col("mix.target") / F.col("mix.source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(id_column, F.lit(seed)), 11) / float(1 << 53)
    return (docs.drop("mix").join(table, source.eqNullSafe(F.col("mix.source")))
            .withColumn("mix", F.struct(
                word_count(text_column).alias("size"), "mix.source_size", "mix.target",
                (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("int").alias("copies"))))


def repeated(mixed: DataFrame) -> DataFrame:
    """The rows that a mix takes, each as often as it takes it."""
    return (mixed.where("mix.copies > 0").withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix"))
