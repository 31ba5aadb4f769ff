"""From raw documents to training tokens, in five stages.

Low-quality documents go first, then exact copies, then near copies.  The rest
is mixed to target weights by source and encoded.  Each stage reads the whole
output of the one before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerhop.llm import bpe, exact_dedup, mixing, queries, simhash
from ledgerhop.llm.shared import sent_if_small, settled
from ledgerhop.session import new_run_folder


def _numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as a written table of ``row``, a number that no other row has, and ``doc``, all columns."""
    written = new_run_folder(spark, "numbered")
    docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")).write.parquet(written)
    return spark.read.parquet(written)


def _one_of_each(numbered: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents of ``numbered`` with one row of each group in ``groups`` (row, group).

    The row with the smallest doc_id stays, one without an id only where no row of
    its group has one, and the first of those that repeat an id.
    """
    members = settled(groups.join(numbered.select("row", "doc.doc_id"), "row"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"]
    kept = members.groupBy("group").agg(first.alias("row")).select("row")
    dropped = settled(members.select("row").join(kept, "row", "left_anti"))
    return numbered.join(sent_if_small(dropped), "row", "left_anti").select("doc.*")


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    score = queries.quality_score(docs, queries.table(spark, folder, "labels"))
    return docs.where(score >= queries.GOOD)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of equal texts."""
    numbered = _numbered(spark, docs)
    found = exact_dedup.exact_duplicates(numbered.select("row", "doc.text"), "row").where("group_size > 1")
    return _one_of_each(numbered, found.selectExpr("id AS row", "keep_id AS group"))


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near copies."""
    numbered = _numbered(spark, docs)
    found = simhash.near_duplicates(numbered.select("row", "doc.text"), "row")
    return _one_of_each(numbered, found.selectExpr("id AS row", "component AS group"))


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.repeated(mixing.mix(docs))


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text decoded from them."""
    return bpe.encode_decode(docs, queries.vocabulary()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality classifier", good_documents),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("source mix", mixed_sources),
    ("encoding", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each stage's output is written and read again."""
    docs, work = queries.table(spark, folder, "documents"), new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        written = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
