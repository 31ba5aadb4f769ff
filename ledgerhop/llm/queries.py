"""The operators over a folder of tables, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ledgerhop.llm import bpe, exact_dedup, language_model, mixing, quality, reply_trees, secret_scan, simhash, top_k, url_filter

NEIGHBOURS = 5
GOOD = 0.3                 # lowest quality score of a document worth keeping
METADATA = ("n_chars",)

URL_RULES = (              # host, path, verdict
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fold(parts: int, number: int, id_column: str = "doc_id") -> Column:
    """Whether a row belongs to one of ``parts`` folds, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == number, F.lit(False))


def vocabulary(folder: str | None = None) -> str:
    """Content of the vocabulary file; the folder may default to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth embedding, by integer inner product."""
    scaled = F.when(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)))
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled.alias("embedding"))
    found = top_k.nearest(vectors, vectors.where("vec_id % 50 = 0"), NEIGHBOURS)
    return found.select("query_id", F.col("rank").cast("int"), F.col("id").alias("vec_id"), F.col("score").cast("long"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"), shingle=4, max_bits=4)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the plain kinds and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents"))
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["begin"], x["end"])), ",")
    plain = ("assign", "access", "hex")
    counts = [F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in plain]
    return found.select(F.col("id").alias("doc_id"), *counts,
                        F.sha2(written(F.filter("spans", lambda x: x["kind"].isin(*plain))), 256).alias("base_sha256"),
                        written("spans").alias("spans"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, by a model that has not seen a seventh of them."""
    found = language_model.score_texts(table(spark, folder, "documents"), ~fold(7, 2))
    return found.withColumnRenamed("id", "doc_id")


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """Quality of each document, learnt from labelled ones outside one of five folds."""
    known = labels.where(~fold(5, 0)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    chosen = known.where(F.col("quality").isin(0, 1)).orderBy(F.xxhash64("doc_id"), "doc_id").limit(quality.SAMPLE)
    labelled = docs.select("doc_id", "text", *METADATA).join(F.broadcast(chosen), "doc_id")
    return quality.quality(quality.fit(labelled, "quality", metadata=METADATA), metadata=METADATA)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document."""
    docs = table(spark, folder, "documents")
    score = quality_score(docs, table(spark, folder, "labels"))
    return (docs.select("doc_id", fold(5, 0).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD).cast("int")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes from every document."""
    return mixing.mix(table(spark, folder, "documents")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target", (F.col("mix.size") * F.col("mix.copies")).alias("taken"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, rule and verdict of every page."""
    rules = spark.createDataFrame(list(URL_RULES), "host string, path string, verdict string")
    return url_filter.judge(table(spark, folder, "pages"), rules).select("page_id", "judged.*")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are equal but for white space, and which of them stays."""
    found = exact_dedup.exact_duplicates(table(spark, folder, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's tokens, and a digest of the text decoded from them."""
    found = bpe.encode_decode(table(spark, folder, "documents"), vocabulary())
    return found.select(F.col("id").alias("doc_id"), F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text) and describe them as read back from the output.

    Each turn replies to the one before it.  Rows of equal turn follow by role and text.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    chain = rows.withColumn("place", place).select(
        F.struct("conv_id", "place").alias("id"), F.struct("conv_id", (F.col("place") - 1).alias("place")).alias("parent"),
        F.lit(0).alias("score"), "role", "text")
    found = reply_trees.conversations(chain)
    turns, loss = reply_trees.read_turns(F.col("formatted")), reply_trees.read_loss(F.col("formatted"), F.col("loss"))
    return (found.select(F.col("root.conv_id").alias("conv_id"), turns.alias("turns"), loss.alias("learnt"), "formatted")
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(F.array_join(F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
                    F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars"), "formatted"))
