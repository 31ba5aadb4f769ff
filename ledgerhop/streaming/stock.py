"""Stock per product and warehouse, kept current while movements arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.plans import mart
from ledgerhop.session import new_run_folder
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.store import VersionStore, new_version_id
from ledgerhop.sources.tables import table_path
from ledgerhop.streaming.jobs import run_to_end, stream_table

PAIR = ["fk_product", "fk_entrepot"]
BUCKETS = 32                 # parts of the totals, by product
KEYS_PER_RANGE = 1_000_000   # movement keys are stored by range, because new movements have new keys
MOST_FILES = 16              # a key range in more folders than this is written whole again


class StockTotals:
    """A ``foreachBatch`` target that adds every movement to its pair's total exactly once.

    Totals and the keys of the movements in them are published together, as one
    version.  A movement that arrives again, or with a batch that is replayed after a
    restart, is found among these keys.  Only key ranges that the batch touches are
    read, and only touched parts of the totals are written again.
    """

    def __init__(self, store: VersionStore, opening: DataFrame):
        """``opening`` is the stock (pair and ``quantity``) before the first movement."""
        self.store = store
        if store.current() is None:
            self._publish(self._add(opening, {}), {})

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state = self.store.manifest(self.store.current())
        span = F.expr(f"floor(rowid / {KEYS_PER_RANGE})").cast("bigint")
        arrived = batch.select("rowid", *PAIR, F.col("value").alias("quantity")).dropDuplicates(["rowid"]).withColumn("span", span).persist()
        try:
            spans = [str(r[0]) for r in arrived.select("span").distinct().collect()]
            seen = [folder for s in spans for folder in state["seen"].get(s, [])]
            new = arrived.join(self.store.spark.read.parquet(*seen).select("rowid"), "rowid", "left_anti") if seen else arrived
            new = new.persist()
            try:
                if new.isEmpty():
                    return
                self._publish(self._add(new, state["totals"]), self._remember(new, state["seen"]))
            finally:
                new.unpersist()
        finally:
            arrived.unpersist()

    def _write(self, df: DataFrame, part: str, job: str) -> dict[str, str]:
        """Write ``df`` divided by a column; the folder of each part."""
        folder = f"{self.store.version_folder(new_version_id())}-{job}"
        df.write.partitionBy(part).parquet(folder)
        return {name.split("=")[1]: f"{folder}/{name}" for name in self.store.files.list_names(folder) if "=" in name}

    def _add(self, changes: DataFrame, totals: dict[str, str]) -> dict[str, str]:
        bucket = F.pmod(F.xxhash64("fk_product"), F.lit(BUCKETS)).alias("bucket")
        changes = changes.groupBy(*PAIR).agg(F.sum("quantity").cast("decimal(22,2)").alias("quantity")).persist()
        try:
            touched = [str(r[0]) for r in changes.select(bucket).distinct().collect()]
            old = [totals[b] for b in touched if b in totals]
            both = changes.unionByName(self.store.spark.read.parquet(*old)) if old else changes
            summed = both.groupBy(*PAIR).agg(F.sum("quantity").cast("decimal(22,2)").alias("quantity"))
            return totals | self._write(summed.withColumn("bucket", bucket), "bucket", "totals")
        finally:
            changes.unpersist()

    def _remember(self, new: DataFrame, seen: dict[str, list[str]]) -> dict[str, list[str]]:
        written = self._write(new.select("rowid", "span"), "span", "seen")
        out = seen | {s: [*seen.get(s, []), folder] for s, folder in written.items()}
        for s in [s for s in written if len(out[s]) > MOST_FILES]:
            whole = self.store.spark.read.parquet(*out[s]).select("rowid", F.lit(int(s)).alias("span"))
            out[s] = list(self._write(whole, "span", "seen").values())
        return out

    def _publish(self, totals: dict[str, str], seen: dict[str, list[str]]) -> None:
        version = new_version_id()
        self.store.seal(version, {"stock": sorted(totals.values())}, {"totals": totals, "seen": seen})
        self.store.point_to(version)

    def current(self) -> DataFrame:
        """Pairs and their ``quantity``: one row each, NULL where no quantity is known."""
        if not self.store.manifest(self.store.current())["totals"]:
            return self.store.spark.createDataFrame([], "fk_product bigint, fk_entrepot bigint, quantity decimal(22,2)")
        return self.store.read_current("stock")


def maintain_stock(spark: SparkSession, movements_path: str, opening: DataFrame, product: DataFrame, entrepot: DataFrame,
                   target_root: str, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Bring the stock view up to date with all movements that have arrived.

    ``opening`` is the product_stock table as it was before the first movement; it is
    read at the first start only.  Repeated movements (equal rowid) count once, late
    ones like any other.  The alert level and the valuations follow the new quantity.
    """
    totals = StockTotals(VersionStore(spark, target_root), opening.select(*PAIR, F.col("reel").alias("quantity")))
    run_to_end(stream_table(spark, movements_path, max_files_per_trigger).writeStream
         .option("checkpointLocation", checkpoint).foreachBatch(totals))
    rows = totals.current().select(F.lit(None).cast("bigint").alias("rowid"), *PAIR, F.col("quantity").alias("reel"))
    return mart.stock(rows, product, entrepot).drop("stock_id")


def stream_stock_positions(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    work = new_run_folder(spark, "stream-stock")
    return maintain_stock(spark, table_path(root, "llx_stock_mouvement"), t["product_stock"], t["product"], t["entrepot"],
                          f"{work}/table", f"{work}/checkpoint")
