"""Streaming maintenance of the reporting tables.

Every job reads a table's files as a file stream and keeps its progress in
a checkpoint folder, so a stopped job resumes where it left off.  Each
micro-batch is merged by key into a versioned table stored in key buckets,
so replaying a batch after a restart changes nothing.

Lookups (third parties, users, current invoice headers) are static inputs,
read once per start.  Invoice lines that arrive before their header are set
aside and tried again at the next start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import safe_date
from ledgerhop.operators.changes import row_digest
from ledgerhop.plans import mart
from ledgerhop.plans.migrate import merge_versions
from ledgerhop.session import new_run_folder, stored
from ledgerhop.sources.erp import ErpSource
from ledgerhop.operators.versions import SENT_KEYS, among_repeated, latest_version
from ledgerhop.sources.store import HadoopFiles, VersionStore, new_version_id
from ledgerhop.sources.tables import table_path


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet table (a folder of files, or one file) read as a file stream in arrival order."""
    schema = spark.read.parquet(path).schema
    source = path if HadoopFiles(spark).is_dir(path) else path + "*"
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def current_or_empty(store: VersionStore, name: str, like: DataFrame) -> DataFrame:
    """The current rows of a table, or none, with the columns of ``like``, before anything has arrived."""
    if store.current() is None:
        return like.sparkSession.createDataFrame([], like.schema)
    return store.read_current(name)


def run_to_end(writer, available_now: bool = True):
    q = (writer.trigger(availableNow=True) if available_now else writer).start()
    q.awaitTermination()
    return q


BATCH_COLUMN = "_batch"
BUCKET_COLUMN = "_bucket"


class BucketedUpsert:
    """A ``foreachBatch`` upsert into a versioned table stored in key buckets.

    Rows go to one of ``n_buckets`` buckets by a hash of their key, and each
    version's manifest lists the folders of every bucket.  For each batch:

    * the keys of the batch are looked up in the buckets it touches, reading
      only the key column;
    * rows of buckets where no key exists yet are written as one new folder
      that is added to those buckets, so inserts never rewrite stored rows;
    * only buckets holding a key the batch changes are read whole, merged
      (the larger ``order`` value wins; without one the later batch wins) and
      written afresh;
    * a bucket that has gathered ``compact_after`` folders is merged into one.

    With ``first_wins``, rows whose key is stored already are ignored, which suits
    tables whose rows never change.

    A batch replayed after a restart finds its keys present and merges them
    again, which changes nothing.
    """

    def __init__(self, store: VersionStore, name: str, key: str, order: str | None = None,
                 n_buckets: int = 64, compact_after: int = 16, first_wins: bool = False):
        self.first_wins = first_wins
        self.store, self.name, self.key, self.order = store, name, key, order
        self.n_buckets, self.compact_after = n_buckets, compact_after

    def _state(self) -> tuple[dict[str, list[str]], list[str] | None]:
        """Bucket folders of the current version and the table's column order."""
        cur = self.store.current()
        if cur is None:
            return {}, None
        man = self.store.manifest(cur)
        return dict(man.get("buckets", {})), man.get("columns")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        order = self.order or BATCH_COLUMN
        rows = batch if self.order else batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
        buckets, columns = self._state()
        columns = columns or rows.columns
        rows = rows.select(*columns).withColumn(
            BUCKET_COLUMN, F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.n_buckets)))
        if self.first_wins and buckets:
            stored = [p for folders in buckets.values() for p in folders]
            rows = rows.join(spark.read.parquet(*stored).select(self.key), self.key, "left_anti").select(*rows.columns)
        rows = rows.persist()
        try:
            if rows.isEmpty():  # a version without files could not be read
                return
            touched = sorted(r[0] for r in rows.select(BUCKET_COLUMN).distinct().collect())
            stored = [p for b in touched for p in buckets.get(str(b), [])]
            hit = set()
            if stored and not self.first_wins:
                keys = spark.read.parquet(*stored).select(self.key).distinct()
                hit = {r[0] for r in rows.join(keys, self.key, "left_semi")
                       .select(BUCKET_COLUMN).distinct().collect()}
            full = {b for b in touched if b in hit or len(buckets.get(str(b), [])) + 1 > self.compact_after}
            folder = f"{self.store.version_folder(new_version_id())}-{self.name}"
            fresh = rows.filter(~F.col(BUCKET_COLUMN).isin(*full)) if full else rows
            once = among_repeated(fresh, self.key, lambda found: latest_version(found, self.key, order))
            parts = [once.select(*columns, BUCKET_COLUMN)]
            old = [p for b in sorted(full) for p in buckets.get(str(b), [])]
            if full:
                mine = rows.filter(F.col(BUCKET_COLUMN).isin(*full)).drop(BUCKET_COLUMN)
                current = spark.read.parquet(*old).select(*columns) if old else mine.limit(0)
                merged = merge_versions(current, mine, self.key, order).select(*columns)
                parts.append(merged.withColumn(BUCKET_COLUMN,
                                               F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.n_buckets))))
            out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
            out.write.partitionBy(BUCKET_COLUMN).parquet(folder)
            for b in touched:
                leaf = f"{folder}/{BUCKET_COLUMN}={b}"
                buckets[str(b)] = [leaf] if b in full else buckets.get(str(b), []) + [leaf]
            folders = [p for b in sorted(buckets, key=int) for p in buckets[b]]
            version = new_version_id()
            self.store.seal(version, {self.name: folders},
                            {"buckets": buckets, "columns": columns, "batch_id": batch_id})
            self.store.point_to(version)
        finally:
            rows.unpersist()


# --- tickets ------------------------------------------------------------------

def maintain_ticket_mart(spark: SparkSession, ticket_path: str, societe: DataFrame, user: DataFrame,
                         target_root: str, checkpoint: str) -> DataFrame:
    """Keep the ticket reporting table equal to the view over every ticket that arrived.

    Each batch of arriving tickets is turned into view rows (with client and
    assignee names) and upserted by ticket; a ticket that arrives again with
    a later change stamp replaces its row, a late one is simply added.
    """
    tickets = stream_table(spark, ticket_path)
    rows = mart.ticket_rows(tickets, societe, user).select(*mart.ticket_columns(), F.col("tms").alias("_tms"))
    store = VersionStore(spark, target_root)
    run_to_end(rows.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(BucketedUpsert(store, "tickets", "ticket_id", "_tms")))
    return current_or_empty(store, "tickets", rows).drop("_tms")


def stream_tickets_mart(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    work = new_run_folder(spark, "stream-tickets")
    return maintain_ticket_mart(spark, table_path(root, "llx_ticket"), t["societe"], t["user"],
                                f"{work}/table", f"{work}/checkpoint")


# --- sales fact ---------------------------------------------------------------

def current_headers_folder(spark: SparkSession, facture: DataFrame, folder: str) -> DataFrame:
    """Write the latest version of each invoice header once, for all batches of a run."""
    mart.current_invoices(facture, mart.HEADER_COLUMNS).write.parquet(folder)
    return spark.read.parquet(folder)


class EarlyLines:
    """Invoice lines that arrived before their header, kept until a run knows it."""

    def __init__(self, store: VersionStore, headers: DataFrame, take):
        self.store, self.take = store, take
        self.known = headers.select(F.col("rowid").alias("fk_facture"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Pass on the lines whose header is known and keep the others.

        Only the invoices of the batch are looked up, so its lines stay where they are
        unless very many headers are missing.
        """
        batch = batch.persist()
        try:
            missing = stored(self._without_header(batch.select("fk_facture").distinct()), "missing-headers")
            if missing.count() <= SENT_KEYS:
                missing = F.broadcast(missing)
            self.take(batch.filter(F.col("fk_facture").isNotNull()).join(missing, "fk_facture", "left_anti"), batch_id)
            early = batch.join(missing, "fk_facture", "left_semi")
            if not early.isEmpty():
                self._keep(early, self._folders())
        finally:
            batch.unpersist()

    def retry(self) -> None:
        """Pass on the kept lines whose header has arrived since."""
        if not self._folders():
            return
        kept = self.store.read_current("lines").dropDuplicates(["rowid"])
        ready = kept.join(self.known, "fk_facture", "left_semi")
        if not ready.isEmpty():
            self.take(ready, -1)
            self._keep(self._without_header(kept), [])

    def _without_header(self, lines: DataFrame) -> DataFrame:
        return lines.filter(F.col("fk_facture").isNotNull()).join(self.known, "fk_facture", "left_anti")

    def _folders(self) -> list[str]:
        current = self.store.current()
        return self.store.manifest(current)["tables"]["lines"] if current else []

    def _keep(self, lines: DataFrame, beside: list[str]) -> None:
        version = new_version_id()
        self.store.seal(version, {"lines": [*beside, self.store.write_table(version, "lines", lines)]})
        self.store.point_to(version)


def _run_lines(lines: DataFrame, headers: DataFrame, target_root: str, checkpoint: str, take) -> None:
    """Give ``take`` every line once its header is known, those kept by earlier runs first."""
    early = EarlyLines(VersionStore(lines.sparkSession, f"{target_root}/early"), headers, take)
    early.retry()
    run_to_end(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(early))


RAW_NAMES = {"ligne_id": "rowid", "facture_id": "fk_facture", "produit_id": "fk_product", "quantite": "qty", "prix_unitaire_ht": "subprice",
             "taux_tva": "tva_tx", "montant_ht": "total_ht", "montant_tva": "total_tva", "montant_ttc": "total_ttc", "prix_achat_ht": "buy_price_ht"}


def restate_changed_invoices(store: VersionStore, headers: DataFrame, known: VersionStore, fact) -> None:
    """Give stored lines what their header says today, if it changed since the last start.

    ``known`` holds the headers' digests of that start, so only lines of changed
    invoices are joined again.
    """
    today = headers.select("rowid", row_digest(mart.HEADER_COLUMNS).alias("d")).select("rowid", "d.a", "d.b")
    if store.current() and known.current():
        changed = today.join(known.read_current("headers"), ["rowid", "a", "b"], "left_anti").select(F.col("rowid").alias("facture_id"))
        stored = store.read_current("sales")
        lines = stored.join(changed, "facture_id", "left_semi").select(*[F.col(c).alias(raw) for c, raw in RAW_NAMES.items()])
        newest = stored.agg(F.max(BATCH_COLUMN)).first()[0]
        BucketedUpsert(store, "sales", "ligne_id")(fact(lines), (newest or 0) + 1)
    known.point_to(known.stage({"headers": today}))


def maintain_sales_fact(spark: SparkSession, lines_path: str, headers: DataFrame, user: DataFrame,
                        target_root: str, checkpoint: str) -> DataFrame:
    """Add each new invoice line, joined to its header (one row per invoice), to the sales fact.

    A line that arrives again is ignored.  A line that arrives before its header
    is added by the first run whose ``headers`` hold it.  Lines of an invoice that
    changed since the last run take its new status, dates and names.
    """
    def fact(lines: DataFrame) -> DataFrame:
        return mart.lines_with_headers(lines, headers, user).select(*mart.sales_columns())

    lines, store = stream_table(spark, lines_path), VersionStore(spark, target_root)
    upsert = BucketedUpsert(store, "sales", "ligne_id", first_wins=True)
    restate_changed_invoices(store, headers, VersionStore(spark, f"{target_root}/headers"), fact)
    _run_lines(lines, headers, target_root, checkpoint, lambda batch, batch_id: upsert(fact(batch), batch_id))
    return current_or_empty(store, "sales", fact(lines)).drop(BATCH_COLUMN)


def stream_sales_fact(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    work = new_run_folder(spark, "stream-sales")
    headers = current_headers_folder(spark, t["facture"], f"{work}/headers")
    return maintain_sales_fact(spark, table_path(root, "llx_facturedet"), headers, t["user"],
                               f"{work}/fact", f"{work}/checkpoint")


# --- daily totals -------------------------------------------------------------

def maintain_daily_sales(spark: SparkSession, lines_path: str, headers: DataFrame,
                         target_root: str, checkpoint: str) -> DataFrame:
    """Per-day line counts and net amounts, corrected in place as late lines arrive.

    Lines count once their header is validated or paid.  Key, day and amount of
    each counted line are stored, and every batch sums up the days it touches
    afresh from them, so a repeated line or a replayed batch adds nothing.
    """
    booked = headers.filter(F.col("fk_statut").isin(1, 2)).select("rowid", safe_date(F.col("datef")).alias("jour"))
    booked = booked.filter(F.col("jour").isNotNull())
    counted, store = VersionStore(spark, f"{target_root}/counted"), VersionStore(spark, target_root)
    add = BucketedUpsert(counted, "lines", "rowid", first_wins=True)
    upsert = BucketedUpsert(store, "daily", "jour", "n_lines", n_buckets=8)  # a day never loses lines

    def dated(lines: DataFrame) -> DataFrame:
        return lines.select("rowid", "fk_facture", "total_ht").join(
            booked.withColumnRenamed("rowid", "fk_facture"), "fk_facture").select("rowid", "jour", "total_ht")

    def totals(lines: DataFrame) -> DataFrame:
        return lines.groupBy("jour").agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.coalesce(F.sum("total_ht"), F.lit(0)).cast("decimal(28,4)").alias("montant_ht"))

    def take(batch: DataFrame, batch_id: int) -> None:
        add(dated(batch), batch_id)
        if counted.current():
            days = dated(batch).select("jour").distinct()
            upsert(totals(counted.read_current("lines").join(days, "jour", "left_semi")), batch_id)

    lines = stream_table(spark, lines_path)
    _run_lines(lines, booked, target_root, checkpoint, take)
    return current_or_empty(store, "daily", totals(dated(lines)))


def stream_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    t = ErpSource(spark, root)
    work = new_run_folder(spark, "stream-daily")
    headers = current_headers_folder(spark, t["facture"], f"{work}/headers")
    return maintain_daily_sales(spark, table_path(root, "llx_facturedet"), headers,
                                f"{work}/table", f"{work}/checkpoint")


# --- invoice header changes ---------------------------------------------------

def apply_invoice_changes(spark: SparkSession, facture_path: str, target_root: str, checkpoint: str) -> DataFrame:
    """Upsert arriving invoice header versions by rowid; the latest change stamp wins."""
    changes = stream_table(spark, facture_path)
    store = VersionStore(spark, target_root)
    run_to_end(changes.writeStream.option("checkpointLocation", checkpoint)
         .foreachBatch(BucketedUpsert(store, "llx_facture", "rowid", "tms")))
    return current_or_empty(store, "llx_facture", changes)


def stream_invoice_upsert(spark: SparkSession, root: str) -> DataFrame:
    work = new_run_folder(spark, "stream-invoices")
    return apply_invoice_changes(spark, table_path(root, "llx_facture"), f"{work}/table", f"{work}/checkpoint")
