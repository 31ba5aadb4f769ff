"""Session settings and the shared work folder for jobs that write."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app: str = "ledgerhop",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session configured the way the jobs expect.

    UTC session time zone (all ERP timestamps are zone-less), ANSI mode on,
    adaptive execution with partition coalescing and skew-join splitting,
    and no web UI.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """Shared folder under which writing jobs create their outputs.

    It is the cluster's ``spark.checkpoint.dir`` (or the checkpoint folder
    already set on the context).  Only a local-mode session without one gets
    a fresh temporary folder, which then also becomes its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerhop-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder name, unique to this run, under the shared work folder."""
    return f"{work_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once: written to the shared work folder and read back."""
    folder = new_run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


# Tables handled at the same time by jobs that loop over a table set.
TABLE_CONCURRENCY = 4


def for_each_table(fn, items, max_workers: int = TABLE_CONCURRENCY) -> list:
    """``[fn(item) for item in items]``, with up to ``max_workers`` Spark jobs at once.

    Each call submits its own Spark job from a worker thread, so small tables
    do not wait for large ones and the cluster stays busy.  Results keep the
    order of ``items``; the first exception is raised after all calls end.
    """
    from concurrent.futures import ThreadPoolExecutor

    items = list(items)
    if max_workers <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(fn, i) for i in items]
        return [f.result() for f in futures]
