"""Table sets: prefixed tables of one source, read with all their columns.

A source is either a folder holding one Parquet dataset per table
(``<root>/<name>.parquet``) or a JDBC database.  Tables are listed through
the Hadoop file system of the folder, so the same code works on local disk,
HDFS or an object store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

DEFAULT_PREFIX = "llx_"

# The ERP tables the migration and the reports work on, without prefix.
ERP_TABLES = (
    "c_country", "user", "societe", "product", "facture", "facturedet",
    "facture_fourn", "facture_fourn_det", "propal", "product_stock", "ticket",
)

# The column catalogue travels with the tables but is not one of them.
CATALOGUE_TABLE = "source_columns"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a Parquet table-set folder."""
    return spark.read.parquet(table_path(root, name))


def _hadoop_fs(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return path.getFileSystem(conf), path


def list_table_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the Parquet tables stored under ``root``, sorted."""
    fs, path = _hadoop_fs(spark, root)
    if not fs.exists(path):
        return []
    names = []
    for status in fs.listStatus(path):
        base = status.getPath().getName()
        if base.endswith(".parquet"):
            names.append(base[: -len(".parquet")])
    return sorted(names)


def table_exists(spark: SparkSession, root: str, name: str) -> bool:
    fs, _ = _hadoop_fs(spark, root)
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name)))


def matching_names(names, prefix: str) -> list[str]:
    """Names that start with ``prefix`` taken literally and case-sensitively.

    Unlike a SQL ``LIKE`` pattern, an underscore in the prefix is an ordinary
    character.
    """
    return sorted(n for n in names if n.startswith(prefix))


def load_table_set(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX,
                   names=None) -> dict[str, DataFrame]:
    """All tables under ``root`` whose name starts with ``prefix``.

    ``names`` (full table names) restricts the set; absent tables are skipped.
    The catalogue table is never part of a table set.
    """
    available = list_table_names(spark, root)
    chosen = matching_names(available, prefix)
    if names is not None:
        wanted = set(names)
        chosen = [n for n in chosen if n in wanted]
    return {n: read_table(spark, root, n) for n in chosen if n != CATALOGUE_TABLE}


def erp_table_set(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> dict[str, DataFrame]:
    """The eleven ERP tables of a folder, keyed by their full names."""
    return load_table_set(spark, root, prefix, names=[prefix + t for t in ERP_TABLES])


def read_jdbc_table_set(spark: SparkSession, url: str, names, properties: dict) -> dict[str, DataFrame]:
    """The named tables of a JDBC database (driver and credentials in ``properties``)."""
    return {n: spark.read.jdbc(url, n, properties=properties) for n in names}


def count_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact stored row count per table, repeats included, in one Spark job.

    Each table contributes a one-row global count (a partial count per file
    split, then a single merge); the one-row results are unioned.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("table_name"), "n")
        for name, df in sorted(tables.items())
    ]
    if not parts:
        spark = SparkSession.getActiveSession()
        return spark.createDataFrame([], "table_name string, n bigint")
    return reduce(DataFrame.unionByName, parts)


def scan_tables(spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Read every column of the tables whose name starts with ``prefix``: column count and rows read."""
    from ledgerhop.session import for_each_table

    def scan(item: tuple[str, DataFrame]) -> tuple[str, int, int]:
        name, df = item
        seen = Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
        return name, len(df.columns), int(seen.get["rows"])

    rows = for_each_table(scan, sorted(load_table_set(spark, root, prefix).items()))
    return spark.createDataFrame(rows, "table_name string, n_columns int, n_rows bigint")
