"""Copying table sets into a folder and reading them back.

Every copy goes to a folder of its own under the shared work folder, one
Parquet dataset per table, so a copy never overwrites or deletes anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhop.operators.conform import dedupe_on_key
from ledgerhop.operators.versions import among_repeated, distinct_on_key, latest_version
from ledgerhop.session import for_each_table, new_run_folder
from ledgerhop.sources.tables import read_table


def load_each_key_once(tables: dict[str, DataFrame], key: str = "rowid") -> dict[str, DataFrame]:
    """What a key-enforcing load keeps: the first row per key (earliest ``tms``)."""
    return dict(zip(tables, for_each_table(lambda df: dedupe_on_key(df, key), tables.values())))


def load_latest(tables: dict[str, DataFrame], key: str = "rowid") -> dict[str, DataFrame]:
    """One row per key: the latest version where rows carry a change stamp, else any of the copies."""
    def latest(df: DataFrame) -> DataFrame:
        return among_repeated(df, key, lambda rows: latest_version(rows, key) if "tms" in rows.columns else distinct_on_key(rows, key))

    return dict(zip(tables, for_each_table(latest, tables.values())))


def write_table_set(tables: dict[str, DataFrame], folder: str, compression: str = "snappy") -> None:
    for_each_table(lambda item: item[1].write.option("compression", compression)
                   .parquet(f"{folder}/{item[0]}.parquet"), sorted(tables.items()))


def read_table_set(spark: SparkSession, folder: str, names) -> dict[str, DataFrame]:
    return {n: read_table(spark, folder, n) for n in sorted(names)}


def key_preserving_copy(spark: SparkSession, tables: dict[str, DataFrame], job: str) -> dict[str, DataFrame]:
    """Load each table keeping one row per key, write it, and read the copy back."""
    folder = new_run_folder(spark, job)
    write_table_set(load_each_key_once(tables), folder)
    return read_table_set(spark, folder, tables)
