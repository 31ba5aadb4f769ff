"""Access to the ERP tables of one source folder by their short names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhop.sources.tables import DEFAULT_PREFIX, CATALOGUE_TABLE, read_table


class ErpSource:
    """The prefixed ERP tables stored under ``root``.

    ``source["facture"]`` reads ``<root>/<prefix>facture.parquet``; plain
    tables without the prefix (the catalogue, ``region``) are read with
    :meth:`plain`.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_PREFIX):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def __getitem__(self, short_name: str) -> DataFrame:
        return read_table(self.spark, self.root, self.prefix + short_name)

    def plain(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def catalogue(self, dialect: str | None = None) -> DataFrame:
        cat = self.plain(CATALOGUE_TABLE)
        if dialect is not None:
            cat = cat.filter(cat["source_dialect"] == dialect)
        return cat
