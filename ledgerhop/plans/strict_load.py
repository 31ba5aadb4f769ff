"""Loading a table set as a database with constraints does, and keeping what it refuses.

A refused row may be the parent of others, which are then refused as well: an invoice
takes its lines with it.  So refusal runs in rounds.  The first one checks every row.
Each later one follows only the foreign keys that lead to rows refused in the round
before, so it reads few rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import MYSQL
from ledgerhop.operators import audit
from ledgerhop.plans.copies import load_latest
from ledgerhop.session import for_each_table, new_run_folder, stored
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.store import VersionStore, new_version_id
from ledgerhop.sources.tables import erp_table_set

BROKEN = "table_name string, row_id bigint, column string"


class _Constraints:
    """The columns of each table that constraints look at, stored narrow."""

    def __init__(self, tables: dict[str, DataFrame], catalogue: DataFrame, dialect: str, key: str):
        self.key = key
        self.keys = [fk for fk in audit.foreign_keys(catalogue, dialect) if fk["table_name"] in tables and fk["column_name"] in tables[fk["table_name"]].columns]
        required = audit.required_columns(catalogue, dialect)

        def narrow(item: tuple[str, DataFrame]) -> DataFrame:
            name, df = item
            used = {fk["column_name"] for fk in self.keys if fk["table_name"] == name}
            used |= {fk["referenced_column_name"] for fk in self.keys if fk["referenced_table_name"] == name}
            missing = [F.when(F.col(c).isNull(), F.lit(c)) for c in required.get(name, []) if c in df.columns]
            nulls = F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>")
            return stored(df.select(F.col(key).cast("bigint").alias("row_id"), nulls.alias("nulls"),
                                    *[F.col(c).alias(f"c_{c}") for c in sorted(used & set(df.columns))]), "constraints")

        items = sorted(tables.items())
        self.rows = dict(zip([name for name, _ in items], for_each_table(narrow, items)))

    def first(self) -> list[DataFrame]:
        """Broken constraints among all rows: NULLs where none may be, and keys without a parent."""
        found = [df.select(F.lit(name).alias("table_name"), "row_id", F.explode("nulls").alias("column")) for name, df in self.rows.items()]
        for fk in self.keys:
            child, column = self.rows[fk["table_name"]], f"c_{fk['column_name']}"
            parent, target = self.rows.get(fk["referenced_table_name"]), f"c_{fk['referenced_column_name']}"
            lone = (child.where(F.col(column).isNotNull()) if parent is None or target not in parent.columns
                    else audit.orphan_rows(child, column, parent, target))
            found.append(self._named(lone, fk))
        return found

    def next(self, refused: DataFrame, last: DataFrame) -> list[DataFrame]:
        """Keys broken by the ``last`` refusals, among the rows that are not ``refused`` yet."""
        found, hit = [], {r[0] for r in last.select("table_name").distinct().collect()}
        for fk in [fk for fk in self.keys if fk["referenced_table_name"] in hit]:
            parent, target = self.rows[fk["referenced_table_name"]], f"c_{fk['referenced_column_name']}"
            if target not in parent.columns:
                continue
            gone = parent.join(_of(last, fk["referenced_table_name"]), "row_id", "left_semi").select(F.col(target).alias("gone")).distinct()
            if fk["referenced_column_name"] != self.key:  # another row may still hold the value
                left = parent.join(_of(refused, fk["referenced_table_name"]), "row_id", "left_anti")
                gone = gone.join(left, F.col("gone") == F.col(target), "left_anti")
            child = self.rows[fk["table_name"]].join(gone, F.col(f"c_{fk['column_name']}") == F.col("gone"), "left_semi")
            found.append(self._named(child.join(_of(refused, fk["table_name"]), "row_id", "left_anti"), fk))
        return found

    def _named(self, rows: DataFrame, fk: dict) -> DataFrame:
        return rows.select(F.lit(fk["table_name"]).alias("table_name"), "row_id", F.lit(fk["column_name"]).alias("column"))


def _of(refused: DataFrame, table: str) -> DataFrame:
    return refused.where(F.col("table_name") == table).select("row_id")


def refused_rows(tables: dict[str, DataFrame], catalogue: DataFrame, dialect: str = MYSQL, key: str = "rowid") -> DataFrame:
    """``table_name``, ``row_id``, ``round`` and ``offending_columns`` of every row that a strict load refuses.

    Each table holds a key once.  A NULL foreign key is allowed.  A foreign key whose
    parent table or column is not there has no parents, and one without a named parent
    table is none.  What remains satisfies every constraint.
    """
    constraints = _Constraints(tables, catalogue, dialect, key)
    spark = catalogue.sparkSession
    broken, rounds = constraints.first(), []
    while broken:
        found = (reduce(DataFrame.unionByName, broken).groupBy("table_name", "row_id")
                 .agg(F.sort_array(F.collect_set("column")).alias("offending_columns")))
        rounds.append(stored(found.select("table_name", "row_id", F.lit(len(rounds) + 1).alias("round"), "offending_columns"), "refused"))
        if rounds[-1].isEmpty():
            break
        broken = constraints.next(reduce(DataFrame.unionByName, rounds), rounds[-1])
    return reduce(DataFrame.unionByName, rounds) if rounds else spark.createDataFrame(
        [], "table_name string, row_id bigint, round int, offending_columns array<string>")


def strict_load(spark: SparkSession, tables: dict[str, DataFrame], catalogue: DataFrame, store_root: str,
                dialect: str = MYSQL, key: str = "rowid") -> DataFrame:
    """Publish the rows that satisfy all constraints and set the others aside; return those.

    The refused rows, as JSON with the reason, lie beside the version; its manifest
    names the folder under ``quarantine``.
    """
    refused = refused_rows(tables, catalogue, dialect, key)
    store, version = VersionStore(spark, store_root), new_version_id()
    folder = f"{store.version_folder(version)}-quarantine"

    def split(item: tuple[str, DataFrame]) -> None:
        name, df = item
        rows = df.select(F.col(key).cast("bigint").alias("row_id"), F.to_json(F.struct(*df.columns)).alias("row"))
        refused.where(F.col("table_name") == name).join(rows, "row_id").write.parquet(f"{folder}/{name}.parquet")

    for_each_table(split, sorted(tables.items()))
    accepted = {name: df.join(_of(refused, name).withColumnRenamed("row_id", key), key, "left_anti").select(*df.columns) for name, df in tables.items()}
    store.point_to(store.stage(accepted, version, extra={"quarantine": folder}))
    return refused


def strict_load_of_source(spark: SparkSession, root: str) -> DataFrame:
    return strict_load(spark, load_latest(erp_table_set(spark, root)), ErpSource(spark, root).catalogue(), new_run_folder(spark, "strict-load"))
