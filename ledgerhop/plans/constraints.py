"""Column types, keys and foreign keys stored with a published table set.

Parquet enforces no constraints, so the version's manifest carries them: a
database loaded from the version can be given the keys it had before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.functions.dates import POSTGRES
from ledgerhop.operators import audit
from ledgerhop.operators.typemap import pg_to_mysql_types
from ledgerhop.plans.io_jobs import copy_pg_to_mysql
from ledgerhop.session import new_run_folder
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.store import VersionStore
from ledgerhop.sources.tables import erp_table_set

REFERENCE = ("constraint_name", "referenced_table_name", "referenced_column_name", "update_rule", "delete_rule")
SCHEMA = ("table_name string, column_name string, mysql_type string, nullable boolean, primary_key boolean, "
          + ", ".join(f"{name} string" for name in REFERENCE))


def declared_columns(catalogue: DataFrame) -> DataFrame:
    """MySQL type, nullability, key flag and foreign key of every PostgreSQL catalogue column.

    A foreign key without a name or a parent table cannot be created anywhere,
    so such a column has none.
    """
    usable = F.col("constraint_name").isNotNull() & F.col("referenced_table_name").isNotNull()
    references = catalogue.filter(F.col("source_dialect") == POSTGRES).select(
        "table_name", "column_name", *[F.when(usable, F.col(name)).alias(name) for name in REFERENCE])
    return (pg_to_mysql_types(catalogue).join(references, ["table_name", "column_name"])
            .select("table_name", "column_name", "mysql_type", "nullable",
                    F.col("auto_increment").alias("primary_key"), *REFERENCE).distinct())


def refused_foreign_keys(tables: dict[str, DataFrame], catalogue: DataFrame) -> dict[str, str]:
    """Why a database would refuse a declared foreign key, by constraint name."""
    declared = catalogue.filter((F.col("source_dialect") == POSTGRES) & F.col("table_name").isin(*tables))
    parents = {fk["constraint_name"]: fk["referenced_table_name"] for fk in audit.foreign_keys(declared, POSTGRES, unnamed=True)}
    refused = {name: f"parent table {parent or 'not named'}, which is not published"
               for name, parent in parents.items() if parent not in tables}
    for row in audit.foreign_key_orphans(tables, declared, POSTGRES).filter("n_orphans > 0").collect():
        refused.setdefault(row["constraint_name"], f"{row['n_orphans']} rows without a parent")
    return refused


def publish_with_constraints(spark: SparkSession, tables: dict[str, DataFrame], catalogue: DataFrame,
                             store_root: str) -> DataFrame:
    """Copy tables to MySQL types and publish them together with what the catalogue declares.

    Foreign keys that a database would refuse are listed with the reason under
    ``refused_foreign_keys`` in the manifest; their rows and declarations are
    published all the same.  If a table cannot be copied, the version before
    stays current.  Returns the declarations as the published version holds them.
    """
    columns = [row.asDict() for row in declared_columns(catalogue).filter(F.col("table_name").isin(*tables)).collect()]
    report, version = copy_pg_to_mysql(spark, tables, catalogue, store_root,
                                       {"declared_columns": columns, "refused_foreign_keys": refused_foreign_keys(tables, catalogue)})
    failed = [row["table_name"] for row in report.filter("status <> 'ok'").collect()]
    if failed:
        raise RuntimeError(f"not published, because these tables failed: {', '.join(sorted(failed))}")
    store = VersionStore(spark, store_root)
    store.point_to(version)
    return published_constraints(store)


def published_constraints(store: VersionStore) -> DataFrame:
    """The declarations stored with the current version, one row per column."""
    return store.spark.createDataFrame(store.manifest(store.current())["declared_columns"], SCHEMA)


def publish_source_with_constraints(spark: SparkSession, root: str) -> DataFrame:
    return publish_with_constraints(spark, erp_table_set(spark, root), ErpSource(spark, root).catalogue(),
                                    new_run_folder(spark, "publish-declared"))
