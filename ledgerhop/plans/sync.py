"""Bringing a published table set up to date with its source by applying only what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerhop.operators.changes import DELETED, INSERTED, UNCHANGED, UPDATED, combined_digest, row_changes, row_digest, table_digest
from ledgerhop.session import for_each_table, stored
from ledgerhop.sources.store import VersionStore, new_version_id

MOST_LAYERS = 8     # a table with more layers of changes is written whole again

REPORT = ("table_name string, n_inserted bigint, n_deleted bigint, n_updated bigint, n_unchanged bigint, rows_final bigint")


def _with_layer(where, layer: dict) -> dict:
    """Where a table is stored once a layer of changes lies on top of it."""
    below = where if isinstance(where, dict) else {"base": where, "layers": []}
    return {"base": below["base"], "layers": [*below["layers"], layer]}


def sync_table(store: VersionStore, version: str, name: str, source: DataFrame, where, key: str = "rowid"):
    """Write what makes the stored table equal to ``source``; return where the table then is, and its counts by change.

    Rows that did not change are neither copied nor moved.  A table that is not
    stored yet, or whose columns changed, is written whole.
    """
    old = store.read(where) if where is not None else None
    if old is None or old.dtypes != source.dtypes:
        folder = store.write_table(version, name, source)
        n = store.spark.read.parquet(folder).count()
        return folder, {INSERTED: n, "rows_final": n, DELETED: old.count() if old is not None else 0}
    changes = stored(row_changes(old, source, key), "changes")
    counts = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
    if set(counts) <= {UNCHANGED}:
        return where, counts | {"rows_final": counts.get(UNCHANGED, 0)}
    if isinstance(where, dict) and len(where["layers"]) >= MOST_LAYERS:
        where = store.write_table(version, name, source)
    else:
        removed = changes.where(F.col("change").isin(DELETED, UPDATED)).select(key)
        added = source.join(changes.where(F.col("change").isin(INSERTED, UPDATED)), key, "left_semi").select(*source.columns)
        where = _with_layer(where, {"key": key, "removed": store.write_table(version, f"{name}-removed", removed),
                                    "added": store.write_table(version, f"{name}-added", added)})
    now = combined_digest(store.read(where, [key, row_digest(source.columns).alias("d")]))
    if now != table_digest(source, source.columns):
        raise RuntimeError(f"{name} differs from its source after the update; nothing is published")
    return where, counts | {"rows_final": now[0]}


def sync_changed_rows(spark: SparkSession, source: dict[str, DataFrame], store_root: str, keys: dict[str, str] | None = None) -> DataFrame:
    """Make the current version of a table set equal to ``source`` and report the changes per table.

    Each table holds a key once: ``rowid``, or the column that ``keys`` names.  The updated set becomes a new version; the one
    before stays readable.  Where nothing changed, no version is published.  Stored
    tables that ``source`` lacks are kept as they are.
    """
    store, version = VersionStore(spark, store_root), new_version_id()
    current = store.current()
    before = store.manifest(current)["tables"] if current else {}
    items = sorted(source.items())
    done = for_each_table(lambda item: sync_table(store, version, *item, before.get(item[0]), (keys or {}).get(item[0], "rowid")), items)
    after = before | {name: where for (name, _), (where, _) in zip(items, done)}
    if after != before:
        store.seal(version, after)
        store.point_to(version)
    rows = [(name, *[counts.get(kind, 0) for kind in (INSERTED, DELETED, UPDATED, UNCHANGED, "rows_final")])
            for (name, _), (_, counts) in zip(items, done)]
    return spark.createDataFrame(rows, REPORT)
