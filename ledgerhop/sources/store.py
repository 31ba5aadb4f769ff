"""Immutable table-set versions with a current-version pointer.

Layout under a store root::

    versions/<version>/<table>-<attempt>.parquet   table data, one folder per write attempt
    versions/<version>/_MANIFEST.json              tables of the version, written last; a table may
                                                   consist of an earlier one and layers of changes
    pointer/<sequence>-<random>.json               append-only log; the last entry is current

A version becomes visible to readers only when a pointer entry names it, and
a pointer entry is created by writing a temporary file and renaming it into
place, so readers see either the old or the new current version, never a
mix.  No two entries share a name, so of two versions published at once neither is
lost, and all readers agree on which is current.  Nothing is overwritten or deleted: replacing a table means publishing
a new version, and rolling back means appending an entry that names an
earlier one.  All file operations go through the Hadoop file system of the
root, so the store works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class HadoopFiles:
    """Small text files and listings through the Hadoop file system API."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.jvm = spark.sparkContext._jvm
        self.conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self.jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self.conf)

    def exists(self, p: str) -> bool:
        return self._fs(p).exists(self._path(p))

    def is_dir(self, p: str) -> bool:
        return self.exists(p) and self._fs(p).getFileStatus(self._path(p)).isDirectory()

    def list_names(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return sorted(s.getPath().getName() for s in self._fs(folder).listStatus(self._path(folder)))

    def write_text(self, p: str, text: str) -> None:
        out = self._fs(p).create(self._path(p), False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def read_text(self, p: str) -> str:
        fs = self._fs(p)
        stream = fs.open(self._path(p))
        try:
            reader = self.jvm.java.io.BufferedReader(self.jvm.java.io.InputStreamReader(stream, "UTF-8"))
            lines = []
            line = reader.readLine()
            while line is not None:
                lines.append(line)
                line = reader.readLine()
            return "\n".join(lines)
        finally:
            stream.close()

    def publish_text(self, p: str, text: str) -> bool:
        """Create ``p`` with ``text`` in one step; False if ``p`` already exists."""
        tmp = f"{p}.{uuid.uuid4().hex}.tmp"
        self.write_text(tmp, text)
        if self.exists(p):
            return False
        return bool(self._fs(p).rename(self._path(tmp), self._path(p)))


def new_version_id() -> str:
    """Sortable, unique version name: UTC time stamp plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


class VersionStore:
    """Versions of a table set and the pointer to the current one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark)

    # --- writing a version -------------------------------------------------

    def version_folder(self, version: str) -> str:
        return f"{self.root}/versions/{version}"

    def write_table(self, version: str, name: str, df: DataFrame, compression: str = "snappy") -> str:
        """Write one table of a version into a fresh attempt folder; return the folder."""
        folder = f"{self.version_folder(version)}/{name}-{uuid.uuid4().hex[:12]}.parquet"
        df.write.option("compression", compression).parquet(folder)
        return folder

    def seal(self, version: str, tables: dict[str, str], extra: dict | None = None) -> None:
        """Write the manifest that makes a version complete (tables to folders)."""
        body = {"version": version, "tables": tables, **(extra or {})}
        path = f"{self.version_folder(version)}/_MANIFEST.json"
        if not self.files.publish_text(path, json.dumps(body, sort_keys=True)):
            raise RuntimeError(f"version {version} is already sealed")

    def stage(self, tables: dict[str, DataFrame], version: str | None = None,
              compression: str = "snappy", extra: dict | None = None) -> str:
        """Write a whole table set as a new sealed (not yet current) version."""
        version = version or new_version_id()
        from ledgerhop.session import for_each_table
        items = sorted(tables.items())
        written = for_each_table(lambda item: self.write_table(version, item[0], item[1], compression), items)
        folders = {n: f for (n, _), f in zip(items, written)}
        self.seal(version, folders, extra)
        return version

    # --- reading -----------------------------------------------------------

    def manifest(self, version: str) -> dict:
        return json.loads(self.files.read_text(f"{self.version_folder(version)}/_MANIFEST.json"))

    def is_sealed(self, version: str) -> bool:
        return self.files.exists(f"{self.version_folder(version)}/_MANIFEST.json")

    def read(self, where, columns: list | None = None) -> DataFrame:
        """A table stored in one folder, in several folders of the same schema, or in layers.

        A layer (``{"key": ..., "removed": folder, "added": folder}``) takes the keys in
        one folder out of the layers below it and adds the rows of another.  With
        ``columns`` (the key of the layers among them), these are computed from the
        stored rows first, so layers are joined on no more than that.
        """
        if isinstance(where, dict):
            table = self.read(where["base"], columns)
            for layer in where["layers"]:
                gone = self.spark.read.parquet(layer["removed"])
                table = table.join(gone, layer["key"], "left_anti").unionByName(self.read(layer["added"], columns))
            return table
        table = self.spark.read.parquet(*where) if isinstance(where, list) else self.spark.read.parquet(where)
        return table if columns is None else table.select(*columns)

    def tables(self, version: str) -> dict[str, DataFrame]:
        return {n: self.read(p) for n, p in sorted(self.manifest(version)["tables"].items())}

    # --- the current pointer -----------------------------------------------

    def _pointer_entries(self) -> list[str]:
        return [n for n in self.files.list_names(f"{self.root}/pointer") if n.endswith(".json")]

    def history(self) -> list[str]:
        """Versions named by the pointer log, oldest first."""
        return [json.loads(self.files.read_text(f"{self.root}/pointer/{n}"))["version"]
                for n in self._pointer_entries()]

    def current(self) -> str | None:
        entries = self._pointer_entries()
        return json.loads(self.files.read_text(f"{self.root}/pointer/{entries[-1]}"))["version"] if entries else None

    def point_to(self, version: str) -> None:
        """Make a sealed version current, in one step."""
        if not self.is_sealed(version):
            raise ValueError(f"version {version} is not sealed")
        while True:
            entries = self._pointer_entries()
            seq = int(entries[-1][:12]) + 1 if entries else 1
            body = json.dumps({"version": version, "at": dt.datetime.now(dt.timezone.utc).isoformat()})
            if self.files.publish_text(f"{self.root}/pointer/{seq:012d}-{uuid.uuid4().hex[:8]}.json", body):
                return

    def rollback(self) -> str:
        """Make the version that was current before the present one current again."""
        h = self.history()
        if not h:
            raise ValueError("nothing has been published")
        cur = h[-1]
        earlier = [v for v in h[:-1] if v != cur]
        if not earlier:
            raise ValueError("no earlier version to roll back to")
        self.point_to(earlier[-1])
        return earlier[-1]

    def read_current(self, name: str) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise ValueError("nothing has been published")
        return self.read(self.manifest(cur)["tables"][name])

    def current_tables(self) -> dict[str, DataFrame]:
        cur = self.current()
        return {} if cur is None else self.tables(cur)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, batch_size: int = 500) -> None:
    """Replace the rows of a database table, sending inserts in batches.

    The table is truncated, not dropped, so its column types, defaults and
    keys stay as the target database defines them.
    """
    (df.write.mode("overwrite").option("truncate", "true").option("batchsize", str(batch_size))
     .jdbc(url, table, properties=properties))


def counts_of(tables: dict[str, DataFrame]) -> dict[str, int]:
    """Row count per table, from one job over all of them."""
    from ledgerhop.sources.tables import count_rows
    return {r["table_name"]: r["n"] for r in count_rows(tables).collect()}

