"""A migration as a series of named steps with a stored journal.

The first step that fails ends the run: later steps are skipped, and the version
that was current stays current.  Every outcome is written to the journal as soon
as it is known, so a run that dies still says how far it came.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerhop.functions.dates import POSTGRES
from ledgerhop.plans import io_jobs
from ledgerhop.plans.migrate import MigrationRun, next_row_keys, declared_foreign_keys
from ledgerhop.session import for_each_table, new_run_folder
from ledgerhop.sources.erp import ErpSource
from ledgerhop.sources.store import HadoopFiles, counts_of, new_version_id
from ledgerhop.sources.tables import erp_table_set

OK, FAILED, SKIPPED = "ok", "failed", "skipped"
JOURNAL = "step_number int, step string, status string, tables_failed array<string>, reason string"


class TablesFailed(Exception):
    """Some tables did not get through a step; the reason for each, by table name."""

    def __init__(self, reasons: dict[str, str]):
        self.reasons = dict(sorted(reasons.items()))
        super().__init__("; ".join(f"{name}: {why}" for name, why in self.reasons.items()))


class Journal:
    """Outcomes of a run's steps, one small file each."""

    def __init__(self, spark: SparkSession, folder: str):
        self.files, self.folder = HadoopFiles(spark), folder

    def write(self, number: int, step: str, status: str, tables: list[str], reason: str | None) -> None:
        entry = {"step_number": number, "step": step, "status": status, "tables_failed": tables, "reason": reason}
        self.files.write_text(f"{self.folder}/{number:02d}-{step}.json", json.dumps(entry, sort_keys=True))

    def read(self) -> list[dict]:
        return [json.loads(self.files.read_text(f"{self.folder}/{name}")) for name in self.files.list_names(self.folder)
                if name.endswith(".json")]


def run_steps(steps: list[tuple[str, Callable[[], None]]], journal: Journal) -> bool:
    """Run steps in order until one raises; True when all went well."""
    failed = False
    for number, (name, step) in enumerate(steps, 1):
        if failed:
            journal.write(number, name, SKIPPED, [], None)
            continue
        try:
            step()
            journal.write(number, name, OK, [], None)
        except TablesFailed as error:
            failed = True
            journal.write(number, name, FAILED, list(error.reasons), str(error))
        except Exception as error:  # the journal says what stopped the run
            failed = True
            journal.write(number, name, FAILED, [], io_jobs.reason(name, error))
    return not failed


class ToMySql:
    """The steps that bring PostgreSQL-typed tables to MySQL types, each key loaded once."""

    def __init__(self, spark: SparkSession, source: dict[str, DataFrame], catalogue: DataFrame, store_root: str):
        self.run = MigrationRun(spark, store_root, new_version_id())
        self.source, self.catalogue = source, catalogue
        self.snapshot: dict[str, DataFrame] = {}
        self.counts: dict[str, int] = {}
        self.conformed: dict[str, DataFrame] = {}
        self.facts: dict = {}          # what the manifest of the new version says besides its tables

    def steps(self) -> list[tuple[str, Callable[[], None]]]:
        return [("check", self.check), ("backup", self.backup), ("staging", self.staging), ("migrate", self.migrate),
                ("defaults", self.defaults), ("seqfix", self.seqfix), ("verify", self.verify), ("swap", self.swap), ("done", self.done)]

    def _each(self, items: dict, work: Callable) -> dict:
        """``work`` for every table, all of them tried before a failure is raised."""
        def attempt(item):
            try:
                return item[0], work(*item), None
            except Exception as error:  # the other tables are tried all the same
                return item[0], None, io_jobs.reason(item[0], error)

        done = for_each_table(attempt, sorted(items.items()))
        reasons = {name: why for name, _, why in done if why}
        if reasons:
            raise TablesFailed(reasons)
        return {name: result for name, result, _ in done}

    def check(self) -> None:
        """The source holds rows, and every table has a key."""
        missing = {name: "no column rowid" for name, df in self.source.items() if "rowid" not in df.columns}
        if missing:
            raise TablesFailed(missing)
        if not any(counts_of(self.source).values()):
            raise ValueError("the source holds no rows")

    def backup(self) -> None:
        """A compressed snapshot, read back; all later steps read it, so the source may change meanwhile."""
        self.snapshot, self.counts, complete = self.run.snapshot(self.source)
        if not complete:
            raise ValueError("the snapshot does not hold what was read from the source")

    def staging(self) -> None:
        """Every table can take its target types."""
        self.conformed = self._each(self.snapshot, lambda name, df: io_jobs.conform_pg_to_mysql(df, self.catalogue, name))

    def migrate(self) -> None:
        self._each(self.conformed, lambda name, df: self.run.mark_done(name, self.run.store.write_table(self.run.run_id, name, df)))

    def defaults(self) -> None:
        """Translated column defaults and foreign keys, for the database that loads the version."""
        found = io_jobs.defaults_by_table(io_jobs.default_rules_pg(self.catalogue), "value")
        self.facts["defaults"] = {name: found.get(name, {}) for name in self.conformed}
        self.facts |= declared_foreign_keys(self.catalogue, POSTGRES)

    def seqfix(self) -> None:
        self.facts["next_keys"] = next_row_keys(self._written(), floor_at_one=False)

    def verify(self) -> None:
        """Every table holds as many rows as its source; a repeated key is loaded once, so it fails here."""
        target = counts_of(self._written())
        wrong = {name: f"{n} rows in the source, {target.get(name, 0)} in the target"
                 for name, n in self.counts.items() if n != target.get(name, 0)}
        if wrong:
            raise TablesFailed(wrong)

    def swap(self) -> None:
        self.run.store.seal(self.run.run_id, self.run.done(), self.facts)
        self.run.store.point_to(self.run.run_id)

    def done(self) -> None:
        """The new version is what readers now find."""
        if self.run.store.current() != self.run.run_id:
            raise RuntimeError("another version was published meanwhile")

    def _written(self) -> dict[str, DataFrame]:
        return {name: self.run.spark.read.parquet(folder) for name, folder in self.run.done().items()}


def migrate_step_by_step(spark: SparkSession, source: dict[str, DataFrame], catalogue: DataFrame, store_root: str) -> DataFrame:
    """Migrate PostgreSQL-typed tables to MySQL types in nine steps and return the journal.

    The new version is published by the step ``swap``, so only after ``verify``.
    The journal is stored under ``<store>/runs/<run>/journal``.
    """
    migration = ToMySql(spark, source, catalogue, store_root)
    journal = Journal(spark, f"{migration.run.folder}/journal")
    run_steps(migration.steps(), journal)
    return spark.createDataFrame(journal.read(), JOURNAL)


def migrate_source_step_by_step(spark: SparkSession, root: str) -> DataFrame:
    return migrate_step_by_step(spark, erp_table_set(spark, root), ErpSource(spark, root).catalogue(), new_run_folder(spark, "steps"))
