"""Verified ERP table migration and reporting star schema on Spark.

The package has two halves:

* migration: read a set of prefixed tables, conform their types and defaults
  to a MySQL or PostgreSQL target, audit counts, keys and foreign keys, and
  publish a new immutable version only when the audit passes;
* reporting: four dimensions, two facts and three subject views over the ERP
  tables, plus the aggregate reports built on them.

Every job is a function from DataFrames (or a table-set root path) to a
DataFrame, expressed with built-in Spark column expressions so that Catalyst
can push filters and projections into the scans.
"""

from ledgerhop.session import build_session, work_root

__all__ = ["build_session", "work_root"]
