"""What a published version remembers about its columns and keys."""

import pytest
from pyspark.sql import functions as F

from ledgerhop.plans import constraints
from ledgerhop.sources.store import VersionStore

CATALOGUE = ("source_dialect string, table_name string, column_name string, ordinal_position int, data_type string, "
             "character_maximum_length int, numeric_precision int, numeric_scale int, is_nullable string, "
             "column_default string, constraint_name string, referenced_table_name string, "
             "referenced_column_name string, update_rule string, delete_rule string")


def _column(table, name, position, kind="integer", nullable="YES", default=None, reference=(None,) * 5):
    return ("postgres", table, name, position, kind, None, None, None, nullable, default, *reference)


@pytest.fixture
def catalogue(spark):
    serial = "nextval('seq'::regclass)"
    return spark.createDataFrame([
        _column("firm", "rowid", 1, nullable="NO", default=serial),
        _column("bill", "rowid", 1, nullable="NO", default=serial),
        _column("bill", "fk_firm", 2, reference=("bill_firm", "firm", "rowid", "RESTRICT", "SET NULL")),
        _column("bill", "fk_lost", 3, reference=("bill_lost", None, "rowid", "RESTRICT", "RESTRICT")),
        _column("other", "rowid", 1),
    ], CATALOGUE)


def _tables(spark):
    return {"firm": spark.createDataFrame([(1,)], "rowid long").withColumn("tms", F.lit(None).cast("timestamp_ntz")),
            "bill": spark.createDataFrame([(1, 1, 4), (2, 9, None)], "rowid long, fk_firm int, fk_lost int")
            .withColumn("tms", F.lit(None).cast("timestamp_ntz"))}


def test_declarations_are_read_back_from_the_published_version(spark, catalogue, tmp_path):
    out = constraints.publish_with_constraints(spark, _tables(spark), catalogue, str(tmp_path))
    none = (None,) * 5
    assert {tuple(row) for row in out.collect()} == {
        ("firm", "rowid", "BIGINT", False, True, *none),
        ("bill", "rowid", "BIGINT", False, True, *none),
        ("bill", "fk_firm", "INT", True, False, "bill_firm", "firm", "rowid", "RESTRICT", "SET NULL"),
        ("bill", "fk_lost", "INT", True, False, *none)}
    store = VersionStore(spark, str(tmp_path))
    assert store.read_current("bill").count() == 2
    assert set(store.manifest(store.current())["refused_foreign_keys"]) == {"bill_firm", "bill_lost"}


def test_a_failed_table_leaves_the_version_before_current(spark, catalogue, tmp_path):
    constraints.publish_with_constraints(spark, _tables(spark), catalogue, str(tmp_path))
    before = VersionStore(spark, str(tmp_path)).current()
    broken = _tables(spark)
    broken["firm"] = broken["firm"].withColumn("rowid", F.raise_error(F.lit("unreadable")).cast("long"))
    with pytest.raises(Exception):
        constraints.publish_with_constraints(spark, broken, catalogue, str(tmp_path))
    assert VersionStore(spark, str(tmp_path)).current() == before
