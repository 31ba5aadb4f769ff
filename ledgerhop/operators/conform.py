"""Projections that conform a table to its target database.

Each function is one ``select`` over the table, so Spark runs it inside the
scan's stage with no shuffle; only :func:`dedupe_on_key` groups by key.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerhop.operators.typemap import CHAR_MAX, VARCHAR_DEFAULT, VARCHAR_MAX
from ledgerhop.operators.versions import among_repeated, distinct_on_key, earliest_version

_TEMPORAL = (T.DateType, T.TimestampType, T.TimestampNTZType)
# A MySQL date, or date and time, of zeros only.
ZERO_DATE = r"^\s*0000-00-00([ T]00:00:00(\.0+)?)?\s*$"
_NESTED = (T.ArrayType, T.MapType, T.StructType)


def cast_column(c: Column, source: T.DataType, target: str) -> Column:
    """``c`` as the Spark type named ``target``.

    MySQL's all-zero dates become NULL.  Any other text that is no date fails
    the job in ANSI mode, so it is reported and not lost.  Nested values become
    JSON text.
    """
    tgt = T._parse_datatype_string(target)
    if source == tgt:
        return c
    if isinstance(tgt, T.StringType) and isinstance(source, _NESTED):
        return F.to_json(c)
    if isinstance(tgt, _TEMPORAL) and isinstance(source, T.StringType):
        return F.when(~c.rlike(ZERO_DATE), c).cast(tgt)
    return c.cast(tgt)


def cast_to_types(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast each column named in ``types``; other columns pass unchanged."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[
        cast_column(F.col(n), fields[n], types[n]).alias(n) if n in types else F.col(n)
        for n in df.columns])


def lowercase_names(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Tables and columns renamed to lower case; a collision raises ValueError."""
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        lname = name.lower()
        if lname in out:
            raise ValueError(f"table names collide in lower case: {lname!r}")
        cols = [c.lower() for c in df.columns]
        if len(set(cols)) != len(cols):
            dup = sorted({c for c in cols if cols.count(c) > 1})
            raise ValueError(f"columns of {name!r} collide in lower case: {dup}")
        out[lname] = df.toDF(*cols)
    return out


def encode_booleans(df: DataFrame) -> DataFrame:
    """Boolean columns as tinyint 1/0 (NULL kept); other columns untouched."""
    return df.select(*[
        F.col(f.name).cast("tinyint").alias(f.name) if isinstance(f.dataType, T.BooleanType)
        else F.col(f.name) for f in df.schema.fields])


# Signed integer ranges of the MySQL integer types.
INTEGER_RANGES = {
    "tinyint": (-128, 127),
    "smallint": (-32768, 32767),
    "mediumint": (-8388608, 8388607),
    "int": (-2147483648, 2147483647),
    "integer": (-2147483648, 2147483647),
    "bigint": (-9223372036854775808, 9223372036854775807),
}


def decimal_range(precision: int, scale: int) -> tuple[Decimal, Decimal]:
    top = Decimal(10) ** (precision - scale) - Decimal(10) ** (-scale)
    return -top, top


def width_rules_mysql(catalogue_rows: list[dict]) -> dict[str, tuple]:
    """Column limits of a MySQL catalogue: ("text", n) or ("range", lo, hi)."""
    rules: dict[str, tuple] = {}
    for r in catalogue_rows:
        dtype, name = r["data_type"], r["column_name"]
        n = r.get("character_maximum_length")
        if dtype in INTEGER_RANGES:
            rules[name] = ("range", *INTEGER_RANGES[dtype])
        elif dtype in ("decimal", "numeric") and r.get("numeric_precision") is not None:
            rules[name] = ("range", *decimal_range(int(r["numeric_precision"]), int(r["numeric_scale"] or 0)))
        elif n is not None and dtype in ("varchar", "char", "text", "tinytext", "mediumtext", "longtext"):
            rules[name] = ("text", int(n))
    return rules


def width_rules_pg_to_mysql(catalogue_rows: list[dict]) -> dict[str, tuple]:
    """Column limits of the MySQL columns a PostgreSQL catalogue maps to."""
    rules: dict[str, tuple] = {}
    for r in catalogue_rows:
        dtype, name = r["data_type"], r["column_name"]
        n = r.get("character_maximum_length")
        if "nextval" in (r.get("column_default") or ""):
            continue
        if dtype in ("integer", "smallint"):
            rules[name] = ("range", *INTEGER_RANGES[dtype])
        elif dtype == "numeric":
            rules[name] = ("range", *decimal_range(20, 8))
        elif dtype == "character varying":
            rules[name] = ("text", min(int(n) if n is not None else VARCHAR_DEFAULT, VARCHAR_MAX))
        elif dtype == "character" and n is not None:
            rules[name] = ("text", min(int(n), CHAR_MAX))
        elif dtype in ("uuid", "inet", "interval"):
            rules[name] = ("text", {"uuid": 36, "inet": 45, "interval": 64}[dtype])
    return rules


_INT_MAX = 2147483647


def coerce_lenient(df: DataFrame, rules: dict[str, tuple], flag_column: str | None = "changed_columns") -> DataFrame:
    """Fit values into their column limits as a non-strict load does.

    Strings longer than their width keep their first characters (code
    points); numbers outside the range are clamped to the nearest bound.
    NULL is never a change.  With ``flag_column`` the names of the changed
    columns of each row are added, in table order.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols, flags = [], []
    for name in df.columns:
        c, rule, dtype = F.col(name), rules.get(name), fields[name]
        if rule and rule[0] == "text" and isinstance(dtype, T.StringType) and rule[1] < _INT_MAX:
            changed = F.coalesce(F.length(c) > rule[1], F.lit(False))
            cols.append(F.when(changed, F.substring(c, 1, rule[1])).otherwise(c).alias(name))
            flags.append(F.when(changed, F.lit(name)))
        elif rule and rule[0] == "range" and isinstance(dtype, T.NumericType):
            if isinstance(dtype, T.DecimalType):
                # Bounds and values share one exact type wide enough for both;
                # the caller narrows to the target type after fitting.
                wide = T.DecimalType(38, max(dtype.scale, 8))
                lo, hi, value = (F.lit(rule[1]).cast(wide), F.lit(rule[2]).cast(wide), c.cast(wide))
            else:
                lo, hi, value = F.lit(rule[1]), F.lit(rule[2]), c
            above, below = F.coalesce(c > hi, F.lit(False)), F.coalesce(c < lo, F.lit(False))
            fitted = F.when(above, hi).when(below, lo).otherwise(value)
            if not isinstance(dtype, T.DecimalType):
                fitted = fitted.cast(dtype)
            cols.append(fitted.alias(name))
            flags.append(F.when(above | below, F.lit(name)))
        else:
            cols.append(c)
    if flag_column:
        cols.append((F.array_compact(F.array(*flags)) if flags
                     else F.array().cast("array<string>")).alias(flag_column))
    return df.select(*cols)


def dedupe_on_key(df: DataFrame, key: str = "rowid", order: str | None = "tms") -> DataFrame:
    """One row per key, as an insert that ignores duplicate keys keeps it.

    When rows carry a load-order column (``order``), the first loaded, with
    the smallest value, wins; otherwise rows with equal keys are copies and
    any one is kept.  Rows whose key is not repeated are not shuffled.
    """
    if order and order in df.columns:
        return among_repeated(df, key, lambda rows: earliest_version(rows, key, order))
    return among_repeated(df, key, lambda rows: distinct_on_key(rows, key))
