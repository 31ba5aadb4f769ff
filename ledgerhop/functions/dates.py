"""Date rules of the two SQL dialects the reports are defined in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

POSTGRES = "postgres"
MYSQL = "mysql"

# The placeholder timestamp ERP rows carry for "no date"; PostgreSQL reports
# keep only dates strictly after it.
DATE_FLOOR = "1900-01-01 00:00:00"


def check_dialect(dialect: str) -> str:
    if dialect not in (POSTGRES, MYSQL):
        raise ValueError(f"unknown dialect {dialect!r}; use 'postgres' or 'mysql'")
    return dialect


def safe_date(ts: Column, dialect: str = POSTGRES) -> Column:
    """Timestamp to date.

    PostgreSQL form: NULL unless strictly after 1900-01-01 00:00:00.
    MySQL form: the date part of any non-NULL timestamp.
    """
    check_dialect(dialect)
    if dialect == MYSQL:
        return ts.cast("date")
    floor = F.lit(DATE_FLOOR).cast("timestamp_ntz")
    return F.when(ts > floor, ts.cast("date"))


def week_number(d: Column, dialect: str = POSTGRES) -> Column:
    """Week of the year.

    PostgreSQL: ISO week, 1 to 53.  MySQL default mode 0: weeks start on
    Sunday and the days before the year's first Sunday are week 0.
    """
    check_dialect(dialect)
    if dialect == POSTGRES:
        return F.weekofyear(d)
    return F.floor((F.dayofyear(d) + F.lit(7) - F.dayofweek(d)) / F.lit(7)).cast("int")


def days_between(start: Column, end: Column, dialect: str = POSTGRES) -> Column:
    """Days from ``start`` to ``end``.

    PostgreSQL: whole 24-hour periods elapsed, truncated toward zero.
    MySQL: difference of the calendar dates.
    NULL when either side is NULL.
    """
    check_dialect(dialect)
    if dialect == MYSQL:
        return F.datediff(end.cast("date"), start.cast("date")).cast("int")
    # Without a zone, so that a clock change in the session's zone adds no hour.
    return F.extract(F.lit("DAY"), end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("int")


def month_label(c: Column) -> Column:
    """``yyyy-MM`` of a date or timestamp."""
    return F.date_format(c, "yyyy-MM")
