"""Code-to-label decoding and 0/1 flags."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_label(c: Column, mapping: Mapping, default: str | Column | None) -> Column:
    """Map each code to its label; unmatched codes and NULL take ``default``.

    Written as one searched CASE so it stays inside whole-stage codegen.
    """
    out = None
    for code, label in mapping.items():
        cond = c == F.lit(code)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if default is None:
        return out
    return out.otherwise(default if isinstance(default, Column) else F.lit(default))


def case_flag(cond: Column) -> Column:
    """1 when ``cond`` is true, else 0; a NULL condition gives 0, never NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def z(c: Column) -> Column:
    """The value with NULL read as 0 (typed like the column)."""
    return F.coalesce(c, F.lit(0).cast("int"))
