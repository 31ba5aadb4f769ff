"""Column helpers shared by the views, reports and conforming steps."""

from ledgerhop.functions.dates import (
    days_between,
    month_label,
    safe_date,
    week_number,
)
from ledgerhop.functions.labels import case_flag, decode_label, z

__all__ = [
    "case_flag",
    "days_between",
    "decode_label",
    "month_label",
    "safe_date",
    "week_number",
    "z",
]
