"""Column expressions used by the operators."""

from wardstat.functions.columns import (
    money_from_text,
    money_total,
    month_start,
    ratio,
    stay_days,
    strict_date,
    tsv_field,
)

__all__ = [
    "money_from_text",
    "money_total",
    "month_start",
    "ratio",
    "stay_days",
    "strict_date",
    "tsv_field",
]
