"""Column expressions shared by the reports; all are built-in Spark functions."""

from .columns import (
    blank_to_null,
    code,
    day_end,
    dec,
    iso_week_label,
    moment,
    month_start,
    round_whole,
    safe_ratio,
    split_debit_credit,
    tokens,
    unit_volume,
    unit_volume_or_zero,
    whole_days_between,
    whole_hours_between,
)

__all__ = [
    "blank_to_null", "code", "day_end", "dec", "iso_week_label", "moment", "month_start",
    "round_whole", "safe_ratio", "split_debit_credit", "tokens", "unit_volume",
    "unit_volume_or_zero", "whole_days_between", "whole_hours_between",
]
