"""Scalar column helpers.

Every helper returns a ``Column`` built from Spark's own functions, so it
stays inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code(c: str | Column) -> Column:
    """Business codes compare trimmed and upper-cased."""
    return F.upper(F.trim(_col(c)))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, with empty strings read as null."""
    t = F.trim(_col(c))
    return F.when(t != "", t)


def dec(c: str | Column, precision: int = 38, scale: int = 4) -> Column:
    return _col(c).cast(f"decimal({precision},{scale})")


# Typed unit volumes: optional sign, digits, at most one decimal point.
# Text such as '0,5', 'NaN' or blanks is not a number.
_NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def unit_volume(text: str | Column) -> Column:
    """Cubic metres per unit parsed from typed text, null when not a number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_NUMBER_PATTERN), t.try_cast("decimal(18,6)"))


def unit_volume_or_zero(text: str | Column) -> Column:
    return F.coalesce(unit_volume(text), F.lit(0).cast("decimal(18,6)"))


def round_whole(c: str | Column) -> Column:
    """Round half away from zero to a whole number (bigint)."""
    return F.round(_col(c), 0).cast("bigint")


def safe_ratio(num: str | Column, den: str | Column, default: float = 0.0) -> Column:
    """num / den as double, ``default`` when the divisor is 0 or null."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d.isNull() | (d == 0), F.lit(default)).otherwise(n / d)


def split_debit_credit(amount: str | Column, dtype: str = "decimal(18,4)") -> tuple[Column, Column]:
    """Signed amount split in two: debit keeps amounts >= 0, credit the negative ones (sign kept)."""
    a = _col(amount)
    zero = F.lit(0).cast(dtype)
    return (F.when(a >= 0, a).otherwise(zero).cast(dtype),
            F.when(a < 0, a).otherwise(zero).cast(dtype))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def moment(value: dt.datetime) -> Column:
    """A timestamp without zone, the same whatever time zone the Spark driver or session has."""
    return F.lit(value.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def day_end(d: str | Column) -> Column:
    """Midnight after the given date, as a timestamp without zone."""
    return F.date_add(_col(d), 1).cast("timestamp_ntz")


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed days from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def whole_hours_between(start: str | Column, end: str | Column) -> Column:
    """Whole elapsed hours from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("HOUR", _col(start), _col(end))


def iso_week_label(d: str | Column) -> Column:
    """ISO week-year and week as 'YYYY-Www'; 2021-01-01 is '2020-W53'.

    The ISO week-year is the calendar year of the Thursday of the date's week.
    """
    day = F.to_date(_col(d))
    thursday = F.date_add(day, 4 - ((F.dayofweek(day) + 5) % 7 + 1))
    return F.format_string("%04d-W%02d", F.year(thursday), F.weekofyear(day))


def tokens(list_text: str | Column) -> Column:
    """Comma list split into trimmed, upper-cased, non-blank tokens (an array)."""
    parts = F.split(F.coalesce(_col(list_text), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda x: F.upper(F.trim(x))), lambda x: x != "")
