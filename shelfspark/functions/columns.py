"""Column builders shared by the operators.

All of them are built-in Spark expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date | Column) -> Column:
    """A date literal from an ISO string or a ``date``; columns pass through."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def utc_timestamp(value: str | dt.datetime | Column) -> Column:
    """A timestamp literal read as UTC wall-clock time, whatever the session time zone."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def utc_instant(day: Column, hours: int = 0, minutes: int = 0) -> Column:
    """The UTC instant ``day`` 00:00 plus ``hours`` and ``minutes`` (minutes may exceed 59)."""
    base = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                            F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return base + F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), F.lit(0))


def week_start(d: str | Column) -> Column:
    """Monday on or before the date."""
    return F.trunc(col(d), "week")


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def quarter_start(d: str | Column) -> Column:
    return F.trunc(col(d), "quarter")


def month_diff(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months between the months of two dates."""
    a, b = col(later), col(earlier)
    return ((F.year(a) - F.year(b)) * 12 + F.month(a) - F.month(b)).cast("int")


def line_gmv(quantity: str | Column = "quantity", price: str | Column = "unit_price") -> Column:
    """quantity x unit_price as money; NULL when quantity is NULL."""
    return (col(quantity).cast("decimal(10,0)") * col(price)).cast(MONEY)


def money(c: str | Column) -> Column:
    return col(c).cast(MONEY)


def safe_div(num: str | Column, den: str | Column) -> Column:
    """num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def pct(num: str | Column, den: str | Column) -> Column:
    """100 x num / den as double; NULL when den is 0 or NULL."""
    return F.try_divide(col(num).cast("double") * F.lit(100.0), col(den).cast("double"))


def change_pct(current: str | Column, prior: str | Column) -> Column:
    """100 x (current - prior) / prior; NULL when prior is NULL or 0."""
    c, p = col(current).cast("double"), col(prior).cast("double")
    return F.try_divide((c - p) * F.lit(100.0), p)


def exact_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den computed in decimal (16 fractional digits), so rounding sees the exact quotient.

    NULL when den is 0 or NULL. Inputs are money, counts or areas.
    """
    return F.try_divide(col(num).cast("decimal(24,4)"), col(den).cast("decimal(20,2)"))


def exact_change_pct(current: str | Column, prior: str | Column) -> Column:
    """100 x (current - prior) / prior in decimal; NULL when prior is 0 or NULL."""
    c, p = col(current).cast("decimal(22,2)"), col(prior).cast("decimal(22,2)")
    return exact_ratio((c - p) * F.lit(100), p)


def round_half_away(x: str | Column, digits: int) -> Column:
    """Round half away from zero, returned as double.

    Decimal inputs are rounded exactly by Spark's HALF_UP decimal rounding;
    doubles use ``sign(x) * floor(|x| * 10^k + 0.5) / 10^k``.
    """
    c = col(x)
    return F.round(c, digits).cast("double") + F.lit(0.0)


def round_double_half_away(x: str | Column, digits: int) -> Column:
    """Half-away-from-zero rounding of a double without a decimal round trip."""
    c = col(x).cast("double")
    scale = float(10 ** digits)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale) + F.lit(0.0)


def count_distinct_if(cond: Column, value: str | Column) -> Column:
    return F.count_distinct(F.when(cond, col(value)))
