"""Unit scaling and time bucketing."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ledgerframe.functions.codec import ColumnOrName, _col

TIME_UNITS = ("minute", "hour", "day")


def scale_amount(raw: ColumnOrName, decimals: ColumnOrName | int) -> Column:
    """Base units to whole units as a double: ``raw / 10^decimals``.

    ``decimals`` may be a constant or a per-row column.  The division is
    done in double precision once, at the end, so exact sums stay exact
    until they are presented.
    """
    exp = F.lit(decimals) if isinstance(decimals, int) else _col(decimals)
    return _col(raw).cast("double") / F.pow(F.lit(10.0), exp.cast("double"))


def exact_sum(amount: ColumnOrName, window: WindowSpec | None = None) -> Column:
    """Sum of exact amounts (38 digits) that is right whenever the total itself fits, else NULL.

    A running 38-digit sum can overflow part-way although later amounts bring
    it back.  The parts above and below 10^20 are therefore summed on their
    own and put together at the end.  With ``window`` the sum runs over it.
    """
    exact = "decimal(38,0)"
    unit = F.lit("1" + "0" * 20).cast(exact)
    value = _col(amount).cast(exact)
    rest = value % unit
    high = F.sum(((value - rest) / unit).cast("decimal(18,0)"))
    low = F.sum(rest.cast("decimal(20,0)"))
    if window is not None:
        high, low = high.over(window), low.over(window)
    low = low.cast(exact)
    left = low % unit
    high = high.cast(exact) + ((low - left) / unit).cast(exact)
    # Both parts need the same sign, or a total just below 10^38 would overflow here.
    shift = F.when((high > 0) & (left < 0), 1).when((high < 0) & (left > 0), -1).otherwise(0).cast(exact)
    return F.try_add(F.try_multiply(high - shift, unit).cast(exact), (left + shift * unit).cast(exact)).cast(exact)


def time_bucket(c: ColumnOrName, unit: str) -> Column:
    """Truncate a UTC timestamp to the start of its minute, hour or day."""
    if unit not in TIME_UNITS:
        raise ValueError(f"unit must be one of {TIME_UNITS}, not {unit!r}")
    return F.date_trunc(unit, _col(c))


def utc_day(c: ColumnOrName) -> Column:
    """Calendar date of a timestamp in UTC (the session zone is UTC)."""
    return F.to_date(_col(c))
