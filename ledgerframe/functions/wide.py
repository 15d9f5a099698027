"""Whole numbers of more than 38 digits, kept as a pair of decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def wide_unit() -> Column:
    return F.lit("1" + "0" * 20).cast(_EXACT)


def wide(high: Column, low: Column) -> Column:
    """A whole number of any size as ``high`` times 10^20 plus a ``low`` from 0 to 10^20; such pairs compare like numbers."""
    rest = F.pmod(low.cast(_EXACT), wide_unit())
    carry = ((low.cast(_EXACT) - rest) / wide_unit()).cast(_EXACT)
    return F.struct((high.cast(_EXACT) + carry).cast(_EXACT).alias("high"), rest.cast(_EXACT).alias("low"))


def wide_plus(a: Column, b: Column, sign: int = 1) -> Column:
    return wide(a["high"] + sign * b["high"], a["low"] + sign * b["low"])


def wide_total(amount: Column, window=None) -> Column:
    parts = [F.sum(amount[part]) for part in ("high", "low")]
    return wide(*(part.over(window) if window is not None else part for part in parts))


def wide_double(amount: Column) -> Column:
    return amount["high"].cast("double") * F.lit(1e20) + amount["low"].cast("double")
