"""Unsigned big-endian integers of up to 256 bits.

Token amounts are 256-bit unsigned words, while Spark decimals stop at 38
digits.  Three forms are offered:

* ``uint256_decimal`` - exact ``DECIMAL(38,0)`` for values below 10^38,
  NULL above.  Built from two 64-bit halves with ``conv``, so it stays
  inside whole-stage code generation.
* ``uint256_double``  - the value as a double for the whole range.  Below
  10^38 it is the exact decimal cast (correctly rounded); above, four
  64-bit limbs are combined.
* ``uint256_text``    - exact decimal digits for any length.  Spark has no
  integer type that wide, so this one is an Arrow-batched pandas UDF
  around Python's arbitrary-precision ``int``.

NULL or empty input gives NULL in every form.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from ledgerframe.functions.codec import ColumnOrName, _col

# 10^38 in upper-case hex, left-padded to 32 digits: the first value that
# no longer fits DECIMAL(38,0).
_TEN_POW_38_HEX = "4B3B4CA85A86C47A098A224000000000"
_TWO_POW_64 = 18446744073709551616


def _sql_parts(name: str) -> tuple[str, str, str]:
    """SQL text of: the column, its significant upper-case hex digits, and "has a value"."""
    col = "`" + name.replace("`", "``") + "`"
    return col, f"regexp_replace(hex({col}), '^0+', '')", f"({col} IS NOT NULL AND length({col}) > 0)"


def _decimal_sql(name: str) -> str:
    _, sig, has_value = _sql_parts(name)
    h32 = f"lpad({sig}, 32, '0')"
    fits = f"{has_value} AND length({sig}) <= 32 AND {h32} < '{_TEN_POW_38_HEX}'"
    hi = f"CAST(conv(substring({h32}, 1, 16), 16, 10) AS DECIMAL(38,0))"
    lo = f"CAST(conv(substring({h32}, 17, 16), 16, 10) AS DECIMAL(38,0))"
    value = f"CAST({hi} * CAST('{_TWO_POW_64}' AS DECIMAL(38,0)) + {lo} AS DECIMAL(38,0))"
    return f"CASE WHEN {fits} THEN {value} END"


# Both forms are written as one SQL expression each: Spark parses it in a
# single call, where building the same tree from Column objects takes about a
# hundred calls into the JVM per use.

def uint256_decimal(name: str) -> Column:
    """Exact value of a binary column as ``DECIMAL(38,0)``; NULL when empty, NULL or >= 10^38."""
    return F.expr(_decimal_sql(name))


def uint256_double(name: str) -> Column:
    """A binary column's value as a double; NULL only when the bytes are NULL or empty."""
    _, sig, has_value = _sql_parts(name)
    # The leading (up to) 64 significant digits, padded to four limbs, and
    # the power of 16 still to apply when the value is wider than 256 bits.
    head = f"lpad(substring({sig}, 1, 64), 64, '0')"
    limbs = [f"CAST(conv(substring({head}, {1 + 16 * i}, 16), 16, 10) AS DOUBLE)" for i in range(4)]
    approx = limbs[0]
    for limb in limbs[1:]:
        approx = f"({approx} * {float(_TWO_POW_64)!r}D + {limb})"
    approx = f"{approx} * pow(16.0D, CAST(greatest(length({sig}) - 64, 0) AS DOUBLE))"
    exact = _decimal_sql(name)
    return F.expr(f"CASE WHEN {has_value} THEN coalesce(CAST(({exact}) AS DOUBLE), {approx}) END")


@pandas_udf(StringType())
def _uint_text_udf(values: pd.Series) -> pd.Series:
    return values.map(
        lambda b: None if b is None or len(b) == 0 else str(int.from_bytes(b, "big")),
        na_action="ignore")


def uint256_text(c: ColumnOrName) -> Column:
    """Exact decimal digits without leading zeros (``0`` for all-zero)."""
    return _uint_text_udf(_col(c))
