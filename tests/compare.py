"""Comparing a Spark result with rows from another engine, order-insensitively."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return "0x" + bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        return ("dec", str(v.normalize()) if v == v.to_integral_value() else str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("float", "nan")
        return ("float", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("dec", str(v))
    return v


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == 2 and a[0] == "float" and b[0] == "float":
        x, y = a[1], b[1]
        return x == y or abs(x - y) <= rel * max(abs(x), abs(y), 1e-300)
    if isinstance(a, tuple) and isinstance(b, tuple) and a and a[0] == "float" and b and b[0] == "dec":
        return _close(a, ("float", float(b[1])))
    if isinstance(a, tuple) and isinstance(b, tuple) and a and a[0] == "dec" and b and b[0] == "float":
        return _close(("float", float(a[1])), b)
    return a == b


def _sort_key(row):
    return tuple((0, "") if v is None else (1, repr(v[1]) if isinstance(v, tuple) and len(v) == 2 and v[0] == "float"
                                             else repr(v)) for v in row)


def rows_match(spark_rows, other_rows, rel=1e-9, ordered=False):
    """True when both row lists hold the same rows (floats within ``rel``)."""
    a = [tuple(_norm(v) for v in r) for r in spark_rows]
    b = [tuple(_norm(v) for v in r) for r in other_rows]
    if len(a) != len(b):
        return False, f"row counts differ: {len(a)} vs {len(b)}"
    if not ordered:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if len(x) != len(y) or not all(_close(p, q, rel) for p, q in zip(x, y)):
            return False, f"row {i} differs:\n  spark={x}\n  other={y}"
    return True, ""
