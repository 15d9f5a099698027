"""Reading the chain tables.

A table named ``name`` lives at ``<root>/<name>.parquet``: a single Parquet
file, or a folder of them (optionally partitioned by ``chain`` and
``block_date``).  Reads always use the declared schema, so filters and
column pruning reach the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.session import prepare_session
from ledgerframe.sources.schemas import CHAIN_TABLES, SCHEMAS
from ledgerframe.sources.storage import path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table under ``root`` with its declared schema.

    Times in these tables are UTC and reports bucket them by UTC day, hour
    and minute, so reading pins the session time zone to UTC.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}; known: {sorted(SCHEMAS)}")
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def day_column(spark: SparkSession, root: str, name: str, chain: str) -> str | None:
    """``block_date`` if the table is kept by chain and day, as ingest jobs write it, else None.

    Ingest jobs set rows aside whose day does not match their time, so a time
    window may be repeated on the day of such a table.  Raw files may hold
    wrong days.
    """
    return "block_date" if path_exists(spark, f"{table_path(root, name)}/chain={chain}") else None


def scan_chain_table(spark: SparkSession, root: str, name: str, chain: str) -> DataFrame:
    """Every row of one chain in a chain-partitioned table, columns unchanged.

    The chain must match exactly; the equality is pushed into the scan (and
    prunes partitions when the table is laid out by chain).
    """
    if name not in CHAIN_TABLES:
        raise ValueError(f"{name!r} is not one of the chain tables {CHAIN_TABLES}")
    return read_table(spark, root, name).where(F.col("chain") == F.lit(chain))


def continued(loaded: DataFrame, later: DataFrame, key: Sequence[str]) -> DataFrame:
    """``loaded`` with the rows of a later delivery whose ``key`` it lacks."""
    return loaded.unionByName(later.join(loaded.select(*key), list(key), "left_anti"))


def scan_shared_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table without a chain column: tokens, prices, trades and the rest."""
    if name in CHAIN_TABLES:
        raise ValueError(f"{name!r} is a chain table; use scan_chain_table")
    return read_table(spark, root, name)


def as_timestamp(value) -> Column:
    """A timestamp literal from a datetime, date or ISO text (UTC)."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value).cast("timestamp")
    if isinstance(value, dt.date):
        return F.lit(value).cast("timestamp")
    return F.lit(str(value)).cast("timestamp")


def date_spine(spark: SparkSession, start, as_of, step: str = "1 day") -> DataFrame:
    """One ``dater`` timestamp per step from ``start`` to midnight of ``as_of``.

    Both ends are included; a start after the end gives no rows.
    """
    begin = as_timestamp(start)
    end = F.date_trunc("day", as_timestamp(as_of))
    seq = F.sequence(begin, end, F.expr(f"interval {step}"))
    return spark.range(1).select(F.explode(F.when(begin <= end, seq)).alias("dater"))
