"""Default parameters for the ready-made reports.

The reports answer questions about "the busiest token", "the busiest
wallet" and so on as of the end of the data.  Rather than hard-coding
addresses, each default is derived from the tables with a small
aggregate (one row comes back to the driver), so the reports follow
whatever data they are pointed at.  ``PARAMS_SQL`` states the same
derivations in SQL for cross-checking with another engine.

* chain        - ``ethereum``
* as_of        - midnight UTC after the last ``block_date`` in logs
* token        - contract with the most transfer-signature log rows on the chain
* wallet       - sender of the most transaction rows on the chain
* trade_token  - token on the most DEX trade sides
* contract     - registry address with the most rows
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators.transfers import TRANSFER_SIGNATURE
from ledgerframe.sources.tables import read_table

DEFAULT_CHAIN = "ethereum"


class ReportParams:
    """Default parameters of one table folder, each derived on first use.

    Every value costs one column-pruned aggregate over one table, run only
    when a report needs it and then cached, so a token report never pays
    for the wallet or the trade token.  Production callers with known
    parameters should call the operators directly instead.
    """

    def __init__(self, spark: SparkSession, root: str, chain: str = DEFAULT_CHAIN):
        self._spark = spark
        self._root = root
        self.chain = chain

    def _table(self, name: str):
        return read_table(self._spark, self._root, name)

    @cached_property
    def as_of(self) -> dt.datetime:
        last_day = self._table("logs").agg(F.max("block_date")).first()[0]
        return dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())

    @cached_property
    def token(self) -> bytes:
        logs = self._table("logs")
        return _top(logs.where((F.col("chain") == self.chain) & (F.col("topic1") == F.lit(TRANSFER_SIGNATURE))),
                    "contract_address")

    @cached_property
    def wallet(self) -> bytes:
        return _top(self._table("transactions").where(F.col("chain") == self.chain), "from")

    @cached_property
    def trade_token(self) -> bytes:
        trades = self._table("trades").where(F.col("category") == "DEX")
        return _top(trades.select(F.explode(F.array("token_a_address", "token_b_address")).alias("t")), "t")

    @cached_property
    def contract(self) -> bytes:
        return _top(self._table("contracts"), "address")

    @property
    def as_of_text(self) -> str:
        return self.as_of.strftime("%Y-%m-%d %H:%M:%S")

    @property
    def as_of_date(self) -> dt.date:
        return (self.as_of - dt.timedelta(days=1)).date()


_CACHE: dict[tuple[int, str], ReportParams] = {}


def _top(df, col: str) -> bytes:
    row = (df.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col(col).asc()).limit(1).first())
    return bytes(row[0]) if row is not None else bytes(20)


def default_params(spark: SparkSession, root: str, chain: str = DEFAULT_CHAIN) -> ReportParams:
    """The (cached) default report parameters of a table folder."""
    key = (id(spark), f"{root}|{chain}")
    if key not in _CACHE:
        _CACHE[key] = ReportParams(spark, root, chain)
    return _CACHE[key]


#: The same defaults as one SQL row ``p`` (DuckDB dialect), for cross-checks.
PARAMS_SQL = """
p AS (
  SELECT
    'ethereum' AS chain,
    CAST(CAST((SELECT max(block_date) FROM logs) + 1 AS VARCHAR) || ' 00:00:00+00' AS TIMESTAMPTZ) AS as_of,
    CAST((SELECT max(block_date) FROM logs) AS DATE) AS as_of_date,
    (SELECT contract_address FROM logs
      WHERE chain = 'ethereum'
        AND topic1 = from_hex('ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef')
      GROUP BY contract_address ORDER BY count(*) DESC, contract_address LIMIT 1) AS token,
    (SELECT "from" FROM transactions WHERE chain = 'ethereum'
      GROUP BY "from" ORDER BY count(*) DESC, "from" LIMIT 1) AS wallet,
    (SELECT t FROM (SELECT token_a_address AS t FROM trades WHERE category = 'DEX'
                    UNION ALL SELECT token_b_address FROM trades WHERE category = 'DEX')
      GROUP BY t ORDER BY count(*) DESC, t LIMIT 1) AS trade_token,
    (SELECT address FROM contracts GROUP BY address ORDER BY count(*) DESC, address LIMIT 1) AS contract
)"""

#: Transfer signature as a DuckDB expression.
SIG_SQL = "from_hex('ddf252ad1be2c89b69c2b068fc378daa952ba7f163c4a11628f55a4df523b3ef')"

#: DuckDB expression of an unsigned big-endian word as HUGEINT-free exact
#: decimal text and its range check; used by the cross-check SQL only.
UINT_SQL = """
CASE WHEN {c} IS NULL OR octet_length({c}) = 0 THEN NULL
     WHEN length(ltrim(hex({c}), '0')) > 32 THEN NULL
     WHEN lpad(ltrim(hex({c}), '0'), 32, '0') >= '4B3B4CA85A86C47A098A224000000000' THEN NULL
     ELSE CAST(CAST(('0x' || lpad(ltrim(hex({c}), '0'), 32, '0'))::UHUGEINT AS VARCHAR) AS DECIMAL(38,0)) END"""


def uint_sql(column: str) -> str:
    """Exact-decimal decoding of a binary column in DuckDB (NULL at 10^38 and up)."""
    return UINT_SQL.format(c=column)


#: DuckDB expression of an unsigned word (up to 32 bytes) as a double.
UINT_DOUBLE_SQL = """
CASE WHEN {c} IS NULL OR octet_length({c}) = 0 THEN NULL
     ELSE CAST(('0x' || substr(lpad(hex({c}), 64, '0'), 1, 32))::UHUGEINT AS DOUBLE) * 3.402823669209385e38
        + CAST(('0x' || substr(lpad(hex({c}), 64, '0'), 33, 32))::UHUGEINT AS DOUBLE) END"""


def uint_double_sql(column: str) -> str:
    """Double decoding of a binary column of up to 32 bytes in DuckDB."""
    return UINT_DOUBLE_SQL.format(c=column)
