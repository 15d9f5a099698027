"""Reports on wallets, transactions and gas.

The wallet reports follow the chain's busiest sender (see ``params``);
the gas and activity reports cover every chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import prices as prc
from ledgerframe.operators import wallets as wal
from ledgerframe.plans.params import PARAMS_SQL, SIG_SQL, default_params, uint_double_sql, uint_sql
from ledgerframe.sources.tables import read_table

PRICE_LOOKBACK = "7 days"
TOP_SPENDERS = 100


def wallet_transaction_hashes(spark: SparkSession, root: str) -> DataFrame:
    """Distinct hashes of transactions the busiest wallet sent or received."""
    p = default_params(spark, root)
    return wal.wallet_tx_hashes(read_table(spark, root, "transactions"), p.chain, p.wallet)


def logs_for_wallet_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Every log emitted inside the busiest wallet's transactions."""
    p = default_params(spark, root)
    hashes = wal.wallet_tx_hashes(read_table(spark, root, "transactions"), p.chain, p.wallet)
    return wal.logs_for_transactions(read_table(spark, root, "logs"), hashes, p.chain)


def signed_wallet_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Signed transfer legs of the busiest wallet in every listed token."""
    p = default_params(spark, root)
    return wal.signed_wallet_transfers(read_table(spark, root, "logs"), read_table(spark, root, "tokens"),
                                       p.chain, p.wallet)


def _wallet_token(spark: SparkSession, root: str) -> bytes:
    """The listed token the busiest wallet moved most often (smallest address on ties)."""
    p = default_params(spark, root)
    legs = wal.signed_wallet_transfers(read_table(spark, root, "logs"), read_table(spark, root, "tokens"),
                                       p.chain, p.wallet)
    row = (legs.groupBy("token_address").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("token_address")).limit(1).first())
    return bytes(row[0]) if row else p.token


def wallet_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every movement of the wallet's most-used listed token, newest first."""
    p = default_params(spark, root)
    return wal.wallet_ledger(read_table(spark, root, "logs"), read_table(spark, root, "tokens"),
                             p.chain, p.wallet, _wallet_token(spark, root))


def wallet_portfolio_own_txs(spark: SparkSession, root: str) -> DataFrame:
    """Per-token total of the wallet over transfers inside its own transactions."""
    p = default_params(spark, root)
    out = wal.wallet_portfolio(read_table(spark, root, "logs"), read_table(spark, root, "tokens"),
                               p.chain, p.wallet, transactions=read_table(spark, root, "transactions"))
    return out.select("symbol", "token_address", "address", "balance")


def wallet_portfolio_all(spark: SparkSession, root: str) -> DataFrame:
    """Per-token all-time total of the wallet over every transfer touching it."""
    p = default_params(spark, root)
    out = wal.wallet_portfolio(read_table(spark, root, "logs"), read_table(spark, root, "tokens"),
                               p.chain, p.wallet)
    return out.select("symbol", "token_address", "address", "balance")


def wallet_portfolio_usd(spark: SparkSession, root: str) -> DataFrame:
    """The wallet's balances valued at each token's latest price."""
    p = default_params(spark, root)
    balances = wal.wallet_portfolio(read_table(spark, root, "logs"), read_table(spark, root, "tokens"),
                                    p.chain, p.wallet, as_of=p.as_of_text)
    latest = prc.latest_prices(read_table(spark, root, "prices"), p.as_of_text, PRICE_LOOKBACK).select(
        F.col("contract_address").alias("token_address"), "price")
    return balances.join(latest, "token_address", "left").select(
        "symbol", "token_address", "balance", "price", (F.col("balance") * F.col("price")).alias("usd_value"))


def transaction_fee_report(spark: SparkSession, root: str) -> DataFrame:
    """Gas price in gwei and fee paid for every transaction."""
    return wal.transaction_fees(read_table(spark, root, "transactions"))


def top_gas_spenders(spark: SparkSession, root: str) -> DataFrame:
    """The hundred senders per chain who paid the most in fees."""
    return wal.top_gas_spenders(read_table(spark, root, "transactions"), TOP_SPENDERS)


def wallet_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-sender activity summary on each chain."""
    return wal.wallet_activity_summary(read_table(spark, root, "transactions"))


def contract_gas_usage(spark: SparkSession, root: str) -> DataFrame:
    """Transactions, failures, senders, gas and fees per called address on every chain."""
    return wal.contract_gas_usage(read_table(spark, root, "transactions"))


def daily_gas_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily transactions, failures, fees and median gas price per chain."""
    return wal.daily_gas_spend(read_table(spark, root, "transactions"))


def approx_gas_price_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate gas price percentiles per chain and hour."""
    return wal.gas_price_percentiles(read_table(spark, root, "transactions"))


def first_seen_addresses(spark: SparkSession, root: str) -> DataFrame:
    """First appearance of every address on every chain."""
    return wal.first_seen_addresses(read_table(spark, root, "transactions"))


def daily_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct senders, receivers and active addresses per chain and day."""
    return wal.daily_active_addresses(read_table(spark, root, "transactions"))


def approx_daily_active_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Estimated active addresses per chain and day."""
    return wal.approx_daily_active_addresses(read_table(spark, root, "transactions"))


_U = uint_sql("data")

_HASHES_SQL = """
h AS (SELECT DISTINCT hash FROM transactions, p
      WHERE transactions.chain = p.chain AND ("from" = p.wallet OR "to" = p.wallet))"""

WALLET_TRANSACTION_HASHES_SQL = f"""
WITH {PARAMS_SQL}, {_HASHES_SQL}
SELECT hash FROM h
"""

LOGS_FOR_WALLET_TRANSACTIONS_SQL = f"""
WITH {PARAMS_SQL}, {_HASHES_SQL}
SELECT logs.* FROM logs, p WHERE logs.chain = p.chain AND tx_hash IN (SELECT hash FROM h)
"""

# Listed tokens, one row per contract: smallest symbol (NULL last), then smallest decimals.
_LISTED_SQL = """
tk AS (SELECT contract_address, symbol, decimals FROM (
         SELECT *, row_number() OVER (PARTITION BY contract_address
                                      ORDER BY symbol ASC NULLS LAST, decimals ASC NULLS LAST) AS r
         FROM tokens) WHERE r = 1)"""

# Outgoing and incoming legs of the wallet, written as two branches of a union.
_LEGS_SQL = f"""
ev AS (SELECT DISTINCT tx_hash, log_index, block_time, contract_address, topic2, topic3, data, {_U} AS amt
       FROM logs, p WHERE logs.chain = p.chain AND topic1 = {SIG_SQL}),
legs AS (
  SELECT tx_hash, log_index, 'out' AS direction, block_time, contract_address AS token_address,
         -amt AS raw, data FROM ev, p WHERE from_hex(right(hex(topic2), 40)) = p.wallet
  UNION ALL
  SELECT tx_hash, log_index, 'in', block_time, contract_address, amt, data FROM ev, p
  WHERE from_hex(right(hex(topic3), 40)) = p.wallet)"""

SIGNED_WALLET_TRANSFERS_SQL = f"""
WITH {PARAMS_SQL}, {_LISTED_SQL}, {_LEGS_SQL}
SELECT tx_hash, log_index, direction, tk.symbol, token_address,
       CAST(CAST(raw AS VARCHAR) AS DOUBLE) / pow(10, tk.decimals) AS amount,
       CAST(raw AS DECIMAL(38,0)) AS amount_raw, p.wallet AS address, timezone('UTC', block_time) AS block_time,
       tk.decimals
FROM legs JOIN tk ON legs.token_address = tk.contract_address, p
"""

WALLET_PORTFOLIO_ALL_SQL = f"""
WITH {PARAMS_SQL}, {_LISTED_SQL}, {_LEGS_SQL}
SELECT tk.symbol, token_address, p.wallet AS address,
       CAST(CAST(sum(raw) AS VARCHAR) AS DOUBLE) / pow(10, tk.decimals) AS balance
FROM legs JOIN tk ON legs.token_address = tk.contract_address, p
WHERE raw IS NOT NULL
GROUP BY tk.symbol, token_address, p.wallet, tk.decimals
"""

WALLET_PORTFOLIO_OWN_TXS_SQL = f"""
WITH {PARAMS_SQL}, {_HASHES_SQL}, {_LISTED_SQL}, {_LEGS_SQL}
SELECT tk.symbol, token_address, p.wallet AS address,
       CAST(CAST(sum(raw) AS VARCHAR) AS DOUBLE) / pow(10, tk.decimals) AS balance
FROM legs JOIN tk ON legs.token_address = tk.contract_address, p
WHERE raw IS NOT NULL AND legs.tx_hash IN (SELECT hash FROM h)
GROUP BY tk.symbol, token_address, p.wallet, tk.decimals
"""

WALLET_PORTFOLIO_USD_SQL = f"""
WITH {PARAMS_SQL}, {_LISTED_SQL}, {_LEGS_SQL},
bal AS (SELECT tk.symbol, token_address,
               CAST(CAST(sum(raw) AS VARCHAR) AS DOUBLE) / pow(10, tk.decimals) AS balance
        FROM legs JOIN tk ON legs.token_address = tk.contract_address, p
        WHERE raw IS NOT NULL AND legs.block_time <= p.as_of
        GROUP BY tk.symbol, token_address, tk.decimals),
lp AS (SELECT contract_address, price FROM (
         SELECT prices.*, row_number() OVER (PARTITION BY contract_address
                                             ORDER BY minute DESC, price DESC NULLS LAST) AS r
         FROM prices, p WHERE minute > p.as_of - INTERVAL 7 DAY AND minute <= p.as_of) WHERE r = 1)
SELECT symbol, token_address, balance, lp.price, balance * lp.price AS usd_value
FROM bal LEFT JOIN lp ON bal.token_address = lp.contract_address
"""

_DISTINCT_TX_SQL = """
tx AS (SELECT DISTINCT chain, hash, "from", "to", block_time, success, gas_price, gas_used FROM transactions)"""

TRANSACTION_FEE_REPORT_SQL = f"""
WITH {_DISTINCT_TX_SQL}
SELECT chain, hash, timezone('UTC', block_time) AS block_time, success,
       CAST(CAST(gas_price AS VARCHAR) AS DOUBLE) / 1e9 AS gas_prices, gas_used,
       CAST(CAST(CAST(gas_price AS HUGEINT) * gas_used AS VARCHAR) AS DOUBLE) / 1e18 AS eth_paid_for_tx
FROM tx
"""

TOP_GAS_SPENDERS_SQL = f"""
WITH {_DISTINCT_TX_SQL},
s AS (SELECT chain, "from", sum(CAST(CAST(CAST(gas_price AS HUGEINT) * gas_used AS VARCHAR) AS DOUBLE) / 1e18)
             AS total_fee, count(*) AS n_tx FROM tx GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY chain ORDER BY total_fee DESC, "from") AS rank FROM s)
SELECT chain, CAST(rank AS INTEGER) AS rank, "from", total_fee, n_tx FROM r WHERE rank <= 100
"""

WALLET_ACTIVITY_SUMMARY_SQL = f"""
WITH {_DISTINCT_TX_SQL}
SELECT chain, "from", count(*) AS n_tx, count(*) FILTER (WHERE NOT success) AS n_failed,
       sum(CAST(CAST(CAST(gas_price AS HUGEINT) * gas_used AS VARCHAR) AS DOUBLE) / 1e18) AS total_fee,
       count(DISTINCT CAST(timezone('UTC', block_time) AS DATE)) AS active_days,
       count(DISTINCT "to") AS n_counterparties,
       timezone('UTC', min(block_time)) AS first_time, timezone('UTC', max(block_time)) AS last_time
FROM tx GROUP BY 1, 2
"""

DAILY_GAS_SPEND_SQL = f"""
WITH {_DISTINCT_TX_SQL}
SELECT chain, CAST(timezone('UTC', block_time) AS DATE) AS day, count(*) AS n_tx,
       count(*) FILTER (WHERE NOT success) AS n_failed,
       sum(CAST(CAST(CAST(gas_price AS HUGEINT) * gas_used AS VARCHAR) AS DOUBLE) / 1e18) AS total_fee,
       quantile_cont(CAST(CAST(gas_price AS VARCHAR) AS DOUBLE) / 1e9, 0.5) AS median_gwei,
       max(CAST(CAST(gas_price AS VARCHAR) AS DOUBLE) / 1e9) AS max_gwei
FROM tx GROUP BY 1, 2
"""

FIRST_SEEN_ADDRESSES_SQL = f"""
WITH {_DISTINCT_TX_SQL},
a AS (SELECT chain, "from" AS address, block_time, hash, 'from' AS role FROM tx
      UNION ALL SELECT chain, "to", block_time, hash, 'to' FROM tx WHERE "to" IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY chain, address ORDER BY block_time, hash, role) AS k FROM a)
SELECT chain, address, timezone('UTC', block_time) AS first_seen, hash AS first_hash, role AS first_role
FROM r WHERE k = 1
"""

DAILY_ACTIVE_ADDRESSES_SQL = f"""
WITH {_DISTINCT_TX_SQL},
a AS (SELECT chain, CAST(timezone('UTC', block_time) AS DATE) AS day, "from" AS address, 1 AS f, 0 AS t FROM tx
      UNION ALL SELECT chain, CAST(timezone('UTC', block_time) AS DATE), "to", 0, 1 FROM tx WHERE "to" IS NOT NULL)
SELECT chain, day, count(DISTINCT address) FILTER (WHERE f = 1) AS n_senders,
       count(DISTINCT address) FILTER (WHERE t = 1) AS n_receivers, count(DISTINCT address) AS n_active
FROM a GROUP BY 1, 2
"""

WALLET_LEDGER_SQL = f"""
WITH {PARAMS_SQL}, {_LISTED_SQL}, {_LEGS_SQL},
lt AS (SELECT legs.* FROM legs JOIN tk ON legs.token_address = tk.contract_address),
wt AS (SELECT token_address FROM lt GROUP BY 1 ORDER BY count(*) DESC, token_address LIMIT 1)
SELECT tx_hash, log_index, direction, tk.symbol, lt.token_address,
       CASE WHEN direction = 'out' THEN -1 ELSE 1 END * {uint_double_sql("data")} / pow(10, tk.decimals) AS amount,
       p.wallet AS address, timezone('UTC', block_time) AS block_time
FROM lt JOIN tk ON lt.token_address = tk.contract_address, p
WHERE lt.token_address = (SELECT token_address FROM wt)
ORDER BY block_time DESC
"""

CONTRACT_GAS_USAGE_SQL = f"""
WITH {_DISTINCT_TX_SQL}
SELECT chain, "to", count(*) AS n_tx, count(*) FILTER (WHERE NOT success) AS n_failed,
       count(DISTINCT "from") AS n_senders, sum(gas_used) AS gas_used,
       sum(CAST(CAST(CAST(gas_price AS HUGEINT) * gas_used AS VARCHAR) AS DOUBLE) / 1e18) AS total_fee
FROM tx WHERE "to" IS NOT NULL GROUP BY 1, 2
"""
