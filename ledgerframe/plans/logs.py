"""Reports directly over the event logs: listings, filters, decoders and quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import logs as lg
from ledgerframe.operators import tokens as tok
from ledgerframe.operators import transfers as trf
from ledgerframe.operators import volume_levels
from ledgerframe.plans.params import PARAMS_SQL, SIG_SQL, default_params, uint_double_sql, uint_sql
from ledgerframe.sources.tables import day_column, read_table, scan_chain_table

LISTING_LOOKBACK = "2 weeks"
FILTER_LOOKBACK = "2 weeks"
BUCKET_UNIT = "hour"


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "logs")


def token_transfer_listing(spark: SparkSession, root: str) -> DataFrame:
    """The busiest token's transfers of the last two weeks, with text addresses."""
    p = default_params(spark, root)
    recent = trf.filter_lookback(_logs(spark, root), p.as_of_text, LISTING_LOOKBACK,
                                 date_col=day_column(spark, root, "logs", p.chain))
    return trf.token_transfer_listing(recent, p.chain, p.token, p.as_of_text, 18, LISTING_LOOKBACK)


def chain_table_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every log row of the chain, as stored."""
    p = default_params(spark, root)
    return scan_chain_table(spark, root, "logs", p.chain)


def event_filter(spark: SparkSession, root: str) -> DataFrame:
    """Transfer-signature logs emitted by the busiest token on the chain."""
    p = default_params(spark, root)
    logs = _logs(spark, root).where("chain = '%s'" % p.chain)
    return trf.filter_events(logs, trf.TRANSFER_SIGNATURE, p.token)


def lookback_filter(spark: SparkSession, root: str) -> DataFrame:
    """Logs of the last two weeks of the data."""
    p = default_params(spark, root)
    return trf.filter_lookback(_logs(spark, root), p.as_of_text, FILTER_LOOKBACK)


def participant_filter(spark: SparkSession, root: str) -> DataFrame:
    """Logs of the chain whose sender topic is the busiest wallet's padded word."""
    p = default_params(spark, root)
    logs = _logs(spark, root).where("chain = '%s'" % p.chain)
    return trf.filter_participant(logs, p.wallet, "from", strict_padding=True)


def decoded_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct transfer event of every chain, decoded (not written)."""
    return trf.decoded_transfers(_logs(spark, root))


def transfers_with_token_metadata(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer of a listed token with its symbol, decimals and scaled amount."""
    return tok.transfers_with_token_metadata(_logs(spark, root), read_table(spark, root, "tokens"))


def daily_token_transfer_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily transfer count, volume, senders and recipients per listed token."""
    return tok.daily_token_transfer_volume(_logs(spark, root), read_table(spark, root, "tokens"))


def volume_level_changes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which the daily volume of a listed token moved to a new level."""
    return volume_levels.volume_level_changes(daily_token_transfer_volume(spark, root))


def uint256_decode(spark: SparkSession, root: str) -> DataFrame:
    """Every transfer amount word as exact text, exact decimal and double."""
    return lg.uint256_decode(_logs(spark, root))


def nft_transfer_listing(spark: SparkSession, root: str) -> DataFrame:
    """Distinct non-fungible transfers with their item ids."""
    return lg.nft_transfer_listing(_logs(spark, root))


def log_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per chain and day, counts of log rows by data-quality problem."""
    return lg.log_quality_report(_logs(spark, root))


def orphan_logs(spark: SparkSession, root: str) -> DataFrame:
    """Logs naming a transaction missing on their chain."""
    return lg.orphan_logs(_logs(spark, root), read_table(spark, root, "transactions"))


def event_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Logs and transactions per chain, day, contract and event signature."""
    return lg.event_type_counts(_logs(spark, root))


def time_bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Transfer events per token and hour on the chain."""
    p = default_params(spark, root)
    return lg.time_bucket_counts(_logs(spark, root), p.chain, BUCKET_UNIT)


def approx_holder_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct recipients per chain, token and day."""
    return lg.approx_holder_counts(_logs(spark, root))


_U = uint_sql("data")
_D = uint_double_sql("data")

TOKEN_TRANSFER_LISTING_SQL = f"""
WITH {PARAMS_SQL}
SELECT DISTINCT tx_hash, log_index, timezone('UTC', block_time) AS block_time,
       '0x' || lower(hex(contract_address)) AS contract_address, topic1 AS method_identifier,
       '0x' || coalesce(lower(right(hex(topic2), 40)), '') AS "from",
       '0x' || coalesce(lower(right(hex(topic3), 40)), '') AS "to",
       {_D} / 1e18 AS amount
FROM logs, p
WHERE logs.chain = p.chain AND contract_address = p.token AND topic1 = {SIG_SQL}
  AND block_time > p.as_of - INTERVAL 14 DAY AND block_time <= p.as_of
"""

_LOG_COLS = ("tx_hash, logs.chain, timezone('UTC', block_time) AS block_time, block_date, block_number, log_index, "
             "contract_address, topic1, topic2, topic3, topic4, data")

CHAIN_TABLE_SCAN_SQL = f"""
WITH {PARAMS_SQL}
SELECT {_LOG_COLS} FROM logs, p WHERE logs.chain = p.chain
"""

EVENT_FILTER_SQL = f"""
WITH {PARAMS_SQL}
SELECT {_LOG_COLS} FROM logs, p WHERE logs.chain = p.chain AND topic1 = {SIG_SQL} AND contract_address = p.token
"""

LOOKBACK_FILTER_SQL = f"""
WITH {PARAMS_SQL}
SELECT {_LOG_COLS} FROM logs, p WHERE block_time > p.as_of - INTERVAL 14 DAY AND block_time <= p.as_of
"""

PARTICIPANT_FILTER_SQL = f"""
WITH {PARAMS_SQL}
SELECT {_LOG_COLS} FROM logs, p
WHERE logs.chain = p.chain AND topic2 = from_hex('000000000000000000000000' || hex(p.wallet))
"""

DECODED_TRANSFERS_SQL = f"""
SELECT DISTINCT chain, timezone('UTC', block_time) AS block_time, block_date, tx_hash, log_index, contract_address,
       from_hex(right(hex(topic2), 40)) AS "from", from_hex(right(hex(topic3), 40)) AS "to",
       {_U} AS amount_raw, {_D} AS amount, topic4 IS NOT NULL AS has_topic4
FROM logs WHERE topic1 = {SIG_SQL}
"""

LOG_QUALITY_REPORT_SQL = f"""
WITH rows AS (SELECT chain, block_date, count(*) AS n_rows,
                     count(*) - count(DISTINCT (tx_hash, log_index)) AS n_repeats FROM logs GROUP BY 1, 2),
ev AS (SELECT DISTINCT chain, block_date, tx_hash, log_index, topic2, topic3, topic4, data FROM logs
       WHERE topic1 = {SIG_SQL}),
q AS (SELECT chain, block_date, count(*) AS n_transfers,
             count(*) FILTER (WHERE topic2 IS NULL OR topic3 IS NULL) AS n_null_topic,
             count(*) FILTER (WHERE (topic2 IS NOT NULL AND left(hex(topic2), 24) <> '000000000000000000000000')
                                 OR (topic3 IS NOT NULL AND left(hex(topic3), 24) <> '000000000000000000000000'))
               AS n_bad_padding,
             count(*) FILTER (WHERE data IS NULL OR octet_length(data) = 0) AS n_no_data,
             count(*) FILTER (WHERE data IS NOT NULL AND octet_length(data) > 0 AND {_U} IS NULL) AS n_huge_amount,
             count(*) FILTER (WHERE topic4 IS NOT NULL) AS n_nft
      FROM ev GROUP BY 1, 2)
SELECT rows.chain, rows.block_date, n_rows, n_repeats, coalesce(n_transfers, 0) AS n_transfers,
       coalesce(n_null_topic, 0) AS n_null_topic, coalesce(n_bad_padding, 0) AS n_bad_padding,
       coalesce(n_no_data, 0) AS n_no_data, coalesce(n_huge_amount, 0) AS n_huge_amount, coalesce(n_nft, 0) AS n_nft
FROM rows LEFT JOIN q ON rows.chain = q.chain AND rows.block_date = q.block_date
"""

ORPHAN_LOGS_SQL = """
SELECT DISTINCT chain, tx_hash, log_index, timezone('UTC', block_time) AS block_time, contract_address FROM logs l
WHERE NOT EXISTS (SELECT 1 FROM transactions t WHERE t.chain = l.chain AND t.hash = l.tx_hash)
"""

EVENT_TYPE_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT chain, block_date, contract_address, topic1, tx_hash, log_index FROM logs)
SELECT chain, block_date, contract_address, topic1, count(*) AS n_logs, count(DISTINCT tx_hash) AS n_tx
FROM ev GROUP BY 1, 2, 3, 4
"""

TIME_BUCKET_COUNTS_SQL = f"""
WITH {PARAMS_SQL},
ev AS (SELECT DISTINCT contract_address, block_time, tx_hash, log_index FROM logs, p
       WHERE logs.chain = p.chain AND topic1 = {SIG_SQL})
SELECT contract_address, timezone('UTC', date_trunc('hour', block_time)) AS bucket, count(*) AS n_events
FROM ev GROUP BY 1, 2
"""

TRANSFERS_WITH_TOKEN_METADATA_SQL = f"""
WITH ev AS (SELECT DISTINCT chain, tx_hash, log_index, contract_address, from_hex(right(hex(topic2), 40)) AS "from",
                   from_hex(right(hex(topic3), 40)) AS "to", {_D} AS v
            FROM logs WHERE topic1 = {SIG_SQL})
SELECT chain, tx_hash, log_index, ev.contract_address, t.symbol, t.decimals, "from", "to",
       v / pow(10, t.decimals) AS amount
FROM ev JOIN tokens t ON ev.contract_address = t.contract_address
"""

DAILY_TOKEN_TRANSFER_VOLUME_SQL = f"""
WITH tk AS (SELECT contract_address, symbol, decimals FROM (
              SELECT *, row_number() OVER (PARTITION BY contract_address
                                           ORDER BY symbol ASC NULLS LAST, decimals ASC NULLS LAST) AS r
              FROM tokens) WHERE r = 1 AND decimals IS NOT NULL),
ev AS (SELECT DISTINCT chain, tx_hash, log_index, contract_address,
              CAST(timezone('UTC', block_time) AS DATE) AS day, from_hex(right(hex(topic2), 40)) AS s,
              from_hex(right(hex(topic3), 40)) AS r, {_U} AS raw
       FROM logs WHERE topic1 = {SIG_SQL})
SELECT chain, ev.contract_address, day, tk.symbol, count(*) AS n_transfers,
       CAST(CAST(coalesce(sum(raw), 0) AS VARCHAR) AS DOUBLE) / pow(10, tk.decimals) AS volume,
       count(DISTINCT s) AS n_senders, count(DISTINCT r) AS n_recipients
FROM ev JOIN tk ON ev.contract_address = tk.contract_address
GROUP BY chain, ev.contract_address, day, tk.symbol, tk.decimals
"""
