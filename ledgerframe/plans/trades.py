"""Reports on exchange trades: filters, pairs, implied prices and medians.

Single-token reports follow the token on the most DEX trade sides (see
``params``); the others cover every token.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.operators import prices as prc
from ledgerframe.operators import trades as trd
from ledgerframe.plans.params import PARAMS_SQL, default_params
from ledgerframe.sources.tables import read_table

DECIMALS = 18
DEVIATION_THRESHOLD = 0.1
OUTLIER_FACTOR = 10.0
TOP_TRADERS = 10


def _trades(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "trades")


def priced_trade_filter(spark: SparkSession, root: str) -> DataFrame:
    """Trades that can price the busiest trade token on side A."""
    p = default_params(spark, root)
    return trd.priced_trade_filter(_trades(spark, root), p.trade_token, "a")


def trading_pair_names(spark: SparkSession, root: str) -> DataFrame:
    """Direction-free pair name of every trade."""
    return trd.trading_pair_names(_trades(spark, root))


def dex_pair_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Daily volume, trade count and traders per project and pair."""
    return trd.dex_pair_daily_volume(_trades(spark, root))


def top_dex_traders(spark: SparkSession, root: str) -> DataFrame:
    """Ten traders with the most USD volume per exchange project."""
    return trd.top_traders(_trades(spark, root), TOP_TRADERS)


def trade_usd_prices(spark: SparkSession, root: str) -> DataFrame:
    """USD prices of the busiest trade token implied by each qualifying side."""
    p = default_params(spark, root)
    return trd.trade_usd_prices(_trades(spark, root), p.trade_token, DECIMALS, "token")


def hourly_median_trade_price(spark: SparkSession, root: str) -> DataFrame:
    """Hourly median price of the busiest trade token."""
    p = default_params(spark, root)
    return trd.hourly_median_trade_price(_trades(spark, root), p.trade_token, DECIMALS, "token")


def hourly_median_trade_price_as_written(spark: SparkSession, root: str) -> DataFrame:
    """Hourly median with every side filed under the trade's token_a_address."""
    p = default_params(spark, root)
    return trd.hourly_median_trade_price(_trades(spark, root), p.trade_token, DECIMALS, "token_a")


def hourly_median_price_all_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Exact hourly median price of every traded token."""
    prices = trd.all_trade_prices(_trades(spark, root), read_table(spark, root, "tokens"))
    return trd.hourly_median(prices).select("contract_address", "hour", "median_price", "sample_size")


def approx_hourly_median_price(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based hourly median price of every traded token."""
    prices = trd.all_trade_prices(_trades(spark, root), read_table(spark, root, "tokens"))
    return trd.approx_hourly_median(prices)


def trade_vs_feed_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly trade median against the price feed, flagging gaps over 10%."""
    prices = trd.all_trade_prices(_trades(spark, root), read_table(spark, root, "tokens"), listed_only=True)
    medians = trd.hourly_median(prices).select("contract_address", "hour",
                                               F.col("median_price").alias("trade_median"))
    feed = prc.hourly_feed_price(read_table(spark, root, "prices"))
    joined = medians.join(feed, ["contract_address", "hour"])
    deviation = F.try_divide("trade_median", "feed_price") - F.lit(1.0)
    return joined.select("contract_address", "hour", "trade_median", "feed_price", deviation.alias("deviation"),
                         F.coalesce(F.abs(deviation) > F.lit(DEVIATION_THRESHOLD), F.lit(True)).alias("flagged"))


def trade_price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trade sides priced ten times above or below their hourly median."""
    prices = trd.all_trade_prices(_trades(spark, root), read_table(spark, root, "tokens"), listed_only=True)
    return trd.trade_price_outliers(prices, OUTLIER_FACTOR)


_DISTINCT_TRADES_SQL = "dt AS (SELECT DISTINCT * FROM trades)"

PRICED_TRADE_FILTER_SQL = f"""
WITH {PARAMS_SQL}
SELECT trades.* FROM trades, p
WHERE token_a_address = p.trade_token AND category = 'DEX' AND token_a_amount_raw > 0 AND usd_amount IS NOT NULL
"""

TOP_DEX_TRADERS_SQL = f"""
WITH {_DISTINCT_TRADES_SQL},
per_trader AS (
  SELECT project, trader, count(*) AS n_trades, coalesce(sum(usd_amount), 0) AS usd_volume
  FROM dt GROUP BY project, trader),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY project ORDER BY usd_volume DESC, trader ASC) AS rank
  FROM per_trader)
SELECT project, CAST(rank AS INTEGER) AS rank, trader, n_trades, usd_volume FROM ranked WHERE rank <= 10
"""

_ALL_SIDES_SQL = f"""
{_DISTINCT_TRADES_SQL},
dec AS (SELECT contract_address, min(decimals) AS decimals FROM tokens GROUP BY 1),
s AS (SELECT tx_hash, evt_index, 'a' AS side, block_time, token_a_address AS contract_address,
             token_a_amount_raw AS raw, usd_amount FROM dt
      WHERE category = 'DEX' AND token_a_amount_raw > 0 AND usd_amount IS NOT NULL
      UNION ALL
      SELECT tx_hash, evt_index, 'b', block_time, token_b_address, token_b_amount_raw, usd_amount FROM dt
      WHERE category = 'DEX' AND token_b_amount_raw > 0 AND usd_amount IS NOT NULL)"""

HOURLY_MEDIAN_PRICE_ALL_TOKENS_SQL = f"""
WITH {_ALL_SIDES_SQL},
pr AS (SELECT s.*, usd_amount / (CAST(CAST(raw AS VARCHAR) AS DOUBLE) / pow(10, coalesce(dec.decimals, 18))) AS price
       FROM s LEFT JOIN dec ON s.contract_address = dec.contract_address)
SELECT contract_address, timezone('UTC', date_trunc('hour', block_time)) AS hour,
       quantile_cont(price, 0.5) AS median_price, count(*) AS sample_size
FROM pr GROUP BY 1, 2
"""

_LISTED_PRICES_SQL = f"""
{_ALL_SIDES_SQL},
pr AS (SELECT s.*, usd_amount / (CAST(CAST(raw AS VARCHAR) AS DOUBLE) / pow(10, dec.decimals)) AS price,
              date_trunc('hour', block_time) AS hour
       FROM s JOIN dec ON s.contract_address = dec.contract_address WHERE dec.decimals IS NOT NULL),
med AS (SELECT contract_address, hour, quantile_cont(price, 0.5) AS m FROM pr GROUP BY 1, 2)"""

TRADE_VS_FEED_DEVIATION_SQL = f"""
WITH {_LISTED_PRICES_SQL},
mp AS (SELECT contract_address, minute, max(price) AS price FROM prices WHERE price IS NOT NULL GROUP BY 1, 2),
feed AS (SELECT contract_address, date_trunc('hour', minute) AS hour, avg(price) AS feed_price FROM mp GROUP BY 1, 2)
SELECT med.contract_address, timezone('UTC', med.hour) AS hour, m AS trade_median, feed_price,
       m / feed_price - 1 AS deviation, abs(m / feed_price - 1) > 0.1 AS flagged
FROM med JOIN feed ON med.contract_address = feed.contract_address AND med.hour = feed.hour
"""

TRADE_PRICE_OUTLIERS_SQL = f"""
WITH {_LISTED_PRICES_SQL}
SELECT tx_hash, evt_index, side, pr.contract_address, timezone('UTC', block_time) AS block_time, price,
       m AS hour_median, price / m AS ratio
FROM pr JOIN med ON pr.contract_address = med.contract_address AND pr.hour = med.hour
WHERE price > 10 * m OR price < m / 10
"""
