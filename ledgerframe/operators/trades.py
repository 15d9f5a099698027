"""Exchange trades: qualifying sides, implied USD prices, medians and pairs.

A trade prices a token on one side when its category is ``DEX``, that
side's raw amount is positive and the USD amount is known:
``price = usd_amount / (raw / 10^decimals)``.  The trades table has no
key and holds exact copies, so a copy is recognised only by equality of
every column; ``distinct`` over the full rows removes them after the
cheap filters have been pushed into the scan.

Both sides come from a single scan: each trade is expanded into its A and
B side with ``inline`` instead of scanning the table once per side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import bytea_text
from ledgerframe.operators.stats import grouped_median
from ledgerframe.operators.tokens import token_decimals

TRADE_COLUMNS = ("tx_hash", "evt_index", "block_time", "block_date", "project", "category", "trader",
                 "token_a_address", "token_b_address", "token_a_symbol", "token_b_symbol",
                 "token_a_amount_raw", "token_b_amount_raw", "usd_amount")


def _qualifies(side: str, token: bytes | None = None) -> Column:
    cond = ((F.col("category") == F.lit("DEX")) & (F.col(f"token_{side}_amount_raw") > 0)
            & F.col("usd_amount").isNotNull())
    if token is not None:
        cond = cond & (F.col(f"token_{side}_address") == F.lit(bytes(token)))
    return cond


def priced_trade_filter(trades: DataFrame, token: bytes, side: str) -> DataFrame:
    """Trades that can price ``token`` on side ``'a'`` or ``'b'``; repeats kept."""
    if side not in ("a", "b"):
        raise ValueError("side must be 'a' or 'b'")
    return trades.where(_qualifies(side, token))


def side_label(side: str) -> Column:
    """A side's pair label: its symbol, or ``\\x`` hex of its address."""
    return F.coalesce(F.col(f"token_{side}_symbol"), bytea_text(f"token_{side}_address"))


def trading_pair() -> Column:
    """Direction-free pair name: the byte-wise smaller label first, joined by '-'."""
    a, b = side_label("a"), side_label("b")
    return F.when(a < b, F.concat(a, F.lit("-"), b)).otherwise(F.concat(b, F.lit("-"), a))


def trading_pair_names(trades: DataFrame) -> DataFrame:
    """Every trade row with its ``trading_pair``."""
    return trades.select("tx_hash", "evt_index", "block_time", "token_a_address", "token_b_address",
                         "token_a_symbol", "token_b_symbol", "usd_amount", trading_pair().alias("trading_pair"))


def dex_pair_daily_volume(trades: DataFrame) -> DataFrame:
    """Daily USD volume, trade count and distinct traders per project and pair."""
    rows = trades.select(*TRADE_COLUMNS).distinct()
    return (rows.withColumn("day", F.to_date("block_time")).withColumn("trading_pair", trading_pair())
            .groupBy("day", "project", "trading_pair").agg(
                F.count(F.lit(1)).alias("n_trades"),
                F.coalesce(F.sum("usd_amount"), F.lit(0.0)).alias("usd_volume"),
                F.count_distinct("trader").alias("n_traders")))


def top_traders(trades: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` traders with the most USD volume in each exchange project.

    Over distinct trades of both categories: n_trades, usd_volume (sum of
    non-null usd_amount, 0 when all are null) and rank (1 the largest;
    ties by trader bytes ascending).  The per-trader sums are partial
    aggregates, and the ``row_number`` filter is planned as a group limit
    on both sides of the shuffle, so a project with millions of traders
    sends at most ``n`` rows per task.
    """
    rows = trades.select(*TRADE_COLUMNS).distinct()
    per_trader = rows.groupBy("project", "trader").agg(
        F.count(F.lit(1)).alias("n_trades"),
        F.coalesce(F.sum("usd_amount"), F.lit(0.0)).alias("usd_volume"))
    w = Window.partitionBy("project").orderBy(F.col("usd_volume").desc(), F.col("trader").asc())
    ranked = per_trader.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("project", F.col("rank").cast("int").alias("rank"), "trader", "n_trades", "usd_volume")


def trade_identity() -> Column:
    """A hash of every column of a trade row: equal exactly for exact copies."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in TRADE_COLUMNS])), 256)


def trade_sides(trades: DataFrame, token: bytes | None = None, with_identity: bool = False) -> DataFrame:
    """Qualifying sides of distinct trades, one row per side.

    Columns: tx_hash, evt_index, block_time, side, token_address,
    token_a_address, amount_raw, usd_amount (and ``trade_id`` with
    ``with_identity``).  With ``token`` only sides holding that token are
    kept (a trade with it on both sides gives two).
    """
    pre = F.col("category") == F.lit("DEX")
    pre = pre & F.col("usd_amount").isNotNull()
    if token is not None:
        t = F.lit(bytes(token))
        pre = pre & ((F.col("token_a_address") == t) | (F.col("token_b_address") == t))
    rows = trades.where(pre).select(*TRADE_COLUMNS).distinct()
    sides = F.array(
        F.struct(F.lit("a").alias("side"), _qualifies("a", token).alias("_ok"),
                 F.col("token_a_address").alias("token_address"), F.col("token_a_amount_raw").alias("amount_raw")),
        F.struct(F.lit("b").alias("side"), _qualifies("b", token).alias("_ok"),
                 F.col("token_b_address").alias("token_address"), F.col("token_b_amount_raw").alias("amount_raw")),
    )
    keep = ["tx_hash", "evt_index", "block_time", "token_a_address", "usd_amount"]
    if with_identity:
        keep.append(trade_identity().alias("trade_id"))
    return rows.select(*keep, F.inline(sides)).where(F.col("_ok")).drop("_ok")


def implied_price(decimals) -> Column:
    exp = F.lit(float(decimals)) if isinstance(decimals, int) else F.col(decimals).cast("double")
    return F.col("usd_amount") / (F.col("amount_raw").cast("double") / F.pow(F.lit(10.0), exp))


def trade_usd_prices(trades: DataFrame, token: bytes, decimals: int = 18, label_by: str = "token") -> DataFrame:
    """USD price of ``token`` implied by each qualifying trade side.

    ``label_by='token'`` files every price under the token; ``'token_a'``
    files both sides under the trade's token_a_address.
    """
    sides = trade_sides(trades, token)
    label = F.lit(bytes(token)) if label_by == "token" else F.col("token_a_address")
    if label_by not in ("token", "token_a"):
        raise ValueError("label_by must be 'token' or 'token_a'")
    return sides.select("tx_hash", "evt_index", "side", "block_time", label.alias("contract_address"),
                        implied_price(decimals).alias("price"))


def all_trade_prices(trades: DataFrame, tokens: DataFrame, listed_only: bool = False) -> DataFrame:
    """Implied prices of every token on every qualifying side.

    Decimals come from the token list (smallest listed value); unlisted
    tokens or NULL decimals use 18, or are dropped with ``listed_only``.
    """
    sides = trade_sides(trades)
    if listed_only:
        dec = tokens.where(F.col("decimals").isNotNull()).groupBy("contract_address").agg(
            F.min("decimals").alias("decimals"))
        sides = sides.join(dec.withColumnRenamed("contract_address", "token_address"), "token_address")
    else:
        dec = token_decimals(tokens).withColumnRenamed("contract_address", "token_address")
        sides = (sides.join(dec, "token_address", "left")
                 .withColumn("decimals", F.coalesce(F.col("decimals"), F.lit(18))))
    return sides.select("tx_hash", "evt_index", "side", "block_time",
                        F.col("token_address").alias("contract_address"),
                        implied_price("decimals").alias("price"))


def hourly_median(prices: DataFrame, by_label: bool = True) -> DataFrame:
    """Exact hourly median and sample size of implied prices per label."""
    rows = prices.withColumn("hour", F.date_trunc("hour", "block_time"))
    keys = ["hour", "contract_address"] if by_label else ["hour"]
    return grouped_median(rows, keys, "price", median_col="median_price", count_col="sample_size")


def hourly_median_trade_price(trades: DataFrame, token: bytes, decimals: int = 18,
                              label_by: str = "token") -> DataFrame:
    """Hourly median price of a token from trades, newest hour first."""
    med = hourly_median(trade_usd_prices(trades, token, decimals, label_by))
    return (med.select("hour", "contract_address", "median_price", "sample_size")
            .orderBy(F.col("hour").desc(), F.col("contract_address").asc()))


def approx_hourly_median(prices: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Sketch-based hourly median per token; rank error within 1/accuracy."""
    rows = prices.withColumn("hour", F.date_trunc("hour", "block_time"))
    return rows.groupBy("contract_address", "hour").agg(
        F.percentile_approx("price", 0.5, accuracy).alias("approx_median"),
        F.count(F.lit(1)).alias("sample_size"))


def trade_price_outliers(prices: DataFrame, factor: float = 10.0) -> DataFrame:
    """Trade sides whose price is ``factor`` times above or below the hourly median."""
    rows = prices.withColumn("hour", F.date_trunc("hour", "block_time"))
    med = grouped_median(rows, ["contract_address", "hour"], "price", median_col="hour_median", count_col="_n")
    joined = rows.join(med.drop("_n"), ["contract_address", "hour"])
    out = joined.where((F.col("price") > F.lit(factor) * F.col("hour_median"))
                       | (F.col("price") < F.col("hour_median") / F.lit(factor)))
    return out.select("tx_hash", "evt_index", "side", "contract_address", "block_time", "price",
                      "hour_median", F.try_divide("price", "hour_median").alias("ratio"))
