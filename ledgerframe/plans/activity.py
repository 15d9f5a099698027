"""Reports on how addresses behave over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators import activity as act
from ledgerframe.plans.params import SIG_SQL, default_params
from ledgerframe.sources.tables import continued, read_table


def _all_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Both deliveries, each transaction once."""
    columns = ["chain", "hash", "from", "to", "block_time", "gas_price", "gas_used"]
    loaded, later = (read_table(spark, root, name).select(*columns).distinct() for name in ("transactions", "june_transactions"))
    return continued(loaded, later, ["chain", "hash"])


def sender_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each sender's sessions, ended by half an hour without a transaction."""
    return act.sender_sessions(_all_transactions(spark, root))


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Users who came back, by the week in which they first appeared."""
    return act.weekly_retention(_all_transactions(spark, root))


def dominant_transfer_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Addresses that take part in more than a hundredth of a chain's transfers."""
    return act.dominant_addresses(read_table(spark, root, "logs"))


def approx_shared_holders(spark: SparkSession, root: str) -> DataFrame:
    """How many holders each token shares with the busiest one, approximately."""
    logs = read_table(spark, root, "logs")
    p = default_params(spark, root)
    return act.approx_shared_holders(logs, p.chain, act.busiest_token(logs, p.chain))


_TX_SQL = """
t AS (SELECT DISTINCT ON (chain, hash) * FROM (SELECT *, 0 AS later FROM transactions UNION ALL BY NAME SELECT *, 1 AS later FROM june_transactions)
      ORDER BY chain, hash, later)"""

SENDER_SESSIONS_SQL = f"""
WITH {_TX_SQL},
b AS (SELECT *, coalesce(block_time - lag(block_time) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM t WINDOW w AS (PARTITION BY chain, "from" ORDER BY block_time)),
s AS (SELECT *, sum(CAST(begins AS INT)) OVER (PARTITION BY chain, "from" ORDER BY block_time) AS session FROM b)
SELECT chain, "from", timezone('UTC', min(block_time)), timezone('UTC', max(block_time)), count(*), count(DISTINCT "to"),
       sum(CAST(gas_price AS DOUBLE) * gas_used / 1e18)
FROM s GROUP BY chain, "from", session
"""

WEEKLY_USER_RETENTION_SQL = f"""
WITH {_TX_SQL},
u AS (SELECT DISTINCT chain, "from" AS a, CAST(date_trunc('week', timezone('UTC', block_time)) AS DATE) AS week FROM t),
c AS (SELECT chain, a, min(week) AS cohort FROM u GROUP BY ALL),
n AS (SELECT chain, cohort, count(*) AS size FROM c GROUP BY ALL),
g AS (SELECT n.*, CAST(w AS DATE) AS week FROM n, generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01', INTERVAL 7 DAY) s(w)
      WHERE w >= cohort AND w <= (SELECT max(week) FROM u))
SELECT chain, cohort, week, size, count(v.a), count(v.a) / size
FROM g LEFT JOIN (SELECT c.chain, cohort, week, c.a FROM c JOIN u ON u.chain = c.chain AND u.a = c.a) v USING (chain, cohort, week)
GROUP BY chain, cohort, week, size
"""

DOMINANT_TRANSFER_ADDRESSES_SQL = f"""
WITH e AS (SELECT DISTINCT chain, tx_hash, log_index, CASE WHEN octet_length(topic2) >= 20 THEN right(hex(topic2), 40) END AS s,
                  CASE WHEN octet_length(topic3) >= 20 THEN right(hex(topic3), 40) END AS r FROM logs WHERE topic1 = {SIG_SQL}),
a AS (SELECT chain, s AS a FROM e WHERE s IS NOT NULL UNION ALL SELECT chain, r FROM e WHERE r IS NOT NULL AND r IS DISTINCT FROM s)
SELECT chain, from_hex(a), count(*) AS n, count(*) / total FROM a JOIN (SELECT chain, count(*) AS total FROM e GROUP BY chain) USING (chain)
GROUP BY chain, a, total HAVING count(*) > 0.01 * total
"""
