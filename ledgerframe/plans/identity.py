"""Reports on contracts, names, labels, token metadata and typed-in addresses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerframe.functions.codec import address_from_prefixed, address_from_suffix
from ledgerframe.operators import domains as dom
from ledgerframe.operators import identity as idn
from ledgerframe.operators import tokens as tok
from ledgerframe.plans.params import PARAMS_SQL, SIG_SQL, default_params
from ledgerframe.sources.tables import read_table


def contract_creation_counts(spark: SparkSession, root: str) -> DataFrame:
    """Successful contract creations and distinct created addresses on the chain."""
    p = default_params(spark, root)
    return idn.contract_creation_counts(read_table(spark, root, "traces"), p.chain)


def daily_contract_creations(spark: SparkSession, root: str) -> DataFrame:
    """Creations, distinct new contracts and failed creates per chain and day."""
    return idn.daily_contract_creations(read_table(spark, root, "traces"))


def owner_primary_domain(spark: SparkSession, root: str) -> DataFrame:
    """Alphabetically first registered name of every owner."""
    return idn.owner_primary_domain(read_table(spark, root, "registrations"))


def active_domains_at(spark: SparkSession, root: str) -> DataFrame:
    """First live name, name count and cost per owner at the end of the data."""
    p = default_params(spark, root)
    return idn.active_domains_at(read_table(spark, root, "registrations"), p.as_of_text)


def contract_registry_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Registry rows of the most listed contract, looked up from its 0x text."""
    p = default_params(spark, root)
    return idn.lookup_contract(read_table(spark, root, "contracts"), "0x" + p.contract.hex())


def address_label_lists(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct label names of every labelled address."""
    return idn.address_label_lists(read_table(spark, root, "address_labels"))


def token_list_clean(spark: SparkSession, root: str) -> DataFrame:
    """One metadata row per token contract with a normalized symbol."""
    return tok.token_list_clean(read_table(spark, root, "tokens"))


def checksum_token_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Mixed-case checksummed text of every token address."""
    return tok.checksum_token_addresses(read_table(spark, root, "tokens"))


def address_suffix_parse(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist text parsed from its last forty characters."""
    rows = read_table(spark, root, "wallet_watchlist")
    addr = address_from_suffix("address_text")
    return rows.select("entry_id", "address_text", addr.alias("address"),
                       F.coalesce(addr.isNotNull(), F.lit(False)).alias("valid"))


def address_prefixed_parse(spark: SparkSession, root: str) -> DataFrame:
    """Watchlist text parsed after dropping its first two characters."""
    rows = read_table(spark, root, "wallet_watchlist")
    addr = address_from_prefixed("address_text")
    return rows.select("entry_id", "address_text", addr.alias("address"),
                       F.coalesce(addr.isNotNull(), F.lit(False)).alias("valid"))


CONTRACT_CREATION_COUNTS_SQL = f"""
WITH {PARAMS_SQL},
t AS (SELECT DISTINCT traces.* FROM traces, p WHERE traces.chain = p.chain AND type = 'create' AND success)
SELECT count(address) AS creations, count(DISTINCT address) AS distinct_contracts FROM t
"""

DAILY_CONTRACT_CREATIONS_SQL = """
WITH t AS (SELECT DISTINCT * FROM traces WHERE type = 'create')
SELECT chain, CAST(timezone('UTC', block_time) AS DATE) AS day,
       count(address) FILTER (WHERE success) AS creations,
       count(DISTINCT address) FILTER (WHERE success) AS distinct_contracts,
       count(*) FILTER (WHERE NOT success) AS failed_creates
FROM t GROUP BY 1, 2 HAVING bool_or(success)
"""

OWNER_PRIMARY_DOMAIN_SQL = """
SELECT min(concat(name, '.eth')) AS domain, '\\x' || lower(hex(owner)) AS owner_text, owner AS owner_bytea
FROM registrations GROUP BY owner
"""

ACTIVE_DOMAINS_AT_SQL = f"""
WITH {PARAMS_SQL},
r AS (SELECT DISTINCT registrations.* FROM registrations, p
      WHERE evt_block_time <= p.as_of AND p.as_of < expires AND name IS NOT NULL)
SELECT owner, min(name || '.eth') AS domain, count(DISTINCT name) AS n_names,
       CAST(CAST(sum(cost) AS VARCHAR) AS DOUBLE) / 1e18 AS total_cost
FROM r GROUP BY owner
"""

CONTRACT_REGISTRY_LOOKUP_SQL = f"""
WITH {PARAMS_SQL}
SELECT contracts.chain, namespace, name, address, base, dynamic, timezone('UTC', updated_at) AS updated_at,
       timezone('UTC', created_at) AS created_at, abi, code
FROM contracts, p WHERE address = from_hex(substr('0x' || lower(hex(p.contract)), 3))
"""

ADDRESS_LABEL_LISTS_SQL = """
SELECT address, list_sort(list(DISTINCT name)) AS labels FROM address_labels GROUP BY address
"""

TOKEN_LIST_CLEAN_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY contract_address
                                        ORDER BY symbol ASC NULLS LAST, decimals ASC NULLS LAST) AS k,
                  count(*) OVER (PARTITION BY contract_address) AS n_listings
           FROM tokens)
SELECT contract_address, symbol,
       CASE WHEN trim(symbol) = '' THEN NULL ELSE upper(replace(trim(symbol), 'ß', 'SS')) END AS symbol_norm,
       decimals, n_listings
FROM r WHERE k = 1
"""

ADDRESS_SUFFIX_PARSE_SQL = """
SELECT entry_id, address_text,
       CASE WHEN length(address_text) >= 40 AND regexp_full_match(right(address_text, 40), '[0-9a-fA-F]{40}')
            THEN from_hex(right(address_text, 40)) END AS address,
       coalesce(length(address_text) >= 40 AND regexp_full_match(right(address_text, 40), '[0-9a-fA-F]{40}'),
                false) AS valid
FROM wallet_watchlist
"""

ADDRESS_PREFIXED_PARSE_SQL = """
SELECT entry_id, address_text,
       CASE WHEN regexp_full_match(substr(address_text, 3), '([0-9a-fA-F]{2})*')
            THEN from_hex(substr(address_text, 3)) END AS address,
       coalesce(regexp_full_match(substr(address_text, 3), '([0-9a-fA-F]{2})*'), false) AS valid
FROM wallet_watchlist
"""


def transfers_with_domains(spark: SparkSession, root: str) -> DataFrame:
    """Every token transfer with the domain names that both ends held at that moment."""
    return dom.transfers_with_domains(read_table(spark, root, "logs"), read_table(spark, root, "registrations"))


TRANSFERS_WITH_DOMAINS_SQL = f"""
WITH t AS (SELECT DISTINCT chain, tx_hash, log_index, block_time, contract_address,
                  CASE WHEN octet_length(topic2) >= 20 THEN from_hex(right(hex(topic2), 40)) END AS s,
                  CASE WHEN octet_length(topic3) >= 20 THEN from_hex(right(hex(topic3), 40)) END AS r
           FROM logs WHERE topic1 = {SIG_SQL}),
h AS (SELECT DISTINCT owner, name || '.eth' AS domain, evt_block_time AS since, expires FROM registrations WHERE name IS NOT NULL),
n AS (SELECT m.a, m.block_time, min(domain) AS domain
      FROM (SELECT s AS a, block_time FROM t UNION SELECT r, block_time FROM t) m
      JOIN h ON h.owner = m.a AND since <= m.block_time AND m.block_time < expires GROUP BY ALL)
SELECT chain, tx_hash, log_index, t.block_time, contract_address, s, r, x.domain, y.domain
FROM t LEFT JOIN n x ON x.a = s AND x.block_time = t.block_time LEFT JOIN n y ON y.a = r AND y.block_time = t.block_time
"""
