"""Addresses that imitate a wallet's real contacts.

Wallet software shows the first and last digits of an address.  Somebody who
makes an address with the digits of a contact and sends a worthless transfer
puts it into the wallet's history, from where it may be copied by mistake.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerframe.functions.codec import topic_address
from ledgerframe.operators.transfers import ZERO_ADDRESS, filter_events


def paid_transfers(logs: DataFrame) -> DataFrame:
    """Distinct transfers between two addresses: chain, tx_hash, log_index, block_time, from, to and whether they ``paid`` more than 0."""
    return (filter_events(logs).where((F.octet_length("topic2") >= 20) & (F.octet_length("topic3") >= 20) & (F.octet_length("data") > 0))
            .select("chain", "tx_hash", "log_index", "block_time", topic_address("topic2").alias("from"), topic_address("topic3").alias("to"),
                    F.hex("data").rlike("[1-9A-F]").alias("paid"))
            .where((F.col("from") != F.col("to")) & (F.col("from") != F.lit(ZERO_ADDRESS)) & (F.col("to") != F.lit(ZERO_ADDRESS))).distinct())


def lookalike_addresses(transfers: DataFrame, digits: int = 4) -> DataFrame:
    """Each wallet's contacts with the addresses that look like them and turned up later.

    ``transfers`` has one row per transfer, as ``paid_transfers`` gives them.
    A contact is an address that the wallet paid.  Its look-alike has the same
    first and last ``digits`` hex digits and first appears, in either
    direction, after the wallet first paid the contact.  Returns ``chain``,
    ``wallet``, ``contact``, ``lookalike``, ``seen_at`` (its first transfer
    with the wallet) and ``n_paid`` (how often the wallet has paid it).

    Transfers are first folded to one row per sender and recipient, so however
    busy an address is, only partners with equal digits are compared.
    """
    pairs = transfers.where("`from` IS NOT NULL AND `to` IS NOT NULL AND chain IS NOT NULL").groupBy("chain", "from", "to").agg(
        F.min("block_time").alias("seen_at"), F.min(F.when(F.col("paid"), F.col("block_time"))).alias("paid_at"), F.count_if("paid").alias("n_paid"))
    sides = pairs.select("chain", F.inline(F.array(
        F.struct(F.col("from").alias("wallet"), F.col("to").alias("partner"), "seen_at", "paid_at", "n_paid"),
        F.struct(F.col("to").alias("wallet"), F.col("from").alias("partner"), "seen_at", F.lit(None).alias("paid_at"), F.lit(0).alias("n_paid")))))
    text = F.hex("partner")
    alike = ("chain", "wallet", "digits")
    contact = F.when(F.col("paid_at").isNotNull(), F.struct(F.col("partner").alias("contact"), F.col("paid_at").alias("known_at")))
    # Dealt by wallet and digits, both directions of a pair meet with all partners that look alike.
    partners = (sides.withColumn("digits", F.concat(F.left(text, F.lit(digits)), F.right(text, F.lit(digits)))).repartition(*alike)
                .groupBy(*alike, "partner").agg(F.min("seen_at").alias("seen_at"), F.sum("n_paid").alias("n_paid"), F.min(contact).alias("contact")))
    return (partners.withColumn("contacts", F.collect_list("contact").over(Window.partitionBy(*alike)))
            .select("chain", "wallet", F.col("partner").alias("lookalike"), "seen_at", "n_paid", F.inline("contacts"))
            .where("lookalike != contact AND seen_at > known_at")
            .select("chain", "wallet", "contact", "lookalike", "seen_at", "n_paid"))
