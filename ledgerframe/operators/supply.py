"""Checking tokens' books with amounts of any size.

An amount is the whole data field of a transfer as one unsigned integer, which
can be far beyond 38 digits.  It is therefore split into limbs of 56 bits that
are summed on their own, as ordinary aggregations.  Only the few limb sums of
an address or a token are put together again, as Python integers.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from ledgerframe.functions.codec import topic_address
from ledgerframe.operators.transfers import TRANSFER_SIGNATURE

#: Hexadecimal digits and bits of a limb.
DIGITS, BITS = 14, 56


def _total(limbs) -> int:
    return sum(int(limb["total"]) << (BITS * limb["at"]) for limb in limbs)


@F.pandas_udf(IntegerType())
def _sign(limbs: pd.Series) -> pd.Series:
    totals = map(_total, limbs)
    return pd.Series([(t > 0) - (t < 0) for t in totals], dtype="int32")


@F.pandas_udf(StringType())
def _text(limbs: pd.Series) -> pd.Series:
    sys.set_int_max_str_digits(0)  # data fields have no greatest length
    return pd.Series([str(_total(part if part is not None else ())) for part in limbs], dtype="object")


def _limbs(data: str) -> Column:
    """(``at``, ``limb``) of every limb that isn't zero, and of the lowest in any case."""
    padded = F.lpad(F.hex(data), F.ceil(F.octet_length(data) * 2 / DIGITS).cast("int") * DIGITS, "0")
    count = F.ceil(F.octet_length(data) * 2 / DIGITS).cast("int")
    every = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.struct(
        i.alias("at"), F.conv(F.substr(padded, (count - 1 - i) * DIGITS + 1, F.lit(DIGITS)), 16, 10).cast("decimal(20,0)").alias("limb")))
    return F.filter(every, lambda x: (x["at"] == 0) | (x["limb"] != 0))


def supply_audit(logs: DataFrame) -> DataFrame:
    """Minted, burned and remaining supply of every token against the balances of its holders.

    The zero address mints and burns and holds nothing.  ``held`` sums the
    positive balances and ``overdrawn`` the negative ones, so ``supply`` is
    always their sum.  Totals are decimal text.  Repeated events count once;
    an event without data or with a topic too short for an address is no transfer.
    """
    events = (logs.where((F.col("topic1") == F.lit(bytes(TRANSFER_SIGNATURE))) & (F.octet_length("topic2") >= 20)
                         & (F.octet_length("topic3") >= 20) & (F.octet_length("data") > 0))
              .select("chain", "tx_hash", "log_index", "contract_address", topic_address("topic2").alias("s"),
                      topic_address("topic3").alias("r"), "data").distinct())
    zero = F.lit(bytes(20))

    def leg(side: str, role: str, sign: int) -> Column:
        return F.struct(F.col(side).alias("address"), F.when(F.col(side) == zero, F.lit(role)).alias("role"),
                        F.when(F.col(side) == zero, 1).otherwise(sign).alias("sign"))

    parts = (events.select("chain", "contract_address", "s", "r", F.inline(_limbs("data")))
             .select("chain", "contract_address", "at", "limb", F.inline(F.array(leg("s", "minted", -1), leg("r", "burned", 1)))))
    sums = (parts.groupBy("chain", "contract_address", "address", "role", "at")
            .agg(F.sum(F.col("limb") * F.col("sign")).cast("decimal(38,0)").alias("total"))
            .groupBy("chain", "contract_address", "address", "role")
            .agg(F.collect_list(F.struct("at", "total")).alias("limbs"))
            .withColumn("sign", _sign("limbs")))
    role = F.coalesce("role", F.when(F.col("sign") > 0, "held").when(F.col("sign") < 0, "overdrawn").otherwise("even"))
    # The lowest limb of each address counts it.
    totals = (sums.select("chain", "contract_address", role.alias("role"), F.inline("limbs"))
              .groupBy("chain", "contract_address", "role", "at")
              .agg(F.sum("total").cast("decimal(38,0)").alias("total"), F.count(F.lit(1)).alias("n")))

    def limbs(*roles: tuple[str, int]) -> Column:
        signed = F.coalesce(*[F.when(F.col("role") == name, F.col("total") * sign) for name, sign in roles])
        return F.collect_list(F.when(F.col("role").isin(*[name for name, _ in roles]),
                                     F.struct("at", signed.cast("decimal(38,0)").alias("total"))))

    def count(name: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("role") == name) & (F.col("at") == 0), F.col("n"))), F.lit(0))

    audit = totals.groupBy("chain", "contract_address").agg(
        limbs(("minted", 1)).alias("minted"), limbs(("burned", 1)).alias("burned"), limbs(("minted", 1), ("burned", -1)).alias("supply"),
        count("held").alias("n_holders"), limbs(("held", 1)).alias("held"),
        count("overdrawn").alias("n_overdrawn"), limbs(("overdrawn", 1)).alias("overdrawn"))
    return audit.select("chain", "contract_address", *[_text(c).alias(c) for c in ("minted", "burned", "supply")],
                        "n_holders", _text("held").alias("held"), "n_overdrawn", _text("overdrawn").alias("overdrawn"))
