"""Days on which a series moved to a new level.

A series is cut into runs so that the squared distances from each run's mean
plus a penalty for every cut are as small as possible.  All splits are
considered: the best split of the first days is extended day by day, which
takes time with the square of the number of days.  Spark deals the series to
tasks; one series has one row per day, however many transfers lie behind it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Totals that differ by less than this part of the whole series' spread are equal.
ROUNDING = 1e-10


def best_cuts(x: np.ndarray) -> tuple[int, ...]:
    """First places of all runs but the first, in the split of ``x`` with the smallest total.

    A cut costs ``2 ln(len(x))`` times half the mean squared difference of
    neighbours.  Of equal totals the fewest cuts count, then the earliest.
    """
    n = len(x)
    if n < 2:
        return ()
    penalty = np.log(n) * np.mean(np.diff(x) ** 2)
    x = x - x.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (x, x * x))
    slack = ROUNDING * squares[-1]
    totals, cuts = np.zeros(n + 1), [()]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / (end - start)
        total = totals[:end] + spread + np.where(start > 0, penalty, 0.0)
        equal = np.flatnonzero(total <= total.min() + slack)
        options = [cuts[i] + ((int(i),) if i else ()) for i in equal]
        cuts.append(min(options, key=lambda c: (len(c), c)))
        totals[end] = total.min()
    return cuts[n]


def volume_level_changes(daily: DataFrame) -> DataFrame:
    """Every change of level in the daily volumes ``(chain, contract_address, day, volume)`` of each token.

    Days between a token's first and last without a row count as 0, and levels
    are compared by ``ln(1 + volume)``.  Returns ``chain``,
    ``contract_address``, ``day`` (the first of the new level) and the mean
    daily volume of the runs before and after it.
    """
    def changes(rows: pd.DataFrame) -> pd.DataFrame:
        days = pd.to_datetime(rows["day"])
        volume = pd.Series(rows["volume"].to_numpy(), days).groupby(level=0).sum().asfreq("D", fill_value=0.0)
        cuts = list(best_cuts(np.log1p(volume.to_numpy())))
        means = [run.mean() for run in np.split(volume.to_numpy(), cuts)]
        return pd.DataFrame({"chain": rows["chain"].iat[0], "contract_address": rows["contract_address"].iat[0],
                             "day": volume.index[cuts].date, "volume_before": means[:-1], "volume_after": means[1:]})

    schema = "chain string, contract_address binary, day date, volume_before double, volume_after double"
    series = daily.where(F.col("day").isNotNull()).select("chain", "contract_address", "day", F.coalesce("volume", F.lit(0.0)).alias("volume"))
    return series.groupBy("chain", "contract_address").applyInPandas(changes, schema)
