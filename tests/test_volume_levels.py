"""Level changes against a search through every split.

All series are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from ledgerframe.operators.volume_levels import best_cuts, volume_level_changes


def searched(x: np.ndarray) -> tuple[int, ...]:
    penalty = 2 * np.log(len(x)) * np.mean(np.diff(x) ** 2) / 2 if len(x) > 1 else 0.0
    splits = [c for k in range(len(x)) for c in combinations(range(1, len(x)), k)]
    totals = [sum(((run - run.mean()) ** 2).sum() for run in np.split(x, list(c))) + penalty * len(c) for c in splits]
    return next(c for c, total in zip(splits, totals) if total <= min(totals) + 1e-9)


@pytest.mark.parametrize("seed", range(25))
def test_short_series(seed):
    rng = random.Random(seed)
    x = np.array([rng.choice([0.0, 1.0, 6.0]) if seed % 2 else rng.gauss(4 * (i > 5), 1) for i in range(rng.randint(1, 11))])
    assert best_cuts(x) == searched(x)


def test_quiet_days_count_and_tokens_are_apart(spark):
    start = dt.date(2024, 5, 1)
    loud = [0, 1, 2, 3, 20, 21, 22, 23]
    rows = [("c", b"t", start + dt.timedelta(days=d), 1000.0) for d in loud]
    rows.append(("c", b"s", start, 5.0))
    rows += [("d", b"t", start + dt.timedelta(days=d), 7.0) for d in range(9)]
    daily = spark.createDataFrame(rows, "chain string, contract_address binary, day date, volume double")
    got = sorted((r.chain, r.day, r.volume_before, r.volume_after) for r in volume_level_changes(daily).collect())
    assert got == [("c", dt.date(2024, 5, 5), 1000.0, 0.0), ("c", dt.date(2024, 5, 21), 0.0, 1000.0)]
    assert volume_level_changes(daily.limit(0)).count() == 0
