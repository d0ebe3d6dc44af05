"""Resampled sums against plain resampling, on small made-up lots."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from gavel.operators.resampling import block_draws, resampled_sums, uplift_confidence
from tests.conftest import dec

COLUMNS = "house_id long, lot_id long, month string, uplift_eur decimal(18,4)"


def test_blocks_share_all_draws():
    # Four blocks in two halves, one of them empty.
    paths = {0: [100, 30, 10], 1: [100, 30, 20], 2: [100, 70, 70]}
    draws = {b: block_draws(-7, b, sizes, 4000) for b, sizes in paths.items()}
    assert (sum(draws.values()) == 100).all()
    for block, sizes in paths.items():
        share = sizes[-1] / 100
        assert draws[block].mean() == pytest.approx(100 * share, abs=0.4)
        assert draws[block].var() == pytest.approx(100 * share * (1 - share), rel=0.12)


@pytest.mark.parametrize("block_lots", [1 << 15, 16])
def test_interval_is_that_of_plain_resampling(spark, block_lots):
    r = np.random.default_rng(4)
    # One lot brings much more than all others, so the sums are far from a bell curve.
    values = [9000.0, *np.round(r.exponential(20, 299), 4)]
    rows = [(1, k, "2025-03", dec(v)) for k, v in enumerate(values)]
    rows += [(1, 900, "2025-06", dec(10**6)), (1, 901, "2025-03", None)]
    rows += [(2, 5, "2025-01", dec("-3.5"))]
    rows += [(3, k, "2025-01", Decimal(10) ** 13) for k in range(3)]
    rows += [(4, 1, "2025-07", dec(1)), (None, 1, "2025-01", dec(1))]
    lots = spark.createDataFrame(rows, COLUMNS).repartition(3)
    got = {x["house_id"]: x for x in uplift_confidence(lots, block_lots=block_lots).collect()}
    assert set(got) == {1, 2, 3}
    plain = np.array([r.choice(values, len(values)).sum() for _ in range(20000)])
    one = got[1]
    assert one["lots"] == 300 and one["uplift_eur_total"] == sum(dec(v) for v in values)
    low, high = float(one["low"]), float(one["high"])
    assert (plain < low).mean() <= 0.04 and (plain <= low).mean() >= 0.01
    assert (plain > high).mean() <= 0.04 and (plain >= high).mean() >= 0.01
    assert one["house_tier"] == "Mid" and one["tier_share"] == pytest.approx(((plain >= 10000) & (plain < 100000)).mean(), abs=0.05)
    assert tuple(got[2])[1:] == (1, dec("-3.5"), dec("-3.5"), dec("-3.5"), "Low", 1.0)
    assert got[3]["low"] == got[3]["high"] == 3 * Decimal(10) ** 13
    assert uplift_confidence(lots.limit(0)).count() == 0


def test_same_sums_for_other_partitions(spark):
    lots = spark.createDataFrame([(1, k, "2025-03", dec(k)) for k in range(50)], COLUMNS)
    sums = lambda rows: sorted(map(tuple, resampled_sums(rows, "uplift_eur", 20, 8).collect()))
    assert sums(lots) == sums(lots.repartition(5))
