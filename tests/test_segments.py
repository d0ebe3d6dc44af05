"""Segment totals and exact medians against plain Python, on small made-up lots."""

from __future__ import annotations

import random
from collections import defaultdict
from statistics import median

import pytest

from gavel.operators.segments import exact_medians, segment_influence
from tests.conftest import dec


@pytest.fixture
def many_ranges(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_medians_of_groups_over_several_ranges(spark, many_ranges):
    r = random.Random(1)
    # One group holds most rows, another mostly one value, and one has no values.
    rows = [("hot", r.random()) for _ in range(400)] + [(None, r.choice([1.0, 1.0, 1.0, 2.0, None])) for _ in range(101)]
    rows += [("pair", 1.0), ("pair", 4.0), ("one", 7.0), ("none", None)]
    want = defaultdict(list)
    for key, value in rows:
        if value is not None:
            want[key].append(value)
    docs = spark.createDataFrame(rows, "g string, v double")
    got = {x["g"]: x["median"] for x in exact_medians(docs, ["g"], "v").collect()}
    assert got == pytest.approx({k: median(v) for k, v in want.items()})
    assert exact_medians(docs.limit(0), ["g"], "v").count() == 0


def test_totals_come_from_the_lots(spark):
    uplift = spark.createDataFrame([
        (1, 1, "2025-03", dec(10), dec(10), dec(5), 1, 1, dec(2), "Low"),
        (1, 2, "2025-03", dec(90), dec(90), dec(30), 1, 0, None, "High"),
        (2, 1, "2025-04", dec(8), None, dec(1), 1, 0, dec(1), "Low"),
        (2, 2, "2025-04", dec(6), dec(6), dec(0), 0, 0, None, "Low"),
        (2, 3, "2025-06", dec(6), dec(6), dec(1), 1, 1, dec(9), "Low"),
    ], "house_id long, lot_id long, month string, hammer_price decimal(18,4), hammer_price_eur decimal(18,4), opening_price decimal(18,4),"
       " has_focal_bid int, is_focal_win int, uplift_eur decimal(18,4), price_tier string")
    lots = spark.createDataFrame([(1, 1, " Art"), (1, 2, "ART "), (2, 1, ""), (2, 2, None), (2, 3, "art")], "house_id long, lot_id long, house_category string")
    out = segment_influence(uplift, lots)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in out.collect()}
    assert got["Total", "Total", "Total"] == (4, 3, 1, dec(106), dec(100), dec(10), dec(3), 3.0, None)
    assert got["1", "art", "Total"] == (2, 2, 1, dec(100), dec(100), dec(10), dec(2), 2.5, None)
    assert got["2", "unknown", "Low"] == (2, 1, 0, dec(6), dec(0), dec(0), dec(1), 8.0, None)
    assert segment_influence(uplift.limit(0), lots).count() == 0
