"""Bids are stored by lot, and later steps use that instead of moving them again."""

from __future__ import annotations

import tempfile

import pytest
from conftest import dec, frames, ts

from gavel.operators import matching, winners
from gavel.plans.pipeline import Pipeline
from gavel.sources.sinks import Warehouse
from gavel.sources.tables import RawTables


@pytest.fixture(scope="module")
def pipeline(spark):
    # One sold lot with a tracked bid that the ledger knows.
    end, bid = ts("2025-03-02 20:00:00"), ts("2025-03-02 19:00:00")
    raw = frames(
        spark,
        houses=[(1, "House", True, None, "https://house.example", "EUR")],
        fx_rates=[("EUR", dec(1))],
        auctions=[(1, 5, ts("2025-03-01 00:00:00"), end)],
        inventory=[(1, 10, 5, "Art", end)],
        lot_wins=[(1, 10, dec(200), 8, 3, dec(20), dec(5))],
        entered_bids=[(1, 7, 10, 2, dec(100), bid, "manual")],
        tracking_events=[("1", "https://house.example/lot/10", "bid", "placed", "Chair", "100", "EUR", "other", 4, bid, bid)],
    )
    return Pipeline(spark, RawTables.from_frames(spark, **raw), warehouse=Warehouse(spark, tempfile.mkdtemp(prefix="gavel-lots-") + "/run"))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_settlement_reads_bids_once_and_moves_none(pipeline):
    rates = pipeline.warehouse.publish(pipeline.raw.fx_rates, "rates")
    settled = winners.settled_bids(pipeline.attributed_bids, rates)
    assert plan(settled).count("_attributed_bids[") == 1
    assert "Exchange hashpartitioning" not in plan(settled)
    assert [(r["amount"], r["user_id"], r["match_type"], r["outcome"]) for r in settled.orderBy("amount").collect()] == [
        (dec(100), "2", "strict", "not_win"), (dec(200), "3", "synthetic", "win")]


def test_matching_moves_only_the_ledger(spark, pipeline):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert plan(matching.match_bids(pipeline.lot_bids, pipeline.ledger)).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
