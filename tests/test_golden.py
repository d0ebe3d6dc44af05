"""A small auction worked through by hand, from raw rows to the funnel and fees.

Two houses; all auctions and bids on 2025-03-10. FX: SEK 0.1, EUR 1. House 1
is Hybrid (2 %, minimum 500 SEK), house 2 Fixed (100 EUR). The catalog is
empty. The bidders, sessions and amounts are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from conftest import dec, frames, ts
from gavel.plans.pipeline import Pipeline
from gavel.sources.tables import RawTables

DAY = "2025-03-10"
URL1 = "https://h1.example/lot/"


def _event(lot, amount, time, source, session):
    return ("shop1", f"{URL1}{lot}", "bid", "placed", f"Item {lot}", str(amount), "SEK", source, session,
            ts(f"{DAY} {time}"), ts(f"{DAY} {time}"))


@pytest.fixture(scope="module")
def pipeline(spark):
    houses = [(1, "House One", True, "shop1", "https://h1.example", "SEK"),
              (2, "House Two", True, None, "https://h2.example", "EUR")]
    fx = [("SEK", dec("0.1")), ("EUR", dec("1"))]
    pricing = [(1, "Hybrid", dec("0.02"), dec(500), None, "SEK", None),
               (2, "Fixed", None, None, dec(100), "EUR", None)]
    auctions = [(1, 1, ts(f"{DAY} 08:00:00"), ts(f"{DAY} 20:00:00")),
                (2, 1, ts(f"{DAY} 08:00:00"), ts(f"{DAY} 20:00:00"))]
    inventory = [(1, lot, 1, "Art", ts(f"{DAY} 20:00:00")) for lot in (10, 11, 12, 13, 14)]
    inventory += [(2, 10, 1, "Art", ts(f"{DAY} 20:00:00"))]
    # hammer, winning bid, winner, premium % (20 % everywhere), commission
    wins = [(1, 10, dec(500), 104, 2, dec(20), dec(50)),
            (1, 11, dec(1000), 203, 3, dec(20), dec(100)),
            (1, 12, dec(300), 301, 2, dec(20), dec(30)),
            (2, 10, dec(2000), 901, 9, dec(20), dec(200))]
    audit = [(1, 10, dec(100), ts(f"{DAY} 10:00:00")), (1, 11, dec(200), ts(f"{DAY} 11:00:00")),
             (1, 12, dec(250), ts(f"{DAY} 09:00:00"))]
    ledger = [(1, 101, 10, 1, dec(100), ts(f"{DAY} 10:00:01.900000"), "manual"),
              (1, 102, 10, 2, dec(200), ts(f"{DAY} 10:01:05"), "manual"),
              (1, 103, 10, 1, dec(300), ts(f"{DAY} 10:02:00"), "manual"),
              (1, 104, 10, 2, dec(500), ts(f"{DAY} 10:03:00"), "manual"),
              (1, 201, 11, 2, dec(200), ts(f"{DAY} 11:00:00"), "manual"),
              (1, 202, 11, 1, dec(400), ts(f"{DAY} 11:01:00"), "manual"),
              (1, 203, 11, 3, dec(1000), ts(f"{DAY} 11:02:00"), "manual")]
    events = [_event(10, 100, "10:00:00", "other", 1),
              _event(10, 200, "10:01:00", "aggregator", 2),
              _event(10, 200, "10:01:30", "other", 3),
              _event(10, 300, "10:02:00", "other", 1),
              _event(10, 500, "10:03:00", "other", 2),
              _event(11, 200, "11:00:00", "aggregator", 2),
              _event(11, 400, "11:01:00", "other", 1),
              _event(13, 700, "12:00:00", "other", 4)]
    events += [("shop1", None, "registration", "completed", None, None, None, src, 50 + i,
                ts("2025-03-05 12:00:00"), ts("2025-03-05 12:00:00"))
               for i, src in enumerate(["aggregator", "aggregator", "other"])]
    clicks = [("shop1", f"{URL1}10", ts(f"2025-03-0{1 + i % 9} 09:00:00"), 100 + i) for i in range(10)]
    clicks += [("shop1", f"{URL1}10", ts(f"2025-06-0{1 + i} 09:00:00"), 200 + i) for i in range(5)]
    raw = RawTables.from_frames(spark, **frames(
        spark, houses=houses, fx_rates=fx, pricing=pricing, auctions=auctions, inventory=inventory,
        lot_wins=wins, bid_audit=audit, entered_bids=ledger, tracking_events=events, click_events=clicks,
    ))
    return Pipeline(spark, raw)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_matching_and_placeholders(pipeline):
    got = _rows(pipeline.attributed_bids, "house_id", "lot_id", "amount", "match_type", "user_id")
    assert got == [
        (1, 10, Decimal("100.0000"), "strict", "1"),
        (1, 10, Decimal("200.0000"), "relaxed", "2"),
        (1, 10, Decimal("300.0000"), "strict", "1"),
        (1, 10, Decimal("500.0000"), "strict", "2"),
        (1, 11, Decimal("200.0000"), "strict", "2"),
        (1, 11, Decimal("400.0000"), "strict", "1"),
        (1, 12, Decimal("300.0000"), "winning", "2"),
        (1, 13, Decimal("700.0000"), "unmatched", None),
        (2, 10, Decimal("2000.0000"), "winning", "9"),
    ]


def test_attribution(pipeline):
    got = {(r["house_id"], r["lot_id"], r["amount"]): (r["source"], r["attributed_source"], r["currency"])
           for r in pipeline.attributed_bids.collect()}
    assert got[(1, 10, Decimal("500.0000"))] == ("other", "aggregator", "SEK")  # first touch
    assert got[(1, 12, Decimal("300.0000"))] == ("aggregator", "aggregator", "SEK")  # user 2 votes 2 to 1
    assert got[(2, 10, Decimal("2000.0000"))] == (None, None, "SEK")  # default currency


def test_settled_bids(pipeline):
    settled = pipeline.settled_bids
    assert settled.count() == 9
    wins = _rows(settled.where("outcome = 'win'"), "house_id", "lot_id", "match_type", "amount", "attributed_source")
    assert wins == [
        (1, 10, "strict", Decimal("500.0000"), "aggregator"),
        (1, 11, "synthetic", Decimal("1000.0000"), "other"),
        (1, 12, "winning", Decimal("300.0000"), "aggregator"),
        (2, 10, "winning", Decimal("2000.0000"), None),
    ]
    lot10 = settled.where("house_id = 1 and lot_id = 10 and outcome = 'win'").first()
    assert lot10["total_commission"] == Decimal("150.0000")
    assert lot10["house_commission"] == Decimal("7.50")
    assert lot10["total_commission_eur"] == Decimal("15.0000")


def test_tiers(pipeline):
    t = pipeline.thresholds.first()
    assert (t["p50"], t["p80"]) == (Decimal("100.0000"), Decimal("200.0000"))
    got = _rows(pipeline.lot_tiers, "house_id", "lot_id", "lot_price", "price_tier", "tier_range")
    assert got == [
        (1, 10, Decimal("50.0000"), "Low", "30 - 100"),
        (1, 11, Decimal("100.0000"), "Mid", "100 - 200"),
        (1, 12, Decimal("30.0000"), "Low", "30 - 100"),
        (1, 13, Decimal("700.0000"), "High", "200 - 700"),
        (2, 10, Decimal("200.0000"), "High", "200 - 700"),
    ]


def test_uplift(pipeline):
    got = _rows(pipeline.lot_uplift, "house_id", "lot_id", "winner_source", "baseline", "uplift", "uplift_eur", "method")
    assert got == [
        (1, 10, "aggregator", Decimal("100.0000"), Decimal("400.0000"), Decimal("40.0000"), "earlier_lower_bid"),
        (1, 11, "other", Decimal("200.0000"), Decimal("0.0000"), Decimal("0.0000"), "focal_first"),
        (1, 12, "aggregator", Decimal("250.0000"), Decimal("50.0000"), Decimal("5.0000"), "focal_first"),
        (2, 10, None, Decimal("2000.0000"), None, None, "no_focal_bid"),
    ]


def test_funnel(pipeline):
    wide = pipeline.funnel_wide
    assert wide.count() == 9
    assert pipeline.funnel_long.count() == 171
    cols = ["clicks", "lots_with_bids", "registered", "bidders", "bids", "underbidders", "winners",
            "winning_lots", "winning_value", "uplift"]
    got = {(r["house_id"], r["source"]): tuple(r[c] for c in cols) for r in wide.collect()}
    assert got[("1", "aggregator")] == (10, 4, 2, 1, 4, 0, 1, 2, Decimal("800.0000"), Decimal("450.0000"))
    assert got[("1", "other")] == (10, 4, 1, 1, 4, 1, 1, 1, Decimal("1000.0000"), Decimal("0.0000"))
    assert got[("1", "Total")] == (10, 4, 3, 2, 8, 1, 2, 3, Decimal("1800.0000"), Decimal("450.0000"))
    assert got[("2", "uncertain")] == (0, 1, 0, 1, 1, 0, 1, 1, Decimal("2000.0000"), Decimal("0.0000"))
    assert got[("Total", "Total")] == (20, 9, 3, 3, 9, 1, 3, 4, Decimal("3800.0000"), Decimal("450.0000"))

    report = {(r["house_id"], r["source"], r["metric"]): r for r in pipeline.funnel_report.collect()}
    assert report[("1", "aggregator", "registered")]["share_of_total"] == 0.6667
    assert report[("1", "aggregator", "registered")]["per_click"] == 0.2
    assert report[("1", "aggregator", "winning_value")]["share_of_total"] == 0.4444


def test_monthly_fees(pipeline):
    fees = pipeline.monthly_fees.collect()
    assert len(fees) == 24
    by = {(r["house_id"], r["month"]): r for r in fees}
    assert all(by[(1, f"2025-{m:02d}")]["fee_eur"] == Decimal("50.00") for m in range(1, 13))
    assert all(by[(2, f"2025-{m:02d}")]["fee_eur"] == Decimal("100.00") for m in range(1, 13))
    assert by[(1, "2025-03")]["turnover_eur"] == Decimal("180.0000")
    assert by[(1, "2025-06")]["clicks"] == 0
    assert {r["house_tier"] for r in fees} == {"Low"}
