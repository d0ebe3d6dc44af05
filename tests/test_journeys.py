"""Hand-worked wins, cohorts and clustered files."""

from __future__ import annotations

import pytest
from conftest import dec, ts
from pyspark.sql import functions as F

from gavel.operators import exposure, journeys
from gavel.operators.tracking import HouseMap
from gavel.sources.sinks import Warehouse, file_layout

TOUCH = "house_id bigint, lot_id bigint, user_id string, source string, ts timestamp, amount decimal(18,4)"
WIN = "house_id bigint, lot_id bigint, user_id string, month string, ts timestamp, amount decimal(18,4), attributed_source string, hammer_price_eur decimal(18,4), outcome string"


def win(lot, user, source, eur, month="2025-03"):
    return (1, lot, user, month, ts("2025-03-10 12:00:00"), dec(eur), source, dec(eur), "win")


def test_each_model_gives_out_one_credit_for_a_win(spark):
    touches = [
        (1, 10, "u", "aggregator", ts("2025-03-01 10:00:00"), dec(5)),   # First touch, on another lot.
        (1, 20, "u", "other", ts("2025-03-09 10:00:00"), dec(7)),
        (1, 20, "u", "other", ts("2025-03-11 10:00:00"), dec(9)),        # On the won lot, after its end: counts.
        (1, 10, "u", "aggregator", ts("2025-03-12 10:00:00"), dec(11)),  # On another lot after the end: does not.
        (2, 20, "u", "aggregator", ts("2025-03-01 10:00:00"), dec(5)),   # Another house.
        (1, 20, "v", None, ts("2025-03-01 10:00:00"), dec(5)),
    ]
    settled = spark.createDataFrame([win(20, "u", "aggregator", 90), win(30, "v", None, 10), win(40, None, "other", 1)], WIN)
    lots = spark.createDataFrame([(1, lot, ts("2025-03-10 12:00:00")) for lot in (10, 20, 30, 40)], "house_id bigint, lot_id bigint, lot_end_ts timestamp")
    got = {(r["model"], r["source"]): (round(r["lots"], 6), round(r["hammer_eur"], 6))
           for r in journeys.compare_models(settled, spark.createDataFrame(touches, TOUCH), lots).collect()}
    assert got == {
        ("first", "aggregator"): (1, 90), ("first", "uncertain"): (2, 11),
        ("last", "other"): (1, 90), ("last", "uncertain"): (2, 11),
        ("linear", "aggregator"): (0.333333, 30), ("linear", "other"): (0.666667, 60), ("linear", "uncertain"): (2, 11),
        ("published", "aggregator"): (1, 90), ("published", "uncertain"): (1, 10), ("published", "other"): (1, 1),
    }


def test_copies_of_a_bid_do_not_change_cohorts(spark):
    bids = [(1, 5, "u", "2025-01", ts("2025-01-03 00:00:00"), dec(5), "other", None, None), (1, 5, "u", "2025-01", ts("2025-01-02 00:00:00"), dec(5), None, None, None),
            (1, 6, "w", "2025-01", None, dec(1), "aggregator", None, None), (1, 5, "u", "2025-03", ts("2025-03-03 00:00:00"), dec(5), "other", None, None)]
    settled = spark.createDataFrame([win(20, "u", "other", 90), win(21, "u", "other", 10)], WIN)
    for rows in (bids, bids * 3):
        got = sorted(map(tuple, journeys.cohort_value(spark.createDataFrame(rows, WIN), settled).collect()))
        assert got == [(1, "2025-01", "aggregator", 0, 1, 0, 0, dec(0)), (1, "2025-01", "uncertain", 0, 1, 0, 0, dec(0)), (1, "2025-01", "uncertain", 2, 1, 1, 2, dec(100))]


def test_a_source_adds_what_no_other_would_have_bid(spark):
    bids = [(1, 1, "a", 10), (1, 1, "b", 7), (1, 1, "a", 99), (1, 2, "a", 5), (1, 2, "b", 5), (1, 3, "b", 4), (1, 4, "b", 4)]
    ledger = spark.createDataFrame([(h, l, s, dec(x)) for h, l, s, x in bids], "house_id bigint, lot_id bigint, attributed_source string, amount decimal(18,4)")
    lots = spark.createDataFrame([(1, 1, dec(10)), (1, 2, dec(5)), (1, 3, dec(4)), (1, 4, None)], "house_id bigint, lot_id bigint, hammer_price decimal(18,4)")
    houses = spark.createDataFrame([(1, "SEK")], "house_id bigint, currency string")
    rates = spark.createDataFrame([("SEK", dec("0.5"))], "currency string, eur_rate decimal(12,8)")
    got = sorted(map(tuple, journeys.price_without_source(ledger, lots, houses, rates).collect()))
    assert got == [(1, "a", 2, 1, 0, dec("1.5"), dec("7.5")), (1, "b", 3, 1, 1, dec(2), dec("9.5"))]


@pytest.fixture
def houses(spark):
    return HouseMap.from_houses(spark.createDataFrame([(1, "h", "https://h/"), (2, None, "https://g/")], "house_id bigint, program_alias string, site_url string"))


def test_a_title_counts_if_it_names_one_lot(spark, houses):
    listings = [(1, "Clock", "7", "https://h/lot/7"), (2, "Clock", "8?x", "https://h/lot/8/?x"), (3, " CLOCK ", "", "https://h/"), (4, "Vase", "vase", "https://h/vase"), (5, "Bowl", "007", "https://h/bowl")]
    catalog = spark.createDataFrame([(i, t, ref, url, 1, None) for i, t, ref, url in listings], "listing_id bigint, title string, lot_ref string, url string, house_id bigint, updated timestamp")
    inventory = spark.createDataFrame([(1, 7), (1, 8), (1, 9)], "house_id bigint, lot_id bigint")
    events = [("h", "https://h/lot/9", "clock")] * 3 + [("h", "https://h/lot/7", "Vase"), ("h", "https://h/lot/8/", "vase"), ("h", "https://h/lot/99", "Bowl")]
    found = exposure.link_listings(catalog, inventory, spark.createDataFrame(events, "program_id string, url string, label string"), houses)
    assert {r["listing_id"]: (r["lot_id"], r["link_method"]) for r in found.collect()} == {
        1: (7, "exact"), 2: (8, "url"), 3: (9, "title"), 4: (None, "none"), 5: (None, "none")}


def test_outages_lie_between_events_with_bids(spark, houses):
    events = spark.createDataFrame([("h", None, ts(t)) for t in ("2025-01-01 05:00:00", "2025-01-03 06:00:00", "2025-01-03 06:00:00", "2025-01-04 05:00:00")], "program_id string, url string, ts timestamp")
    ledger = spark.createDataFrame([(1, 4, u, ts(t)) for u, t in ((1, "2025-01-02 05:00:00"), (1, "2025-01-03 05:59:59"), (2, "2025-01-03 06:00:00"), (3, "2025-01-03 20:00:00"))] + [(2, 9, 1, ts("2025-06-01 00:00:00"))],
                                   "house_id bigint, lot_id bigint, user_id bigint, bid_ts timestamp")
    known = spark.createDataFrame([(1,), (2,)], "house_id bigint")
    got = {r["house_id"]: tuple(r)[1:] for r in exposure.tracking_outages(events, ledger, known, houses).select("house_id", F.date_format("outage_start", "yyyy-MM-dd HH"), F.date_format("outage_end", "yyyy-MM-dd HH"), "missed_bids", "missed_bidders", "missed_lots").collect()}
    assert got == {1: ("2025-01-01 05", "2025-01-03 06", 2, 1, 1), 2: ("2025-01-01 00", "2026-01-01 00", 1, 1, 1)}


def test_a_lookup_opens_few_files(spark, tmp_path):
    rows = spark.range(20_000).select((F.col("id") * 7919 % 1000).alias("lot"), F.when(F.col("id") > 50, F.col("id") % 3).alias("house")).repartition(6)
    table = Warehouse(spark, str(tmp_path / "run")).publish_clustered(rows, "lookup_test", ["lot", "house"])
    layout = file_layout(table, "lot").first()
    assert (layout["row_count"], layout["key_count"]) == (20_000, 1000) and layout["files"] >= 8
    assert layout["file_hits"] <= layout["key_count"] + layout["files"] - 1
    files = table.groupBy(F.col("_metadata.file_path")).agg(F.min("lot").alias("low"), F.max("lot").alias("high"), F.count("*").alias("n")).collect()
    assert sum(f["low"] <= 421 <= f["high"] for f in files) <= 2 and max(f["n"] for f in files) < 10_000
    assert spark.table("gavel_lookup_test").where("lot = 421").count() == 20
