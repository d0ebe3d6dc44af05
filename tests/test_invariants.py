"""Laws the published tables must satisfy, checked by brute force on sf0.001."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from gavel.operators import audits, ingest, tiers
from gavel.plans.pipeline import Pipeline


@pytest.fixture(scope="module")
def pipeline(spark, data_dir):
    return Pipeline.open(spark, os.path.join(data_dir, "sf0.001"))


def test_matching_keeps_every_tracked_row(pipeline):
    tracked = pipeline.lot_bids.where("url is not null").count()
    assert pipeline.cascade.count() == tracked
    assert pipeline.cascade.where("has_ledger_match <> (match_type in ('strict', 'relaxed'))").count() == 0


def test_one_win_per_lot_at_hammer(pipeline):
    wins = pipeline.settled_bids.where("outcome = 'win'")
    assert wins.groupBy("house_id", "lot_id").count().where("count > 1").count() == 0
    assert wins.where("amount <> hammer_price").count() == 0
    # Every sold lot whose top tracked amount is below its hammer price has a win.
    per_lot = pipeline.settled_bids.groupBy("house_id", "lot_id").agg(
        F.max(F.when(F.col("match_type") != "synthetic", F.col("amount"))).alias("top"),
        F.max("hammer_price").alias("hammer"), F.max((F.col("outcome") == "win").cast("int")).alias("won"),
    )
    assert per_lot.where("top < hammer and won = 0").count() == 0


def test_long_funnel_has_nineteen_rows_per_wide_row(pipeline):
    assert pipeline.funnel_long.count() == 19 * pipeline.funnel_wide.count()
    per_house = pipeline.funnel_wide.where("house_id <> 'Total'")
    totals = per_house.where("source = 'Total'").select("house_id", F.col("bids").alias("total_bids"))
    sums = per_house.where("source <> 'Total'").groupBy("house_id").agg(F.sum("bids").alias("sum_bids"))
    assert totals.join(sums, "house_id").where("total_bids <> sum_bids").count() == 0


def test_catalog_latest_is_unique_and_drawn_from_catalog(pipeline):
    latest = ingest.latest_catalog(*pipeline.catalog_slices)
    assert latest.groupBy("house_id", "lot_ref").count().where("count > 1").count() == 0
    assert latest.exceptAll(pipeline.catalog).count() == 0


def _rank_ok(values, v, q):
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(sorted(values)) if x == v]
    return bool(ranks) and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_approximate_thresholds_within_rank_bound(spark, pipeline):
    approx = tiers.price_thresholds(spark, pipeline.lot_prices, pipeline.settings, exact=False).first()
    values = [r[0] for r in pipeline.lot_prices.where("lot_price is not null").select("lot_price").collect()]
    assert _rank_ok(values, approx["p50"], 0.5) and _rank_ok(values, approx["p80"], 0.8)
    assert approx["min_price"] <= approx["p50"] <= approx["p80"] <= approx["max_price"]


def test_house_quantiles_within_rank_bound(pipeline):
    conversion = audits.eur_conversion(pipeline.raw.lot_wins, pipeline.raw.houses, pipeline.raw.fx_rates)
    by_house = defaultdict(list)
    for r in conversion.where("hammer_eur is not null").collect():
        by_house[r["house_id"]].append(r["hammer_eur"])
    for r in audits.house_price_quantiles(conversion).collect():
        values = by_house[r["house_id"]]
        assert r["lots"] == len(values)
        assert _rank_ok(values, r["p50_eur"], 0.5) and _rank_ok(values, r["p90_eur"], 0.9)


def test_approximate_sessions_within_five_percent(pipeline):
    rows = pipeline.house_map.apply(pipeline.raw.tracking_events.where("session_id is not null")).where(
        "house_id is not null")
    exact = {(r[0], r[1]): r[2] for r in rows.groupBy("house_id", F.date_format("ts", "yyyy-MM")).agg(
        F.count_distinct("session_id")).collect()}
    for r in audits.approx_sessions(pipeline.raw.tracking_events, pipeline.house_map).collect():
        true = exact[(r["house_id"], r["month"])]
        assert math.fabs(r["sessions_estimate"] - true) <= 0.05 * true


def test_plans_stay_in_the_jvm(pipeline):
    """No Python evaluation nodes and no cartesian products in the main reports;
    filters reach the Parquet scans."""
    for df in (pipeline.funnel_report, pipeline.monthly_fees, pipeline.settled_bids, pipeline.lot_uplift):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
    scan = pipeline.raw.tracking_events.where("category = 'bid'").select("value")
    text = scan._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,bid)]" in text
    assert "ReadSchema: struct<category:string,value:string>" in text
