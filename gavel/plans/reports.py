"""Runnable reports: each takes a session and the folder of input tables.

Every function builds a fresh ``Pipeline`` over the Parquet inputs in
``input_dir`` (publishing its intermediate tables into a new run folder under
the session's checkpoint root) and returns the requested table as a
DataFrame. These are the entry points a scheduler or notebook calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import audits, exposure, ingest, journeys, matching, resampling, segments, tiers, tracking, uplift
from gavel.plans.pipeline import Pipeline
from gavel.settings import DEFAULT, Settings


def _p(spark: SparkSession, input_dir: str, settings: Settings = DEFAULT) -> Pipeline:
    return Pipeline.open(spark, input_dir, settings)


# -- extracts ----------------------------------------------------------------
def lot_results_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).lots


def opening_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return ingest.opening_prices(p.raw.lot_wins, p.raw.bid_audit)


def ledger_bids_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).ledger


def catalog_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).catalog


def catalog_latest_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).latest_catalog


# -- tracking ----------------------------------------------------------------
def canonical_house_map(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return tracking.canonical_house_map(p.raw.tracking_events, p.house_map)


def tracked_bids_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).tracked_bids


def lot_id_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return tracking.lot_id_backfill(p.mapped_bids)


def bid_value_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    return tracking.bid_value_parse(_p(spark, input_dir).raw.tracking_events)


def currency_override(spark: SparkSession, input_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Tracked bids per house and currency after the configured overrides."""
    p = _p(spark, input_dir, settings.with_(currency_overrides={}))
    bids = tracking.backfill_lot_id(tracking.bid_events(p.raw.tracking_events, p.house_map, p.settings))
    return tracking.currency_counts(tracking.override_currency(bids, settings.currency_overrides))


def monthly_clicks(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).clicks


def registrations_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).registrations


# -- cleaning and matching ------------------------------------------------------
def clean_tracked_bids(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).clean_bids


def lot_bids(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).lot_bids


def strict_bid_match(spark: SparkSession, input_dir: str) -> DataFrame:
    return matching.strict_matches(_p(spark, input_dir).cascade)


def nearest_bid_match(spark: SparkSession, input_dir: str) -> DataFrame:
    return matching.nearest_matches(_p(spark, input_dir).cascade)


def bid_match_cascade(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).cascade.select(
        "house_id", "lot_id", "month", "amount", "currency", "source", "session_id", "ts",
        "ledger_bid_id", "user_id", "bid_type", "has_ledger_match", "match_type",
    )


def house_currencies(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).house_currencies


def placeholder_wins(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).placeholders.select(
        "house_id", "lot_id", "month", "amount", "currency", "source", "session_id", "ts",
        "ledger_bid_id", "user_id", "bid_type", "is_client", "has_ledger_match", "match_type",
    )


def match_quality_by_house_month(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.match_quality(_p(spark, input_dir).matched)


# -- attribution ----------------------------------------------------------------
def source_inference(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators.attribution import source_votes

    p = _p(spark, input_dir)
    return source_votes(p.matched, p.settings)


def first_touch_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators.attribution import first_touch, infer_source

    p = _p(spark, input_dir)
    return first_touch(infer_source(p.matched, p.settings), p.settings).select(
        "house_id", "lot_id", "amount", "ts", "user_id", "match_type", "source", "attributed_source"
    )


def ledger_bid_attribution(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).ledger_sources


def attribution_model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return journeys.compare_models(p.settled_bids, p.cascade, p.lots, p.settings)


def eur_conversion(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.eur_conversion(p.raw.lot_wins, p.raw.houses, p.raw.fx_rates)


def attributed_bids(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).attributed_bids


# -- winners ---------------------------------------------------------------------
def _winner_steps(spark: SparkSession, input_dir: str):
    from gavel.operators import winners

    p = _p(spark, input_dir)
    marked = winners.mark_winners(p.attributed_bids)
    single = winners.single_winner(marked)
    settled = winners.settle_amounts(single)
    return p, winners, marked, single, settled


_STEP_COLUMNS = ["house_id", "lot_id", "amount", "ts", "user_id", "ledger_bid_id", "match_type", "outcome"]


def mark_winners(spark: SparkSession, input_dir: str) -> DataFrame:
    return _winner_steps(spark, input_dir)[2].select(*_STEP_COLUMNS)


def single_winner(spark: SparkSession, input_dir: str) -> DataFrame:
    return _winner_steps(spark, input_dir)[3].select(*_STEP_COLUMNS)


def settle_amounts(spark: SparkSession, input_dir: str) -> DataFrame:
    return _winner_steps(spark, input_dir)[4].select(*_STEP_COLUMNS)


def synthetic_wins(spark: SparkSession, input_dir: str) -> DataFrame:
    p, winners, _, _, settled = _winner_steps(spark, input_dir)
    return winners.synthetic_wins(settled, p.settings).select(
        "house_id", "lot_id", "amount", "ts", "user_id", "ledger_bid_id", "source", "attributed_source",
        "match_type", "outcome",
    )


def commissions(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).settled_bids.select(
        "house_id", "lot_id", "amount", "outcome", "buyers_premium", "commission", "total_commission",
        "house_commission", "hammer_price_eur", "opening_price_eur", "total_commission_eur",
    )


def settled_bids(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).settled_bids


def wins_by_source(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.wins_by_source(_p(spark, input_dir).settled_bids)


# -- tiers and uplift -------------------------------------------------------------
def lot_prices(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).lot_prices


def price_thresholds_exact(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).thresholds


def price_thresholds_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return tiers.price_thresholds(spark, p.lot_prices, p.settings, exact=False)


def lot_price_tiers(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).lot_tiers


def bids_by_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).bids_by_tier


def settled_by_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).settled_by_tier


def lot_bid_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return uplift.lot_bid_summary(_p(spark, input_dir).lot_facts)


def uplift_baseline(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return uplift.uplift_baseline(p.lot_facts, p.settings)


def lot_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).lot_uplift


def house_price_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.house_price_quantiles(audits.eur_conversion(p.raw.lot_wins, p.raw.houses, p.raw.fx_rates))


# -- funnel ------------------------------------------------------------------------
def traffic_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).traffic_stats


def bidder_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).bidder_stats


def underbidder_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).underbidders


def multi_lot_bidders(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).multi_lot_bidders


def winner_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).winner_stats


def uplift_by_winner_source(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).uplift_by_source


def funnel_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).funnel_stats


def funnel_totals(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators import funnel

    p = _p(spark, input_dir)
    return funnel.funnel_totals(p.funnel_stats, p.settings)


def funnel_wide(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    # The published job also writes every intermediate table it builds.
    for name in ("tracked_bids", "clean_bids", "lot_bids", "attributed_bids", "settled_bids", "lot_tiers", "lot_uplift"):
        getattr(p, name)
    return p.funnel_wide


def funnel_long(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).funnel_long


def funnel_denominators(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators import funnel

    p = _p(spark, input_dir)
    return funnel.funnel_denominators(p.funnel_long, p.settings)


def funnel_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).funnel_report


# -- billing ------------------------------------------------------------------------
def monthly_turnover(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).monthly_turnover


def platform_fee(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).platform_fee


def monthly_kpis(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).monthly_kpis


def billing_month_fill(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).billing_month_fill


def house_uplift_tier(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators import billing

    p = _p(spark, input_dir)
    return billing.house_uplift_tier(p.fee_rows, p.settings)


def monthly_fees(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).monthly_fees


def focal_fee_return(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators import billing

    return billing.focal_fee_return(_p(spark, input_dir).monthly_fees)


# -- audits -------------------------------------------------------------------------
def house_month_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    conversion = audits.eur_conversion(p.raw.lot_wins, p.raw.houses, p.raw.fx_rates)
    return audits.house_month_scorecard(
        p.clicks, p.registrations, p.tracked_bids, p.ledger, p.lots, conversion, p.settings
    )


def tracking_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.tracking_coverage(p.ledger, p.cascade)


def duplicate_event_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.duplicate_event_audit(_p(spark, input_dir).raw.tracking_events)


def late_event_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.late_event_report(_p(spark, input_dir).raw.tracking_events)


def click_to_bid_sessions(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.click_to_bid_sessions(p.raw.click_events, p.tracked_bids, p.house_map, p.settings)


def catalog_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.catalog_coverage(p.lots, p.catalog)


def bid_quarantine(spark: SparkSession, input_dir: str) -> DataFrame:
    return _p(spark, input_dir).bid_quarantine


def new_bidders_by_source_month(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.new_bidders(p.attributed_bids, p.settings)


def category_source_performance(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.category_source_performance(p.settled_bids, p.settings)


def approx_sessions_by_house_month(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return audits.approx_sessions(p.raw.tracking_events, p.house_map)


def late_events_by_watermark(spark: SparkSession, input_dir: str) -> DataFrame:
    return audits.late_by_watermark(_p(spark, input_dir).raw.tracking_events)


def listing_lot_links(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return exposure.link_listings(p.catalog, p.raw.inventory, p.raw.tracking_events, p.house_map)


def lot_exposure(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    conversion = audits.eur_conversion(p.raw.lot_wins, p.raw.houses, p.raw.fx_rates)
    return exposure.lot_exposure(p.lots, p.catalog, p.raw.click_events, p.raw.tracking_events, p.ledger, conversion, p.house_map)


def tracking_outages(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return exposure.tracking_outages(p.raw.tracking_events, p.ledger, p.raw.houses, p.house_map, p.settings)


def bidder_cohort_value(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return journeys.cohort_value(p.attributed_bids, p.settled_bids, p.settings)


def price_without_source(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return journeys.price_without_source(p.ledger_sources, p.lots, p.raw.houses, p.raw.fx_rates)


def segment_influence(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return segments.segment_influence(p.lot_uplift, p.lots, p.settings)


def house_uplift_confidence(spark: SparkSession, input_dir: str) -> DataFrame:
    p = _p(spark, input_dir)
    return resampling.uplift_confidence(p.lot_uplift, p.settings)


# -- graph and model -----------------------------------------------------------------
def session_user_components(spark: SparkSession, input_dir: str) -> DataFrame:
    from gavel.operators import graph

    return graph.session_components(graph.matched_edges(_p(spark, input_dir).cascade))


def source_imputation_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predicted sources for tracked bids without one (model trained on the rest)."""
    from gavel.operators import model

    p = _p(spark, input_dir)
    features = model.bid_features(p.lot_bids, p.settings)
    fitted, _ = model.train_source_model(features, p.settings)
    return model.predict_missing_sources(fitted, features, p.settings)
