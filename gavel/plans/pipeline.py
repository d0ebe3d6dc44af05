"""The attribution pipeline: every published table, built in dependency order.

``Pipeline`` composes the operators lazily and memoizes each table, so a
report asks for what it needs and shared stages are built once. With a
``Warehouse`` each published table is written once and read back; readers then
start from the written table (cut lineage, real file statistics for the
planner) instead of recomputing its plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from gavel.operators import (
    attribution,
    audits,
    billing,
    cleaning,
    funnel,
    ingest,
    matching,
    tiers,
    tracking,
    uplift,
    winners,
)
from gavel.session import checkpoint_root, prepare, run_folder
from gavel.settings import DEFAULT, Settings
from gavel.sources.sinks import Warehouse
from gavel.sources.tables import RawTables

LOT = ["house_id", "lot_id"]


class Pipeline:
    def __init__(self, spark: SparkSession, raw: RawTables, settings: Settings = DEFAULT,
                 warehouse: Warehouse | None = None):
        self.spark = prepare(spark)
        self.raw = raw
        self.settings = settings
        self.warehouse = warehouse

    @classmethod
    def open(cls, spark: SparkSession, input_dir: str, settings: Settings = DEFAULT,
             publish: bool = True) -> "Pipeline":
        """A pipeline over the Parquet tables in ``input_dir``.

        With ``publish`` its tables go to a new run folder under the session's
        checkpoint root.
        """
        prepare(spark)
        warehouse = Warehouse(spark, run_folder(spark, "tables")) if publish else None
        return cls(spark, RawTables(spark, input_dir), settings, warehouse)

    DESCRIPTIONS = {
        "lots": "One row per lot of an auction ending in the period, with its sale result.",
        "ledger_bids": "Ledger bids with a bid time on lots of the period.",
        "catalog_archive": "Marketplace listings created before the live store began.",
        "catalog_live": "Marketplace listings of the live store.",
        "catalog_latest": "The latest marketplace listing of each house and lot reference.",
        "mapped_bids": "Placed-bid tracking events with a house, and the lot id of their URL.",
        "ledger_matches": "Lot bids with the ledger bid that each was matched to.",
        "placeholder_wins": "Winning bids assumed for sold lots without tracked bids.",
        "bidder_summary": "Bidders, bids, underbidders and multi-lot bidders per house and source.",
        "monthly_turnover": "Value of the won lots per house and month.",
        "bid_quarantine": "Placed-bid events that cannot be used, with the reason.",
        "catalog": "Marketplace listings of the measured houses without identical rows.",
        "tracked_bids": "Placed-bid tracking events with house, lot id and parsed amount.",
        "clean_bids": "Earliest tracked bid per house, lot and amount.",
        "lot_bids": "Lots expanded to their clean tracked bids.",
        "attributed_bids": "Tracked and placeholder bids with ledger match and attributed source.",
        "settled_bids": "Bids of sold lots with one winner per lot, commissions and EUR values.",
        "ledger_sources": "Every ledger bid with a traffic source, and how it is known.",
        "monthly_clicks": "Referral clicks per house and month.",
        "registrations": "Completed registrations with their traffic source.",
        "bids_by_tier": "Attributed bids with the price tier of their lot.",
        "settled_by_tier": "Settled bids with the price tier of their lot.",
        "funnel_long": "Conversion funnel with one row per house, source and metric.",
        "lot_price_tiers": "Lot price tier by the 50th and 80th percentile of lot prices.",
        "lot_uplift": "Price uplift credited to focal-source bidders per sold lot.",
        "funnel_wide": "Conversion funnel per house and source, with Total rows.",
        "funnel_report": "Funnel metrics with focal share of total and per-click conversion.",
        "monthly_fees": "Monthly platform fee per house with focal activity and uplift tier.",
    }

    # Tables keyed by lot are bucketed on its id, so the joins, windows and aggregates
    # downstream reuse the written partitioning. The house is left out, as first touch
    # looks at a user's bids on a lot id; few houses share one.
    BUCKETED = {"lot_bids", "ledger_matches", "attributed_bids", "settled_bids", "lot_price_tiers", "lot_prices"}

    def _publish(self, df: DataFrame, name: str, cluster_by=()) -> DataFrame:
        """Write a published table, or at least cut its lineage.

        Later stages read each published table several times; without a cut
        every reader would inline (and the optimizer re-plan) the whole
        upstream plan.
        """
        if self.warehouse is None:
            checkpoint_root(self.spark)
            return df.checkpoint(eager=True)
        bucket_by = ["lot_id"] if name in self.BUCKETED else ()
        return self.warehouse.publish(df, name, cluster_by, self.DESCRIPTIONS.get(name), bucket_by=bucket_by)

    # -- dimensions and extracts ------------------------------------------------
    @cached_property
    def house_map(self) -> tracking.HouseMap:
        return tracking.HouseMap.from_houses(self.raw.houses)

    @cached_property
    def lots(self) -> DataFrame:
        r = self.raw
        df = ingest.lot_results(r.auctions, r.inventory, r.lot_wins, r.bid_audit, self.settings)
        return self._publish(df, "lots", LOT)

    @cached_property
    def ledger(self) -> DataFrame:
        r = self.raw
        df = ingest.ledger_bids(r.auctions, r.inventory, r.entered_bids, self.settings)
        return self._publish(df, "ledger_bids", LOT)

    @cached_property
    def catalog_slices(self) -> list[DataFrame]:
        archive, live = ingest.catalog_slices(self.raw.listings, self.raw.houses, self.settings)
        return [self._publish(archive, "catalog_archive"), self._publish(live, "catalog_live")]

    @cached_property
    def latest_catalog(self) -> DataFrame:
        return self._publish(ingest.latest_catalog(*self.catalog_slices), "catalog_latest", ["house_id", "lot_ref"])

    @cached_property
    def catalog(self) -> DataFrame:
        return self._publish(ingest.merge_catalogs(*self.catalog_slices), "catalog", ["house_id", "lot_ref"])

    @cached_property
    def clicks(self) -> DataFrame:
        df = tracking.monthly_clicks(self.raw.click_events, self.house_map, self.settings)
        return self._publish(df, "monthly_clicks")

    @cached_property
    def registrations(self) -> DataFrame:
        df = tracking.registrations(self.raw.tracking_events, self.house_map, self.settings)
        return self._publish(df, "registrations")

    @cached_property
    def mapped_bids(self) -> DataFrame:
        # Written once, so that filling in lot ids does not read all events again.
        return self._publish(tracking.bid_events(self.raw.tracking_events, self.house_map, self.settings), "mapped_bids")

    @cached_property
    def tracked_bids(self) -> DataFrame:
        return self._publish(tracking.tracked_bids(self.mapped_bids, self.settings), "tracked_bids", LOT)

    @cached_property
    def bid_quarantine(self) -> DataFrame:
        df = audits.bid_quarantine(self.raw.tracking_events, self.lots, self.house_map, self.settings)
        return self._publish(df, "bid_quarantine")

    # -- cleaning and matching ---------------------------------------------------
    @cached_property
    def clean_bids(self) -> DataFrame:
        df = cleaning.clean_bids(self.tracked_bids, self.catalog, self.raw.houses)
        return self._publish(df, "clean_bids", LOT)

    @cached_property
    def lot_bids(self) -> DataFrame:
        df = cleaning.lot_bids(self.lots, self.clean_bids, self.raw.houses)
        return self._publish(df, "lot_bids", LOT)

    @cached_property
    def cascade(self) -> DataFrame:
        return self._publish(matching.match_bids(self.lot_bids, self.ledger, self.settings), "ledger_matches", LOT)

    @cached_property
    def house_currencies(self) -> DataFrame:
        return matching.house_currencies(self.clean_bids)

    @cached_property
    def placeholders(self) -> DataFrame:
        return self._publish(matching.placeholder_wins(self.lot_bids, self.house_currencies, self.settings), "placeholder_wins")

    @cached_property
    def matched(self) -> DataFrame:
        return matching.matched_rows(self.cascade, self.placeholders)

    # -- attribution and settlement --------------------------------------------
    @cached_property
    def attributed_bids(self) -> DataFrame:
        df = attribution.attributed_bids(self.matched, self.catalog, self.raw.fx_rates, self.settings)
        return self._publish(df, "attributed_bids", LOT)

    @cached_property
    def settled_bids(self) -> DataFrame:
        df = winners.settled_bids(self.attributed_bids, self.raw.fx_rates, self.settings)
        return self._publish(df, "settled_bids", LOT)

    @cached_property
    def ledger_sources(self) -> DataFrame:
        votes = attribution.source_votes(self.matched, self.settings)
        df = attribution.ledger_attribution(self.ledger, self.cascade, votes, self.settings)
        return self._publish(df, "ledger_sources", LOT)

    # -- tiers and uplift ------------------------------------------------------
    @cached_property
    def lot_prices(self) -> DataFrame:
        # Written once: the exact thresholds scan it several times.
        return self._publish(tiers.lot_prices(self.attributed_bids), "lot_prices", LOT)

    @cached_property
    def thresholds(self) -> DataFrame:
        return tiers.price_thresholds(self.spark, self.lot_prices, self.settings, exact=True)

    @cached_property
    def lot_tiers(self) -> DataFrame:
        df = tiers.price_tiers(self.lot_prices, self.thresholds)
        return self._publish(df, "lot_price_tiers", LOT)

    @cached_property
    def bids_by_tier(self) -> DataFrame:
        return self._publish(tiers.bids_by_tier(self.attributed_bids, self.lot_tiers), "bids_by_tier", LOT)

    @cached_property
    def settled_by_tier(self) -> DataFrame:
        return self._publish(tiers.settled_by_tier(self.settled_bids, self.lot_tiers), "settled_by_tier", LOT)

    @cached_property
    def lot_facts(self) -> DataFrame:
        return uplift.lot_bid_facts(self.settled_bids, self.settings)

    @cached_property
    def lot_uplift(self) -> DataFrame:
        df = uplift.lot_uplift(self.lot_facts, self.lot_tiers, self.raw.fx_rates, self.settings)
        return self._publish(df, "lot_uplift", LOT)

    # -- funnel ----------------------------------------------------------------
    @cached_property
    def traffic_stats(self) -> DataFrame:
        return funnel.traffic_stats(self.clicks, self.registrations, self.attributed_bids, self.settings)

    @cached_property
    def bidder_summary(self) -> DataFrame:
        return self._publish(funnel.bidder_summary(self.attributed_bids, self.settled_bids, self.settings), "bidder_summary")

    @cached_property
    def bidder_stats(self) -> DataFrame:
        return funnel.bidder_stats(self.bidder_summary)

    @cached_property
    def underbidders(self) -> DataFrame:
        return funnel.underbidders(self.bidder_summary)

    @cached_property
    def multi_lot_bidders(self) -> DataFrame:
        return funnel.multi_lot_bidders(self.bidder_summary)

    @cached_property
    def winner_stats(self) -> DataFrame:
        return funnel.winner_stats(self.settled_bids, self.settings)

    @cached_property
    def uplift_by_source(self) -> DataFrame:
        return funnel.uplift_by_source(self.lot_uplift, self.settings)

    @cached_property
    def funnel_stats(self) -> DataFrame:
        return funnel.funnel_stats(
            self.traffic_stats,
            funnel.registrations_by_source(self.registrations, self.settings),
            self.bidder_stats, self.underbidders, self.multi_lot_bidders, self.winner_stats,
            self.uplift_by_source,
        )

    @cached_property
    def funnel_wide(self) -> DataFrame:
        return self._publish(funnel.funnel_totals(self.funnel_stats, self.settings), "funnel_wide")

    @cached_property
    def funnel_long(self) -> DataFrame:
        return self._publish(funnel.funnel_long(self.funnel_wide, self.settings), "funnel_long")

    @cached_property
    def funnel_report(self) -> DataFrame:
        df = funnel.funnel_report(self.funnel_long, self.raw.houses, self.settings)
        return funnel.in_display_order(self._publish(df, "funnel_report"), self.settings)

    # -- billing ---------------------------------------------------------------
    @cached_property
    def monthly_turnover(self) -> DataFrame:
        return self._publish(billing.monthly_turnover(self.settled_bids), "monthly_turnover")

    @cached_property
    def platform_fee(self) -> DataFrame:
        return billing.platform_fee(self.monthly_turnover, self.raw.pricing, self.raw.fx_rates)

    @cached_property
    def monthly_kpis(self) -> DataFrame:
        return billing.monthly_kpis(
            self.monthly_turnover, self.lot_uplift, self.settled_bids, self.attributed_bids,
            self.clicks, self.registrations, self.settings,
        )

    @cached_property
    def billing_month_fill(self) -> DataFrame:
        return billing.billing_month_fill(
            self.monthly_turnover, self.raw.pricing, self.raw.fx_rates, self.settled_bids, self.settings
        )

    @cached_property
    def fee_rows(self) -> DataFrame:
        return billing.fee_rows(self.monthly_turnover, self.platform_fee, self.monthly_kpis, self.billing_month_fill)

    @cached_property
    def monthly_fees(self) -> DataFrame:
        df = billing.monthly_fees(self.fee_rows, self.settings).orderBy("house_id", "month")
        return self._publish(df, "monthly_fees")

    # -- everything --------------------------------------------------------------
    PUBLISHED = (
        "lots", "ledger", "catalog", "clicks", "registrations", "tracked_bids", "clean_bids", "lot_bids",
        "attributed_bids", "settled_bids", "lot_tiers", "bids_by_tier", "settled_by_tier", "lot_uplift",
        "funnel_wide", "funnel_long", "funnel_report", "monthly_fees",
    )

    def build_all(self) -> dict[str, DataFrame]:
        """Build every published table in dependency order; stops on the first failure."""
        return {name: getattr(self, name) for name in self.PUBLISHED}
