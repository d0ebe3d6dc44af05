"""Operational extracts: lots with their results, the bid ledger, and the catalog.

Every per-house table repeats ids across houses, so every join here keys on
``house_id`` as well as the per-house id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import MONEY, lot_ref_from_url, month_of, percent_of
from gavel.functions.time import in_range
from gavel.settings import DEFAULT, Settings

LOT = ["house_id", "lot_id"]

LOT_COLUMNS = [
    "house_id", "auction_id", "start_ts", "end_ts", "month", "lot_id", "house_category",
    "lot_end_ts", "hammer_price", "opening_price", "winning_bid_id", "winner_id",
    "buyers_premium", "commission",
]

CATALOG_COLUMNS = [
    "listing_id", "title", "lot_ref", "url", "house_id", "category_id", "category_name",
    "created", "updated",
]


def lowest_high_bids(bid_audit: DataFrame) -> DataFrame:
    """Lowest non-NULL logged high bid per lot.

    The audit log is reduced to one row per lot before any join (map-side partial
    aggregation), so repeated audit rows and busy lots cost nothing extra.
    """
    return (
        bid_audit.where(F.col("current_high_bid").isNotNull())
        .groupBy(*LOT)
        .agg(F.min("current_high_bid").alias("lowest_high_bid"))
    )


def opening_prices(lot_wins: DataFrame, bid_audit: DataFrame) -> DataFrame:
    """Opening price of each sold lot: its lowest logged high bid, else its hammer."""
    return lot_wins.select(*LOT, "amount").join(lowest_high_bids(bid_audit), LOT, "left").select(
        *LOT, F.coalesce("lowest_high_bid", "amount").cast(MONEY).alias("opening_price")
    )


def period_auctions(auctions: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Auctions ending in the analysis period (the filter reaches the Parquet scan)."""
    return auctions.where(in_range(F.col("end_ts"), settings.period_start, settings.period_end))


def lot_results(auctions: DataFrame, inventory: DataFrame, lot_wins: DataFrame,
                bid_audit: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """One row per lot of an auction ending in the period, with its sale result."""
    auction = period_auctions(auctions, settings).select(
        "house_id", "auction_id", "start_ts", "end_ts", month_of(F.col("end_ts")).alias("month")
    )
    lots = inventory.select(
        *LOT, "auction_id", F.col("category_name").alias("house_category"), "lot_end_ts"
    ).join(auction, ["house_id", "auction_id"], "inner")
    sold = lot_wins.join(lowest_high_bids(bid_audit), LOT, "left").select(
        *LOT,
        F.col("amount").alias("hammer_price"),
        F.coalesce("lowest_high_bid", "amount").cast(MONEY).alias("opening_price"),
        F.col("bid_id").alias("winning_bid_id"),
        F.col("winner_user_id").alias("winner_id"),
        percent_of(F.col("amount"), F.col("premium_pct")).alias("buyers_premium"),
        F.col("commission").cast(MONEY).alias("commission"),
    )
    return lots.join(sold, LOT, "left").select(*LOT_COLUMNS)


def ledger_bids(auctions: DataFrame, inventory: DataFrame, entered_bids: DataFrame,
                settings: Settings = DEFAULT) -> DataFrame:
    """Ledger bids with a bid time, on inventory lots of auctions ending in the period."""
    lots = inventory.select(*LOT, "auction_id").join(
        period_auctions(auctions, settings).select("house_id", "auction_id", "end_ts"),
        ["house_id", "auction_id"],
    )
    return (
        entered_bids.where(F.col("bid_ts").isNotNull())
        .join(lots, LOT, "inner")
        .select("house_id", "auction_id", "end_ts", "lot_id", "ledger_bid_id", "user_id",
                "amount", "bid_ts", "bid_type")
    )


def catalog_slice(listings: DataFrame, houses: DataFrame, store: str, start, end) -> DataFrame:
    """Listings of one store created in ``[start, end)`` for the measured houses."""
    measured = houses.select("house_id").distinct()
    return (
        listings.where((F.col("store") == store) & in_range(F.col("created"), start, end))
        .join(measured, "house_id", "left_semi")
        .withColumn("lot_ref", lot_ref_from_url(F.col("url")))
    )


def catalog_slices(listings: DataFrame, houses: DataFrame, settings: Settings = DEFAULT) -> list[DataFrame]:
    return [catalog_slice(listings, houses, *settings.archive_slice),
            catalog_slice(listings, houses, *settings.live_slice)]


def merge_catalogs(*slices: DataFrame, keep: str = "distinct") -> DataFrame:
    """Union of catalog slices without rows identical in all nine columns.

    A lot listed by two different rows (say, with different ``updated``) stays
    listed twice; ``keep="latest"`` keeps one row per lot instead.
    """
    if keep == "latest":
        return latest_catalog(*slices)
    if keep != "distinct":
        raise ValueError(f"keep must be 'distinct' or 'latest', not {keep!r}")
    out = slices[0].select(*CATALOG_COLUMNS)
    for s in slices[1:]:
        out = out.unionByName(s.select(*CATALOG_COLUMNS))
    return out.distinct()


def latest_catalog(*slices: DataFrame, live_store: str = "live") -> DataFrame:
    """One catalog row per (house_id, lot_ref): the latest ``updated``.

    Ties prefer the live store, then the highest listing id, as if the slices
    were upserted in order of update. Done as one aggregation, so a lot listed
    many times costs a partial aggregate, not a sort of its group.
    """
    rows = slices[0].select(*CATALOG_COLUMNS, "store")
    for s in slices[1:]:
        rows = rows.unionByName(s.select(*CATALOG_COLUMNS, "store"))
    order = F.struct(F.col("updated"), (F.col("store") == live_store).alias("is_live"), F.col("listing_id"))
    picked = rows.groupBy("house_id", "lot_ref").agg(
        F.max_by(F.struct(*CATALOG_COLUMNS), order).alias("row")
    )
    return picked.select("row.*")
