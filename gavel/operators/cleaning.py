"""Cleaning tracked bids and attaching them to lots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import decimal_text

BID_KEY = ["house_id", "lot_id", "amount"]

CLEAN_COLUMNS = [
    "house_id", "house_name", "is_client", "lot_id", "url", "label", "category_name", "value",
    "amount", "currency", "source", "session_id", "ts",
]

LOT_BID_COLUMNS = [
    "house_id", "house_name", "auction_id", "end_ts", "month", "lot_id", "house_category",
    "hammer_price", "opening_price", "winning_bid_id", "winner_id", "buyers_premium", "commission",
    "is_client", "url", "category_name", "value", "amount", "currency", "source", "session_id", "ts",
]


def joinable_catalog(catalog: DataFrame) -> DataFrame:
    """Catalog rows whose lot reference is plain digits, the only ones that can
    equal a lot id's decimal text. Empty references, slugs and query strings
    are dropped before any shuffle, so they cannot pile up on one join key."""
    return catalog.where(F.col("lot_ref").rlike("^[0-9]+$"))


def catalog_categories(catalog: DataFrame) -> DataFrame:
    """One category name per (house_id, lot_ref) of the catalog (any listed name)."""
    return joinable_catalog(catalog).groupBy("house_id", "lot_ref").agg(F.min("category_name").alias("category_name"))


def earliest_per_bid(tracked: DataFrame) -> DataFrame:
    """The earliest tracked row per (house_id, lot_id, amount).

    Ties go to the smallest session id, then source, then URL (NULLs first),
    then the remaining columns so the pick is total. NULL lot ids or amounts
    form their own groups. Expressed as a ``min`` over a struct whose leading
    fields are the ordering, so it runs as a partial aggregate: a hot key
    (one house's NULL-lot bids, say) is combined map-side.
    """
    order = ["ts", "session_id", "source", "url", "label", "value", "currency"]
    picked = tracked.groupBy(*BID_KEY).agg(F.min(F.struct(*order)).alias("row"))
    return picked.select(*BID_KEY, *[F.col(f"row.{c}").alias(c) for c in order])


def clean_bids(tracked: DataFrame, catalog: DataFrame, houses: DataFrame) -> DataFrame:
    """Earliest tracked bid per house, lot and amount, with house and catalog fields."""
    bids = earliest_per_bid(tracked)
    house = houses.select("house_id", "house_name", "is_client")
    categories = catalog_categories(catalog)
    with_category = bids.join(
        categories,
        (bids["house_id"] == categories["house_id"]) & (decimal_text(bids["lot_id"]) == categories["lot_ref"]),
        "left",
    ).select(bids["*"], categories["category_name"])
    return with_category.join(house, "house_id", "left").select(*CLEAN_COLUMNS)


def lot_bids(lots: DataFrame, clean: DataFrame, houses: DataFrame) -> DataFrame:
    """Each lot with one row per clean tracked bid, or one bare row without bids.

    Rows survive with a session id or a hammer price: an unsold lot keeps only
    bids with a session, and an unsold lot without bids disappears.
    """
    names = houses.select("house_id", F.col("house_name").alias("house_name_dim"))
    bids = clean.select(
        "house_id", "lot_id", "house_name", "is_client", "url", "category_name", "value",
        "amount", "currency", "source", "session_id", "ts",
    )
    # Both sides are dealt out by lot id, which is how the result is stored.
    joined = lots.repartition("lot_id").join(
        bids.where(F.col("lot_id").isNotNull()).repartition("lot_id"), ["house_id", "lot_id"], "left")
    kept = joined.where(F.col("session_id").isNotNull() | F.col("hammer_price").isNotNull())
    return (
        kept.join(names, "house_id", "left")
        .withColumn("house_name", F.coalesce("house_name", "house_name_dim"))
        .select(*LOT_BID_COLUMNS)
    )
