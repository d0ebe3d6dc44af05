"""Lots as visitors meet them: marketplace listings, clicks and page views, and gaps in tracking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import decimal_text, lot_id_from_url
from gavel.functions.time import in_range
from gavel.operators.cleaning import joinable_catalog
from gavel.operators.tracking import HouseMap
from gavel.settings import DEFAULT, Settings

LOT = ["house_id", "lot_id"]


def last_number(url: Column) -> Column:
    """The number at the very end of a URL, without its query string and trailing slashes."""
    return F.regexp_substr(F.rtrim(F.substring_index(url, "?", 1), F.lit("/")), F.lit("[0-9]+$")).try_cast("bigint")


def folded(text: Column) -> Column:
    """Titles and labels as they are compared: without case and surrounding spaces."""
    return F.lower(F.trim(text))


def lot_titles(events: DataFrame, lots: DataFrame, houses_map: HouseMap) -> DataFrame:
    """Labels that name exactly one lot of a house, however many events carry them."""
    named = houses_map.apply(events.where("label IS NOT NULL")).select("house_id", last_number(F.col("url")).alias("lot_id"), folded(F.col("label")).alias("title"))
    return (
        named.where("house_id IS NOT NULL AND lot_id IS NOT NULL").distinct().join(lots, LOT, "left_semi")
        .groupBy("house_id", "title").agg(F.min("lot_id").alias("lot_id"), F.max("lot_id").alias("other"))
        .where("lot_id = other").drop("other")
    )


def link_listings(catalog: DataFrame, inventory: DataFrame, events: DataFrame, houses_map: HouseMap) -> DataFrame:
    """Each listing with the lot it shows: by its lot reference, the end of its URL, or its title.

    The first rule that finds a lot of the house counts. A title counts only if it names one lot.
    """
    lots = inventory.select(*LOT).distinct()
    exact = F.when(decimal_text(F.col("lot_ref").try_cast("bigint")) == F.col("lot_ref"), F.col("lot_ref").try_cast("bigint"))
    # Listings without a number look for lots that cannot exist, each for another one, so that they do not meet in one task.
    nothing = -1 - F.pmod(F.xxhash64("listing_id", "title"), F.lit(1 << 40))
    rows = catalog.select("listing_id", "house_id", "lot_ref", "updated", F.coalesce(exact, nothing).alias("exact"),
                          F.coalesce(last_number(F.col("url")), nothing).alias("by_url"), folded(F.col("title")).alias("title"))
    for name in ("exact", "by_url"):
        known = lots.select("house_id", F.col("lot_id").alias(name), F.col("lot_id").alias(f"{name}_lot"))
        rows = rows.join(known, ["house_id", name], "left")
    titles = lot_titles(events, lots, houses_map).withColumnRenamed("lot_id", "title_lot")
    linked = rows.join(titles, ["house_id", "title"], "left")
    method = F.when(F.col("exact_lot").isNotNull(), "exact").when(F.col("by_url_lot").isNotNull(), "url").when(F.col("title_lot").isNotNull(), "title").otherwise("none")
    return linked.select("listing_id", "house_id", "lot_ref", "updated", F.coalesce("exact_lot", "by_url_lot", "title_lot").alias("lot_id"), method.alias("link_method"))


def lot_exposure(lots: DataFrame, catalog: DataFrame, clicks: DataFrame, events: DataFrame, ledger: DataFrame,
                 conversion: DataFrame, houses_map: HouseMap) -> DataFrame:
    """Per lot whether it is listed, its clicks, views and visitors, its bids, and its price.

    Each source is brought to one row for each lot before they are joined, so none multiplies
    another; visitors are the distinct sessions over clicks and views together.
    """
    seen = clicks.select("program_id", "url", "session_id", F.lit(1).alias("click")).unionByName(
        events.where("category = 'lot' AND action = 'view'").select("program_id", "url", "session_id", F.lit(0).alias("click")))
    traffic = houses_map.apply(seen).withColumn("lot_id", lot_id_from_url(F.col("url"))).where("house_id IS NOT NULL AND lot_id IS NOT NULL").groupBy(*LOT).agg(
        F.sum("click").alias("clicks"), F.sum(1 - F.col("click")).alias("views"), F.count_distinct("session_id").alias("visitors"))
    bids = ledger.groupBy(*LOT).agg(F.count(F.lit(1)).alias("bids"), F.count_distinct("user_id").alias("bidders"))
    listed = joinable_catalog(catalog).select("house_id", F.col("lot_ref").alias("ref")).distinct().withColumn("listed", F.lit(True))
    known = lots.select(*LOT, "month", "house_category", decimal_text(F.col("lot_id")).alias("ref"))
    joined = known.join(traffic, LOT, "left").join(bids, LOT, "left").join(conversion.select(*LOT, "hammer_eur"), LOT, "left").join(listed, ["house_id", "ref"], "left")
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("clicks", "views", "visitors", "bids", "bidders")]
    return joined.select(*LOT, "month", "house_category", F.coalesce("listed", F.lit(False)).alias("listed"), *counts, "hammer_eur")


def tracking_outages(events: DataFrame, ledger: DataFrame, houses: DataFrame, houses_map: HouseMap,
                     settings: Settings = DEFAULT, hours: int = 24) -> DataFrame:
    """Stretches of more than ``hours`` without any event of a house during which it took bids.

    A longer stretch always reaches over the end of a span of ``hours``, so only the first and last
    event of each span are compared, not all events of a house.
    """
    inside = events.where(in_range(F.col("ts"), settings.period_start, settings.period_end))
    span = F.floor(F.unix_micros("ts") / F.lit(hours * 3_600_000_000))
    spans = houses_map.apply(inside).where("house_id IS NOT NULL").groupBy("house_id", span.alias("span")).agg(F.min("ts").alias("low"), F.max("ts").alias("high"))
    start, end = F.lit(settings.period_start).cast("timestamp"), F.lit(settings.period_end).cast("timestamp")
    ends = houses.select("house_id", F.inline(F.array(F.struct(start.alias("low"), start.alias("high")), F.struct(end.alias("low"), end.alias("high")))))
    before = F.lag("high").over(Window.partitionBy("house_id").orderBy("low", "high"))
    gaps = spans.select("house_id", "low", "high").unionByName(ends).select("house_id", before.alias("outage_start"), F.col("low").alias("outage_end"))
    gaps = gaps.where(F.unix_micros("outage_end") - F.unix_micros("outage_start") > hours * 3_600_000_000)
    missed = ledger.select("house_id", "bid_ts", "user_id", "lot_id").join(gaps, "house_id").where("outage_start < bid_ts AND bid_ts < outage_end")
    return missed.groupBy("house_id", "outage_start", "outage_end").agg(
        F.count(F.lit(1)).alias("missed_bids"), F.count_distinct("user_id").alias("missed_bidders"), F.count_distinct("lot_id").alias("missed_lots"))
