"""Source attribution: fill missing sources, apply first touch, convert to EUR."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gavel.functions import decimal_text, times_rate
from gavel.operators.cleaning import joinable_catalog
from gavel.settings import DEFAULT, Settings

ATTRIBUTED_COLUMNS = [
    "house_id", "house_name", "auction_id", "end_ts", "month", "lot_id", "house_category",
    "hammer_price", "hammer_price_eur", "opening_price", "winning_bid_id", "winner_id",
    "buyers_premium", "commission", "is_client", "url", "category_name", "amount", "currency",
    "source", "session_id", "ts", "ledger_bid_id", "user_id", "bid_type", "has_ledger_match",
    "match_type", "attributed_source",
]

LEDGER_BID_COLUMNS = ["house_id", "ledger_bid_id", "lot_id", "user_id", "amount", "bid_ts"]


def source_votes(matched: DataFrame, settings: Settings = DEFAULT,
                 user_keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Per user, focal and ``other`` bid counts and the inferred source.

    The majority of focal against ``other`` decides; a tie takes the source of
    the user's earliest sourced row (NULL time first, then smallest source).
    One partial aggregate per user; rows without user or source never enter.
    """
    keys = list(user_keys)
    sourced = matched.where(F.col("source").isNotNull())
    for k in keys:
        sourced = sourced.where(F.col(k).isNotNull())
    votes = sourced.groupBy(*keys).agg(
        F.count_if(F.col("source") == settings.focal_source).alias("focal_bids"),
        F.count_if(F.col("source") == settings.other_source).alias("other_bids"),
        F.min(F.struct("ts", "source")).getField("source").alias("earliest_source"),
    )
    inferred = (
        F.when(F.col("focal_bids") > F.col("other_bids"), F.lit(settings.focal_source))
        .when(F.col("focal_bids") < F.col("other_bids"), F.lit(settings.other_source))
        .otherwise(F.col("earliest_source"))
    )
    return votes.select(*keys, "focal_bids", "other_bids", inferred.alias("inferred_source"))


def infer_source(matched: DataFrame, settings: Settings = DEFAULT,
                 user_keys: Sequence[str] = ("user_id",)) -> DataFrame:
    """Fill NULL sources from the user's inferred source.

    The inferred sources go to the lots on which they are needed, so the bids
    themselves stay with their lot and NULL users never pile up in one partition.
    """
    keys = list(user_keys)
    votes = source_votes(matched, settings, keys).select(*keys, "inferred_source")
    needed = matched.where(F.col("source").isNull()).select("lot_id", *keys).dropna().distinct()
    fills = needed.join(votes, keys).select("lot_id", *keys, "inferred_source").repartition("lot_id")
    return matched.repartition("lot_id").join(fills, ["lot_id", *keys], "left").withColumn(
        "source", F.coalesce("source", "inferred_source")).select(*matched.columns)


def first_touch(bids: DataFrame, settings: Settings = DEFAULT,
                keys: Sequence[str] = ("lot_id", "user_id")) -> DataFrame:
    """``attributed_source``: focal for all of a user's bids on a lot when their
    first bid on it was focal; otherwise (or without a user) the row's source.

    First is by time (NULL first), then house, amount and source. One window
    over (lot, user); the frame is the whole partition, so no running state.
    Rows without a user keep their source and are spread over the tasks.
    """
    spread = F.when(F.col("user_id").isNull(), F.pmod(F.xxhash64("house_id", "amount", "ts", "session_id"), F.lit(4096)))
    w = Window.partitionBy(*keys, spread)
    first_source = F.min(F.struct("ts", "house_id", "amount", "source")).over(w).getField("source")
    attributed = (
        F.when(F.col("user_id").isNull(), F.col("source"))
        .when(first_source == settings.focal_source, F.lit(settings.focal_source))
        .otherwise(F.col("source"))
    )
    return bids.withColumn("attributed_source", attributed)


def fx_lookup(fx_rates: DataFrame) -> DataFrame:
    """The FX table, one row per currency."""
    return fx_rates.select("currency", F.col("eur_rate"))


def with_rate(df: DataFrame, fx_rates: DataFrame, currency: str = "currency", alias: str = "eur_rate") -> DataFrame:
    """Attach the EUR rate of ``currency`` (exact text match; unknown gives NULL)."""
    fx = fx_lookup(fx_rates).select(F.col("currency").alias("_fx_currency"), F.col("eur_rate").alias(alias))
    return df.join(fx, df[currency] == fx["_fx_currency"], "left").drop("_fx_currency")


def convert_currency(df: DataFrame, fx_rates: DataFrame, columns: dict, currency: str = "currency",
                     scale: int = 4) -> DataFrame:
    """Add ``target = source × rate`` for each ``{target: source}``, rounded half up."""
    out = with_rate(df, fx_rates, currency, "_rate")
    for target, source in columns.items():
        out = out.withColumn(target, times_rate(F.col(source), F.col("_rate"), scale))
    return out.drop("_rate")


def attributed_bids(matched: DataFrame, catalog: DataFrame, fx_rates: DataFrame,
                    settings: Settings = DEFAULT) -> DataFrame:
    """Matched rows with filled source, first-touch source, EUR hammer and category.

    The category is looked up again in the catalog by lot reference, so a lot
    listed in n catalog rows yields n copies of each of its rows.
    """
    sourced = first_touch(infer_source(matched, settings), settings)
    priced = convert_currency(sourced, fx_rates, {"hammer_price_eur": "hammer_price"})
    # References as numbers, so that the bids stay partitioned by lot id; "007" is no lot id's text.
    listed = joinable_catalog(catalog).select(
        F.col("house_id").alias("_c_house"), F.col("lot_ref").try_cast("bigint").alias("_c_lot"),
        F.col("lot_ref").alias("_c_ref"), F.col("category_name").alias("_c_category"),
    ).where(decimal_text(F.col("_c_lot")) == F.col("_c_ref"))
    joined = priced.join(
        listed,
        (priced["house_id"] == listed["_c_house"]) & (priced["lot_id"] == listed["_c_lot"]),
        "left",
    )
    return joined.withColumn("category_name", F.col("_c_category")).select(*ATTRIBUTED_COLUMNS)


def ledger_attribution(ledger: DataFrame, cascade: DataFrame, votes: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """A source for every ledger bid, tracked or not, and the first-touch source.

    The source is that of the tracked bid matched to the ledger bid, else the one inferred for the
    user from their other bids, else unknown; ``source_method`` says which. A user's first bid on a
    lot is the earliest, then the lowest amount and ledger id.
    """
    # Each ledger bid is matched once; the aggregate keeps one row should it ever repeat.
    tracked = cascade.where("ledger_bid_id IS NOT NULL AND source IS NOT NULL").groupBy(
        "house_id", F.col("ledger_bid_id").alias("_bid")).agg(F.min("source").alias("_tracked"))
    inferred = votes.select(F.col("user_id").alias("_user"), "inferred_source")
    bids = ledger.select("house_id", "ledger_bid_id", "lot_id", "user_id", "amount", "bid_ts",
                         decimal_text(F.col("ledger_bid_id")).alias("_bid"), decimal_text(F.col("user_id")).alias("_user"))
    sourced = bids.join(tracked, ["house_id", "_bid"], "left").join(inferred, "_user", "left").select(
        *LEDGER_BID_COLUMNS, F.coalesce("_tracked", "inferred_source", F.lit(settings.unknown_source)).alias("source"),
        F.when(F.col("_tracked").isNotNull(), "tracked").when(F.col("inferred_source").isNotNull(), "inferred").otherwise("none").alias("source_method"))
    first = F.min(F.struct("bid_ts", "amount", "ledger_bid_id", "source")).over(Window.partitionBy("house_id", "lot_id", "user_id"))
    focal = F.lit(settings.focal_source)
    return sourced.withColumn("attributed_source", F.when(first.getField("source") == focal, focal).otherwise(F.col("source")))
