"""Web-tracking inputs: house mapping, clicks, registrations and placed bids."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.functions import lot_id_from_url, month_of, parse_amount
from gavel.functions.time import in_range
from gavel.settings import DEFAULT, Settings


@dataclass(frozen=True)
class HouseMap:
    """Rules that turn a tracking program name (and URL) into a house id.

    For each event the first rule that applies wins:
      1. the program equals the alias of exactly one house -> that house;
      2. the program equals an alias several houses share -> the house whose
         site URL prefixes the event URL (none, or a NULL URL: unmapped);
      3. the program equals the decimal text of a house id -> that house.
    Comparison is exact (case, spaces and leading zeros matter).

    ``programs`` has one row per program name, so mapping is one left join,
    which the planner broadcasts while the houses are few.
    """

    programs: DataFrame

    @classmethod
    def from_houses(cls, houses: DataFrame) -> "HouseMap":
        site = F.struct((-F.length("site_url")).alias("order"), "site_url", "house_id")
        house = F.col("house_id").cast("bigint")
        names = F.array(
            F.struct(F.col("program_alias").alias("_program"), site.alias("site"), F.lit(None).cast("bigint").alias("own")),
            F.struct(F.col("house_id").cast("string").alias("_program"), F.lit(None).alias("site"), house.alias("own")),
        )
        # One small aggregate, whose size the planner can tell.
        return cls(
            houses.select(F.inline(names)).where(F.col("_program").isNotNull())
            .groupBy("_program").agg(F.array_sort(F.collect_set("site")).alias("_sites"), F.max("own").alias("_own"))
        )

    def apply(self, df: DataFrame, program: str = "program_id", url: str = "url") -> DataFrame:
        """``df`` with the column ``house_id``, NULL for unmapped programs."""
        sites = F.col("_sites")
        fitting = F.filter(sites, lambda s: F.col(url).startswith(s.site_url))
        house = (
            F.when(F.size(sites) == 1, F.get(sites, F.lit(0)).house_id)
            .when(F.size(sites) > 1, F.get(fitting, F.lit(0)).house_id)
            .otherwise(F.col("_own"))
        )
        joined = df.drop("house_id").join(self.programs, F.col(program) == F.col("_program"), "left")
        return joined.withColumn("house_id", house.cast("bigint")).drop("_program", "_sites", "_own")


def canonical_house_map(events: DataFrame, houses_map: HouseMap) -> DataFrame:
    """Events per (program_id, house_id) pair, with first and last event time."""
    return (
        houses_map.apply(events)
        .groupBy("program_id", "house_id")
        .agg(F.count(F.lit(1)).alias("events"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    )


def monthly_clicks(click_events: DataFrame, houses_map: HouseMap, settings: Settings = DEFAULT) -> DataFrame:
    """Referral clicks per measured house and calendar month of the period."""
    clicks = click_events.where(in_range(F.col("ts"), settings.period_start, settings.period_end))
    return (
        houses_map.apply(clicks)
        .where(F.col("house_id").isNotNull())
        .groupBy("house_id", month_of(F.col("ts")).alias("month"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def registrations(events: DataFrame, houses_map: HouseMap, settings: Settings = DEFAULT) -> DataFrame:
    """Completed registrations of the measured houses in the period (no dedup)."""
    regs = events.where(
        (F.col("category") == "registration")
        & (F.col("action") == "completed")
        & in_range(F.col("ts"), settings.period_start, settings.period_end)
    )
    return (
        houses_map.apply(regs)
        .where(F.col("house_id").isNotNull())
        .select("house_id", "source", "session_id", "ts")
    )


def placed_bid_events(events: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Placed-bid events in the bid window, before any value check."""
    return events.where(
        (F.col("category") == "bid")
        & (F.col("action") == "placed")
        & in_range(F.col("ts"), settings.bid_events_start, settings.period_end)
    )


def bid_events(events: DataFrame, houses_map: HouseMap, settings: Settings = DEFAULT) -> DataFrame:
    """Placed bids with a non-blank value, mapped to a house, with URL lot id and amount."""
    bids = placed_bid_events(events, settings).where(
        F.col("value").isNotNull() & (F.trim(F.col("value")) != "")
    )
    return (
        houses_map.apply(bids)
        .where(F.col("house_id").isNotNull())
        .select(
            "house_id",
            lot_id_from_url(F.col("url")).alias("lot_id"),
            "url", "label", "value",
            parse_amount(F.col("value")).alias("amount"),
            "currency", "source", "session_id", "ts",
        )
    )


def label_lot_ids(bids: DataFrame) -> DataFrame:
    """Smallest URL lot id per (house_id, label); NULL labels form one group.

    A partial aggregate, so a label (or the NULL label) shared by millions of
    events is combined map-side instead of being sorted in one task.
    """
    return (
        bids.where(F.col("lot_id").isNotNull())
        .groupBy("house_id", "label")
        .agg(F.min("lot_id").alias("filled_lot_id"))
    )


def backfill_lot_id(bids: DataFrame) -> DataFrame:
    """Fill a NULL lot id from the smallest lot id of the same house and label.

    Only rows that lack a lot id are joined to the per-label table; the others
    pass straight through. The label match is NULL-safe.
    """
    fills = label_lot_ids(bids)
    missing = bids.where(F.col("lot_id").isNull())
    joined = missing.alias("b").join(
        fills.alias("f"),
        (F.col("b.house_id") == F.col("f.house_id")) & F.col("b.label").eqNullSafe(F.col("f.label")),
        "left",
    )
    filled = joined.select(
        *[F.col(f"b.{c}") for c in bids.columns if c != "lot_id"],
        F.col("f.filled_lot_id").alias("lot_id"),
    ).select(*bids.columns)
    return bids.where(F.col("lot_id").isNotNull()).unionByName(filled)


def lot_id_backfill(bids: DataFrame) -> DataFrame:
    """For each bid whose URL gives no lot id: the lot id its label points to."""
    fills = label_lot_ids(bids)
    missing = bids.where(F.col("lot_id").isNull())
    return missing.alias("b").join(
        fills.alias("f"),
        (F.col("b.house_id") == F.col("f.house_id")) & F.col("b.label").eqNullSafe(F.col("f.label")),
        "left",
    ).select("b.house_id", "b.label", "b.url", "b.ts", "f.filled_lot_id")


def override_currency(bids: DataFrame, overrides: dict) -> DataFrame:
    """Force the currency of the named houses' bids; amounts are unchanged."""
    if not overrides:
        return bids
    pairs = []
    for house, code in sorted(overrides.items()):
        pairs += [F.lit(int(house)).cast("bigint"), F.lit(code)]
    forced = F.try_element_at(F.create_map(*pairs), F.col("house_id"))
    is_forced = F.col("house_id").isin([int(h) for h in overrides])
    return bids.withColumn("currency", F.when(is_forced, forced).otherwise(F.col("currency")))


def tracked_bids(bids: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The tracked-bids table: ``bid_events`` with lot ids filled in and currencies corrected.

    Filling reads its input three times, so pass a written table.
    """
    return override_currency(backfill_lot_id(bids), settings.currency_overrides).select(
        "house_id", "lot_id", "url", "label", "value", "amount", "currency", "source", "session_id", "ts"
    )


def currency_counts(bids: DataFrame) -> DataFrame:
    """Tracked bids and amount totals per house and currency."""
    return bids.groupBy("house_id", "currency").agg(
        F.count(F.lit(1)).alias("bids"),
        F.sum("amount").cast("decimal(28,4)").alias("amount_sum"),
    )


def bid_value_parse(events: DataFrame) -> DataFrame:
    """Every distinct bid value text with its parsed amount and event count."""
    return (
        events.where(F.col("category") == "bid")
        .groupBy("value")
        .agg(F.count(F.lit(1)).alias("events"))
        .select("value", parse_amount(F.col("value")).alias("amount"), "events")
    )

