"""Operational audits and reports around the pipeline.

Data-quality views (redelivered and late events, quarantined bids, tracking
coverage, match quality), catalog coverage, and business breakdowns (wins by
source, new bidders, category performance, house scorecards, price quantiles).
All are aggregates over the published tables or raw inputs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from gavel.functions import decimal_text, half_up, lot_id_from_url, month_of, parse_amount, ratio
from gavel.functions.time import day_of, in_range
from gavel.operators.attribution import with_rate
from gavel.operators.graph import checkpointed
from gavel.operators.tracking import HouseMap, backfill_lot_id, placed_bid_events
from gavel.settings import DEFAULT, Settings

SUM4 = DecimalType(28, 4)
EVENT_COLUMNS = [
    "program_id", "url", "category", "action", "label", "value", "currency", "source", "session_id", "ts",
]


def eur_conversion(lot_wins: DataFrame, houses: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Each sold lot's hammer (4 places) and commission (2 places) in EUR."""
    currency = houses.select("house_id", "currency")
    rated = with_rate(lot_wins.join(currency, "house_id", "left"), fx_rates, "currency", "_rate")
    return rated.select(
        "house_id", "lot_id", "currency",
        half_up(F.col("amount") * F.col("_rate"), 4).alias("hammer_eur"),
        half_up(F.col("commission") * F.col("_rate"), 2).alias("commission_eur"),
    )


def house_price_quantiles(conversion: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of EUR hammer prices per house.

    ``percentile_approx`` keeps a mergeable sketch per group, so a house with a
    third of all lots is summarised in pieces map-side, not in one task.
    """
    q = F.percentile_approx("hammer_eur", [0.5, 0.9], accuracy)
    return conversion.where(F.col("hammer_eur").isNotNull()).groupBy("house_id").agg(
        F.count(F.lit(1)).alias("lots"),
        q.getItem(0).cast(DecimalType(18, 4)).alias("p50_eur"),
        q.getItem(1).cast(DecimalType(18, 4)).alias("p90_eur"),
    )


def match_quality(matched: DataFrame) -> DataFrame:
    """Match types per house and lot month, and the share matched to the ledger."""
    kinds = ["strict", "relaxed", "unmatched", "winning"]
    counts = matched.groupBy("house_id", "month").agg(
        *[F.count_if(F.col("match_type") == k).alias(k) for k in kinds]
    )
    tracked = F.col("strict") + F.col("relaxed")
    return counts.withColumn("match_rate", ratio(tracked, tracked + F.col("unmatched"), 4))


def tracking_coverage(ledger: DataFrame, cascade: DataFrame) -> DataFrame:
    """Share of ledger bids that tracking captured, per house and bid month."""
    captured = (
        cascade.where(F.col("match_type").isin("strict", "relaxed"))
        .select("house_id", F.col("ledger_bid_id").alias("_id_text"))
        .distinct()
        .withColumn("_tracked", F.lit(1))
    )
    bids = ledger.select("house_id", decimal_text(F.col("ledger_bid_id")).alias("_id_text"),
                         month_of(F.col("bid_ts")).alias("month"))
    flagged = bids.join(captured, ["house_id", "_id_text"], "left")
    out = flagged.groupBy("house_id", "month").agg(
        F.count(F.lit(1)).alias("ledger_bids"), F.count("_tracked").alias("tracked_bids")
    )
    return out.withColumn("coverage", ratio(F.col("tracked_bids"), F.col("ledger_bids"), 4))


def event_copies(events: DataFrame) -> DataFrame:
    """Distinct events (all columns but arrival time; NULLs agree) with copy counts."""
    return events.groupBy(*EVENT_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_ts").alias("first_received_ts")
    )


def duplicate_event_audit(events: DataFrame) -> DataFrame:
    """Redelivered events per program: rows, distinct events, repeats, worst case."""
    per_program = event_copies(events).groupBy("program_id").agg(
        F.sum("copies").alias("events"),
        F.count(F.lit(1)).alias("distinct_events"),
        F.max("copies").alias("max_copies"),
    )
    return per_program.select(
        "program_id", "events", "distinct_events",
        (F.col("events") - F.col("distinct_events")).alias("repeated"), "max_copies",
    )


def lateness_s(received: str = "received_ts", ts: str = "ts"):
    """Arrival delay in whole seconds, rounded down."""
    micros = F.unix_micros(F.col(received)) - F.unix_micros(F.col(ts))
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def late_event_report(events: DataFrame, late_after_s: int = 86_400) -> DataFrame:
    """How late events arrive, per program and event month."""
    rows = events.select("program_id", month_of(F.col("ts")).alias("month"), lateness_s().alias("late_s"))
    out = rows.groupBy("program_id", "month").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("late_s") > late_after_s).alias("late_events"),
        F.max("late_s").alias("max_lateness_s"),
    )
    return out.withColumn("late_share", ratio(F.col("late_events"), F.col("events"), 4))


def click_to_bid_sessions(click_events: DataFrame, tracked: DataFrame, houses_map: HouseMap,
                          settings: Settings = DEFAULT) -> DataFrame:
    """Clicked sessions per house and month, and how many went on to bid."""
    clicks = houses_map.apply(
        click_events.where(in_range(F.col("ts"), settings.period_start, settings.period_end)
                           & F.col("session_id").isNotNull())
    ).where(F.col("house_id").isNotNull())
    first_click = clicks.groupBy("house_id", month_of(F.col("ts")).alias("month"), "session_id").agg(
        F.min("ts").alias("first_click_ts")
    )
    last_bid = (
        tracked.where(F.col("session_id").isNotNull())
        .groupBy("house_id", "session_id")
        .agg(F.max("ts").alias("last_bid_ts"))
    )
    joined = first_click.join(last_bid, ["house_id", "session_id"], "left")
    out = joined.groupBy("house_id", "month").agg(
        F.count(F.lit(1)).alias("clicked_sessions"),
        F.count_if(F.col("last_bid_ts") >= F.col("first_click_ts")).alias("bidding_sessions"),
    )
    return out.withColumn("conversion", ratio(F.col("bidding_sessions"), F.col("clicked_sessions"), 4))


def catalog_coverage(lots: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per house: lots, lots the catalog lists, lots listed twice or more, and
    catalog rows that belong to no lot."""
    keys = lots.select("house_id", decimal_text(F.col("lot_id")).alias("lot_ref")).withColumn("_is_lot", F.lit(1))
    listings = catalog.groupBy("house_id", "lot_ref").agg(F.count(F.lit(1)).alias("listings"))
    per_lot = keys.join(listings, ["house_id", "lot_ref"], "left").groupBy("house_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.count_if(F.col("listings") >= 1).alias("listed_lots"),
        F.count_if(F.col("listings") >= 2).alias("multi_listed_lots"),
    )
    orphans = (
        listings.join(keys, ["house_id", "lot_ref"], "left")
        .where(F.col("_is_lot").isNull())
        .groupBy("house_id")
        .agg(F.sum("listings").alias("unmatched_catalog_rows"))
    )
    out = per_lot.join(orphans, "house_id", "left")
    return out.select(
        "house_id", "lots", "listed_lots", "multi_listed_lots",
        F.coalesce(F.col("unmatched_catalog_rows"), F.lit(0)).cast("bigint").alias("unmatched_catalog_rows"),
    )


def bid_quarantine(events: DataFrame, lots: DataFrame, houses_map: HouseMap,
                   settings: Settings = DEFAULT) -> DataFrame:
    """Placed-bid events that cannot enter attribution, with the first failed check."""
    base = houses_map.apply(placed_bid_events(events, settings))
    has_value = F.col("value").isNotNull() & (F.trim(F.col("value")) != "")
    no_house = base.where(F.col("house_id").isNull()).withColumn("reason", F.lit("no_house"))
    no_value = base.where(F.col("house_id").isNotNull() & ~has_value).withColumn("reason", F.lit("no_value"))
    usable = base.where(F.col("house_id").isNotNull() & has_value).select(
        "program_id", "house_id", lot_id_from_url(F.col("url")).alias("lot_id"), "url", "label", "value",
        parse_amount(F.col("value")).alias("amount"), "ts",
    )
    filled = backfill_lot_id(usable)
    reason = (
        F.when(F.col("amount").isNull(), F.lit("bad_amount"))
        .when(F.col("lot_id").isNull(), F.lit("no_lot"))
    )
    checked = filled.withColumn("reason", reason)
    known = lots.select("house_id", "lot_id").withColumn("_known", F.lit(True))
    unknown = (
        checked.where(F.col("reason").isNull())
        .join(known, ["house_id", "lot_id"], "left")
        .where(F.col("_known").isNull())
        .withColumn("reason", F.lit("unknown_lot"))
    )
    parts = [no_house, no_value, checked.where(F.col("reason").isNotNull()), unknown]
    cols = ["program_id", "url", "value", "ts", "reason"]
    return reduce(lambda a, b: a.unionByName(b), [p.select(*cols) for p in parts])


def new_bidders(attributed: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """New bidders per house by the month and source of their first bid."""
    first = (
        attributed.where(F.col("user_id").isNotNull())
        .groupBy("house_id", "user_id")
        .agg(
            F.min(
                F.struct(
                    F.col("ts").isNull().alias("ts_null"), "ts", "amount", "ledger_bid_id", "month",
                    F.coalesce(F.col("attributed_source"), F.lit(settings.unknown_source)).alias("source"),
                )
            ).alias("first")
        )
    )
    return first.groupBy(
        "house_id", F.col("first.month").alias("cohort_month"), F.col("first.source").alias("first_source")
    ).agg(F.count(F.lit(1)).alias("new_bidders"))


def category_source_performance(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Won lots and EUR hammer per normalised category and attributed source."""
    wins = settled.where(F.col("outcome") == "win")
    per_lot = wins.groupBy("house_id", "lot_id").agg(
        F.max("house_category").alias("house_category"),
        F.max("attributed_source").alias("attributed_source"),
        F.max("hammer_price_eur").alias("hammer_price_eur"),
    )
    cleaned = F.lower(F.trim(F.col("house_category")))
    category = F.when(cleaned.isNull() | (cleaned == ""), F.lit("unknown")).otherwise(cleaned)
    out = per_lot.groupBy(
        category.alias("category"),
        F.coalesce(F.col("attributed_source"), F.lit(settings.unknown_source)).alias("source"),
    ).agg(
        F.count(F.lit(1)).alias("lots_won"),
        F.sum("hammer_price_eur").cast(SUM4).alias("hammer_eur"),
        F.count("hammer_price_eur").alias("_priced"),
    )
    return out.select(
        "category", "source", "lots_won", "hammer_eur",
        F.try_divide(F.col("hammer_eur").cast("double"), F.col("_priced").cast("double")).alias("mean_hammer_eur"),
    )


def wins_by_source(settled: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per house and attributed source: lots won, EUR hammer and distinct winners."""
    wins = settled.where(F.col("outcome") == "win").withColumn(
        "source", F.coalesce(F.col("attributed_source"), F.lit(settings.unknown_source))
    )
    return wins.groupBy("house_id", "source").agg(
        F.count_distinct("lot_id").alias("lots_won"),
        F.coalesce(F.sum("hammer_price_eur"), F.lit(0)).cast(SUM4).alias("hammer_eur"),
        F.count_distinct("user_id").alias("winners"),
    )


def approx_sessions(events: DataFrame, houses_map: HouseMap, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct sessions per house and month (HyperLogLog++ sketch)."""
    rows = houses_map.apply(events.where(F.col("session_id").isNotNull())).where(F.col("house_id").isNotNull())
    return rows.groupBy("house_id", month_of(F.col("ts")).alias("month")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("session_id", rsd).alias("sessions_estimate"),
    )


def house_month_scorecard(clicks: DataFrame, regs: DataFrame, tracked: DataFrame, ledger: DataFrame,
                          lots: DataFrame, conversion: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Traffic, tracked and ledger bids, lots sold and EUR hammer per house month."""
    months = settings.billing_months
    parts = [
        clicks.select("house_id", "month", "clicks"),
        regs.groupBy("house_id", month_of(F.col("ts")).alias("month")).agg(F.count(F.lit(1)).alias("registrations")),
        tracked.groupBy("house_id", month_of(F.col("ts")).alias("month")).agg(F.count(F.lit(1)).alias("tracked_bids")),
        ledger.groupBy("house_id", month_of(F.col("bid_ts")).alias("month")).agg(F.count(F.lit(1)).alias("ledger_bids")),
        lots.where(F.col("hammer_price").isNotNull())
        .join(conversion.select("house_id", "lot_id", "hammer_eur"), ["house_id", "lot_id"], "left")
        .groupBy("house_id", "month")
        .agg(F.count(F.lit(1)).alias("lots_sold"), F.sum("hammer_eur").alias("hammer_eur")),
    ]
    parts = [p.where(F.col("month").isin(months)) for p in parts]
    out = reduce(lambda a, b: a.join(b, ["house_id", "month"], "full"), parts)
    values = ["clicks", "registrations", "tracked_bids", "ledger_bids", "lots_sold", "hammer_eur"]
    filled = out.select(
        "house_id", "month",
        *[F.coalesce(F.col(v), F.lit(0)).cast(SUM4 if v == "hammer_eur" else "bigint").alias(v) for v in values],
    )
    return filled.where(reduce(lambda a, b: a | b, [F.col(v) != 0 for v in values]))


def arrival_ranges(events: DataFrame) -> DataFrame:
    """Per arrival time the greatest event time, with the number of its range of arrivals as ``part``.

    Ranges hold about as many arrival times each, however closely these follow each other, and
    their numbers rise with time. The rows are checkpointed, as another run could draw other ranges.
    """
    arrivals = events.groupBy("received_ts").agg(F.max(F.unix_micros("ts")).alias("latest"))
    return checkpointed(arrivals.repartitionByRange("received_ts").withColumn("part", F.spark_partition_id()))


def latest_before(events: DataFrame) -> DataFrame:
    """Per arrival time the greatest event time (``latest_us``) among events that arrived strictly earlier.

    A running maximum over all arrivals without a task that sees them all: each range has its own,
    and only one row for each range is put in order to find what the ranges before it reached.
    """
    ranges = arrival_ranges(events)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranges.groupBy("part").agg(F.max("latest").alias("total")).select("part", F.max("total").over(earlier).alias("before"))
    within = Window.partitionBy("part").orderBy("received_ts").rowsBetween(Window.unboundedPreceding, -1)
    return ranges.join(before, "part").select("received_ts", F.greatest("before", F.max("latest").over(within)).alias("latest_us"))


def flag_late(events: DataFrame, prior_us: Column | None = None, delay_us: int = 86_400_000_000) -> DataFrame:
    """``events`` with ``late``: whether the event time is more than ``delay_us`` before the greatest
    event time among events that arrived strictly earlier, of all programs.

    ``prior_us`` is the greatest event time of arrivals that are not in ``events``. An event without
    an arrival time is not late by the others.
    """
    running = F.greatest("latest_us", (F.lit(None) if prior_us is None else prior_us).cast("bigint"))
    late = F.coalesce(F.unix_micros("ts") < running - F.lit(delay_us), F.lit(False))
    return events.join(latest_before(events), "received_ts", "left").select(*events.columns, late.alias("late"))


def late_by_watermark(events: DataFrame) -> DataFrame:
    """Per program and day: events, and those behind a one-day event-time watermark."""
    flagged = flag_late(events.select("program_id", "ts", "received_ts"))
    return flagged.groupBy("program_id", day_of(F.col("ts")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("late").alias("late_events"))
