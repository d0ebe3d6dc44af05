"""Rebuild, restartable per-house extract, and month-by-month refresh of tables.

* ``full_rebuild`` builds every published table in dependency order into a new
  run folder; an exception stops it at the first failing table, and the folder
  is marked complete only after the last table is written.
* ``extract_lots_by_house`` loads the lots table one house at a time. Each
  house is a committed part: a restart skips houses already committed and
  rewrites the others into fresh attempts, so no house appears twice and rows
  of a half-written attempt are never visible.
* ``refresh_month`` upserts one auction month of the lots table by house and
  lot: the month's part is replaced as a whole (so lots no longer produced
  disappear) and a lot that moved month keeps the row of its latest refresh.
"""

from __future__ import annotations

import random
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gavel.functions import month_of
from gavel.operators import ingest
from gavel.plans.pipeline import Pipeline
from gavel.session import prepare, run_folder
from gavel.settings import DEFAULT, Settings, utc
from gavel.sources.sinks import PartedTable, file_layout
from gavel.sources.tables import RawTables

LOT = ["house_id", "lot_id"]


def full_rebuild(spark: SparkSession, input_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild all published tables; returns (table, path, rows) per table."""
    p = Pipeline.open(spark, input_dir, settings)
    p.build_all()
    rows = [(name, p.warehouse.path(name), p.warehouse.read(name).count()) for name in p.warehouse.tables]
    spark.createDataFrame([(p.warehouse.root, len(rows))], "root string, tables int").coalesce(1).write.json(
        f"{p.warehouse.root}/_complete"
    )
    return spark.createDataFrame(rows, "table string, path string, rows long")


# Reports and the published tables that hold their rows.
PUBLISHED_REPORTS = {
    "lot_results_extract": "lots", "ledger_bids_extract": "ledger_bids", "catalog_extract": "catalog",
    "catalog_archive": "catalog_archive", "catalog_live": "catalog_live", "monthly_clicks": "monthly_clicks",
    "registrations_extract": "registrations", "tracked_bids_extract": "tracked_bids", "clean_tracked_bids": "clean_bids",
    "lot_bids": "lot_bids", "attributed_bids": "attributed_bids", "settled_bids": "settled_bids",
    "lot_price_tiers": "lot_price_tiers", "bids_by_tier": "bids_by_tier", "settled_by_tier": "settled_by_tier",
    "lot_uplift": "lot_uplift", "funnel_wide": "funnel_wide", "funnel_long": "funnel_long",
    "funnel_report": "funnel_report", "monthly_fees": "monthly_fees",
}
# The tables people look rows up in, and the columns they do so by.
LOOKUPS = {
    "catalog_extract": ("lot_ref", "category_id"), "clean_tracked_bids": ("lot_id", "house_id"), "lot_bids": ("lot_id", "house_id"),
    "attributed_bids": ("lot_id", "house_id"), "settled_bids": ("lot_id", "house_id"), "lot_uplift": ("lot_id",),
    "bids_by_tier": ("price_tier", "attributed_source"), "settled_by_tier": ("price_tier", "attributed_source"),
}


def published_tables(spark: SparkSession, input_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Rebuild all tables, then list what a reader finds under each published name."""
    Pipeline.open(spark, input_dir, settings).build_all()
    found = []
    for report, table in PUBLISHED_REPORTS.items():
        known = spark.catalog.getTable(f"gavel_{table}")
        found.append((report, known.description, spark.table(known.name).count()))
    return spark.createDataFrame(found, "table_name string, description string, row_count bigint")


def clustered_tables(spark: SparkSession, input_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """Publish the large tables once more, clustered for lookups, and report the layout of their files."""
    p = Pipeline.open(spark, input_dir, settings)
    built = {"catalog_extract": p.catalog, "clean_tracked_bids": p.clean_bids, "lot_bids": p.lot_bids,
             "attributed_bids": p.attributed_bids, "settled_bids": p.settled_bids, "lot_uplift": p.lot_uplift,
             "bids_by_tier": p.bids_by_tier, "settled_by_tier": p.settled_by_tier}
    layouts = []
    for report, columns in LOOKUPS.items():
        about = f"{p.DESCRIPTIONS[PUBLISHED_REPORTS[report]]} Clustered by {', '.join(columns)}."
        table = p.warehouse.publish_clustered(built[report], f"{PUBLISHED_REPORTS[report]}_lookup", columns, about)
        layouts.append(file_layout(table, columns[0]).select(F.lit(report).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, layouts)


def house_ids(raw: RawTables) -> list[int]:
    return [r["house_id"] for r in raw.houses.select("house_id").distinct().orderBy("house_id").toLocalIterator()]


def load_house(raw: RawTables, table: PartedTable, house_id: int, settings: Settings = DEFAULT) -> None:
    """Extract one house's lots and commit them as that house's part."""
    one = {name: raw.table(name).where(F.col("house_id") == house_id)
           for name in ("auctions", "inventory", "lot_wins", "bid_audit")}
    lots = ingest.lot_results(one["auctions"], one["inventory"], one["lot_wins"], one["bid_audit"], settings)
    table.write_part(lots, f"house-{house_id}")


def extract_lots_by_house(raw: RawTables, table: PartedTable, settings: Settings = DEFAULT) -> DataFrame:
    """Load every house not yet committed; safe to rerun after any interruption."""
    done = set(table.commits())
    for house in house_ids(raw):
        if f"house-{house}" not in done:
            load_house(raw, table, house, settings)
    return table.read()


def resume_house_extract(spark: SparkSession, input_dir: str, folder: str | None = None) -> DataFrame:
    """The lots table, loaded house by house; called again with the same ``folder`` it
    continues an interrupted load. By default it starts a new one."""
    prepare(spark)
    raw = RawTables(spark, input_dir)
    table = PartedTable(spark, folder or run_folder(spark, "lots-by-house"))
    return extract_lots_by_house(raw, table).select(*ingest.LOT_COLUMNS)


def month_bounds(month: str):
    year, mon = (int(x) for x in month.split("-"))
    nxt = (year + (mon == 12), 1 if mon == 12 else mon + 1)
    return utc(year, mon, 1), utc(nxt[0], nxt[1], 1)


def refresh_month(raw: RawTables, table: PartedTable, month: str, settings: Settings = DEFAULT) -> None:
    """Recompute one auction month of the lots table and replace that month's part.

    Lots whose latest row is of this month but which it no longer produces get
    a tombstone; else an older row of another month would show again.
    """
    start, end = month_bounds(month)
    window = settings.with_(period_start=max(start, settings.period_start), period_end=min(end, settings.period_end))
    lots = ingest.lot_results(raw.auctions, raw.inventory, raw.lot_wins, raw.bid_audit, window)
    produced = lots.where(month_of(F.col("end_ts")) == month).withColumn("_tombstone", F.lit(False))
    latest = table.read(key=LOT, tombstones=True)
    if latest is not None:
        before = latest.where(month_of(F.col("end_ts")) == month).select(*LOT)
        gone = before.join(produced.select(*LOT), LOT, "left_anti").withColumns(
            {"end_ts": F.lit(start).cast("timestamp"), "_tombstone": F.lit(True)})
        produced = produced.unionByName(gone, allowMissingColumns=True)
    table.write_part(produced, f"month-{month}")


def read_refreshed(table: PartedTable) -> DataFrame:
    return table.read(key=LOT)


def incremental_month_refresh(spark: SparkSession, input_dir: str, seed: int = 7) -> DataFrame:
    """Run every month of the year in a shuffled order, some twice, then read."""
    prepare(spark)
    raw = RawTables(spark, input_dir)
    table = PartedTable(spark, run_folder(spark, "lots-by-month"))
    months = DEFAULT.billing_months
    order = months + months[:3]
    random.Random(seed).shuffle(order)
    for m in order:
        refresh_month(raw, table, m)
    return read_refreshed(table).select(*ingest.LOT_COLUMNS)
