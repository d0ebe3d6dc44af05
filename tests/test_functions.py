"""Column functions and small operator edge cases on rows built here."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from conftest import dec, frames, ts
from gavel.functions import lot_id_from_url, lot_ref_from_url, parse_amount, percent_of, ratio
from gavel.operators import matching, tiers, tracking
from gavel.sources.tables import RawTables


def test_parse_amount(spark):
    values = ["1500", "1500.00", " 1500 ", "1 500", "NaN", "", None, "-12.345678", "1e3", "+5", "12."]
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r[0] for r in df.select(parse_amount(F.col("value"))).collect()]
    assert got == [Decimal("1500.0000")] * 3 + [None] * 4 + [Decimal("-12.3457"), None, None, None]


def test_url_lot_ids(spark):
    urls = ["https://a.example/lot/12?x=1", "https://a.example/lot/12/", "https://a.example/lot/slug", None,
            "https://a.example/lot/99999999999999999999"]
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    rows = df.select(lot_id_from_url(F.col("url")), lot_ref_from_url(F.col("url"))).collect()
    assert [r[0] for r in rows] == [12, None, None, None, None]
    assert [r[1] for r in rows] == ["12?x=1", "", "slug", None, "99999999999999999999"]


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(dec("100.0000"), dec("2.5000"), 1, 8)], "a decimal(18,4), p decimal(18,4), n long, d long")
    row = df.select(percent_of(F.col("a"), F.col("p")).alias("prem"), ratio(F.col("n"), F.col("d"), 2).alias("r")).first()
    assert row["prem"] == Decimal("2.5000")
    assert row["r"] == 0.13  # 0.125 rounds half up


def test_ledger_id_compared_as_text(spark):
    # Two ledger bids within one second; as text '10' sorts before '9'.
    lot_bids = spark.createDataFrame(
        [(1, 1, dec(100), "u", ts("2025-03-01 10:00:00"))], "house_id long, lot_id long, amount decimal(18,4), url string, ts timestamp"
    )
    for c in matching.LOT_BID_COLUMNS:
        if c not in lot_bids.columns:
            lot_bids = lot_bids.withColumn(c, F.lit(None).cast("string"))
    lot_bids = lot_bids.withColumn("ts", F.col("ts").cast("timestamp")).withColumn("amount", F.col("amount").cast("decimal(18,4)"))
    ledger = spark.createDataFrame(
        [(1, 1, 9, 7, dec(100), ts("2025-03-01 10:00:00"), "manual"), (1, 1, 10, 8, dec(100), ts("2025-03-01 10:00:01"), "auto")],
        "house_id long, lot_id long, ledger_bid_id long, user_id long, amount decimal(18,4), bid_ts timestamp, bid_type string",
    )
    row = matching.match_bids(lot_bids, ledger).first()
    assert (row["ledger_bid_id"], row["match_type"]) == ("10", "strict")


def test_label_backfill_takes_smallest_lot(spark):
    houses = [(1, "One", True, "one", "https://one.example", "SEK")]
    events = [("one", f"https://one.example/lot/{lot}" if lot else "https://one.example/lot/x", "bid", "placed", "Lamp",
               "10", "SEK", "other", 1, ts("2025-03-01 10:00:00"), ts("2025-03-01 10:00:00")) for lot in (7, 5, None)]
    raw = RawTables.from_frames(spark, **frames(spark, houses=houses, tracking_events=events))
    hm = tracking.HouseMap.from_houses(raw.houses)
    got = sorted(r["lot_id"] for r in tracking.tracked_bids(tracking.bid_events(raw.tracking_events, hm)).collect())
    assert got == [5, 5, 7]


def test_shared_alias_split_by_site(spark):
    houses = [(1, "A", True, "hub", "https://a.example", "SEK"), (2, "B", True, "hub", "https://b.example", "SEK"),
              (3, "C", True, None, "https://c.example", "SEK")]
    raw = RawTables.from_frames(spark, **frames(spark, houses=houses))
    hm = tracking.HouseMap.from_houses(raw.houses)
    rows = [("hub", "https://b.example/lot/1"), ("hub", None), ("Hub", "https://a.example/lot/1"), ("3", None), ("03", None)]
    df = spark.createDataFrame(rows, "program_id string, url string")
    assert [r[0] for r in hm.apply(df).select("house_id").collect()] == [2, None, None, 3, None]


def test_exact_quantiles_match_sorting(spark):
    values = [Decimal(x) for x in [5, 1, 3, 3, 3, 9, 2, 8, 7, 3]]
    df = spark.createDataFrame([(v,) for v in values], "lot_price decimal(18,4)")
    found = tiers.exact_quantiles(df, "lot_price", [0.5, 0.8], cells=100)
    ordered = sorted(values)
    assert found["values"] == [ordered[4], ordered[7]]
    assert (found["min"], found["max"]) == (Decimal(1), Decimal(9))


def test_exact_quantiles_narrow_down_wide_and_repeated_prices(spark):
    values = [Decimal("0.0001"), Decimal("99999999999999.9999")] + [Decimal("250.5")] * 500 + [Decimal(k) / 100 for k in range(1, 300)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "lot_price decimal(18,4)")
    found = tiers.exact_quantiles(df, "lot_price", [0.0, 0.2, 0.5, 1.0], cells=7)
    ordered = sorted(values)
    assert found["values"] == [ordered[0], ordered[160], ordered[400], ordered[-1]]
    assert tiers.exact_quantiles(df.limit(0), "lot_price", [0.5])["values"] == [None]


def test_currency_override_changes_only_the_named_houses(spark):
    bids = spark.createDataFrame([(1, "EUR"), (2, "EUR"), (1, None)], "house_id long, currency string")
    assert [tuple(r) for r in tracking.override_currency(bids, {1: "SEK"}).collect()] == [(1, "SEK"), (2, "EUR"), (1, "SEK")]


def test_optional_fixes(spark):
    from gavel.functions.money import normalize_money
    from gavel.operators import funnel

    df = spark.createDataFrame([("12.34567",), ("bad",), (None,)], "m string")
    assert [r[0] for r in normalize_money(df, ["m"]).collect()] == [Decimal("12.3457"), None, None]

    clean = spark.createDataFrame([(1, "SEK"), (1, "SEK"), (1, "EUR"), (2, "DKK")], "house_id long, currency string")
    assert sorted(tuple(r) for r in matching.house_currencies(clean).collect()) == [(1, "EUR"), (1, "SEK"), (2, "DKK")]
    assert sorted(tuple(r) for r in matching.house_currencies(clean, single=True).collect()) == [(1, "SEK"), (2, "DKK")]

    cols = funnel.WIDE_COLUMNS
    base = {c: 0 for c in cols}
    rows = []
    for src in ("aggregator", "other"):
        r = dict(base, house_id="1", source=src, clicks=10, lots_with_bids=4, bids=2, bidders=1)
        rows.append(tuple(r[c] for c in cols))
    schema = ", ".join(f"{c} {'string' if c in ('house_id', 'source') else 'bigint'}" for c in cols)
    stats = spark.createDataFrame(rows, schema)
    default = funnel.funnel_totals(stats).where("house_id = 'Total' and source = 'Total'").first()
    fixed = funnel.funnel_totals(stats, dedupe_house_metrics=True).where("house_id = 'Total' and source = 'Total'").first()
    assert (default["clicks"], fixed["clicks"]) == (20, 10)
    assert (default["lots_with_bids"], fixed["lots_with_bids"]) == (8, 4)
