"""Streaming jobs equal their batch definitions for any split into micro-batches.

Inputs are small rows built here (sessions, programs and amounts are made up
for the test) written as several Parquet files, read one file per trigger.
A second run on the same checkpoint processes nothing new and changes nothing.
"""

from __future__ import annotations

import random
import tempfile
from datetime import timedelta

import pytest

from conftest import SCHEMAS, ts
from gavel.operators import audits
from gavel.operators.tracking import HouseMap

HOUSES = [(1, "One", True, "one", "https://one.example", "SEK"), (2, "Two", True, None, "https://two.example", "EUR")]


def _events():
    rows = []
    base = [
        ("one", "https://one.example/lot/5", "bid", "placed", "Vase", "100", "SEK", "aggregator", 11, "2025-03-01 10:00:00"),
        ("one", "https://one.example/lot/5", "bid", "placed", "Vase", "120", "SEK", "other", 12, "2025-03-01 10:10:00"),
        ("one", "https://one.example/lot/5", "lot", "view", "Vase", None, None, "other", 11, "2025-03-01 10:20:00"),
        ("one", "https://one.example/lot/6", "bid", "placed", None, "50", "SEK", None, 11, "2025-03-01 11:30:00"),
        ("2", "https://two.example/lot/9", "registration", "completed", None, None, None, "aggregator", 21, "2025-03-02 08:00:00"),
        ("2", "https://two.example/lot/9", "bid", "placed", "Ring", "75", "EUR", "aggregator", 21, "2025-03-02 08:05:00"),
        ("one", "https://one.example/lot/5", "bid", "placed", "Vase", "130", "SEK", "other", 11, "2025-03-01 10:35:00"),
    ]
    for i, r in enumerate(base):
        t = ts(r[-1])
        rows.append((*r[:-1], t, t.replace(second=30)))
    # A redelivery (same event, later arrival) and an arrival two days after its event.
    rows.append((*base[0][:-1], ts(base[0][-1]), ts("2025-03-01 10:05:00")))
    rows.append(("one", "https://one.example/lot/5", "bid", "placed", "Vase", "90", "SEK", "other", 11,
                 ts("2025-03-01 09:50:00"), ts("2025-03-03 12:00:00")))
    # Behind the one-day watermark: more than a day before the latest earlier event.
    rows.append(("2", "https://two.example/lot/9", "lot", "view", "Ring", None, None, "other", 13,
                 ts("2025-02-20 09:00:00"), ts("2025-03-03 12:30:00")))
    return rows


@pytest.fixture(scope="module")
def stream_inputs(spark):
    folder = tempfile.mkdtemp(prefix="gavel-stream-test-")
    events = spark.createDataFrame(_events(), SCHEMAS["tracking_events"])
    ordered = events.orderBy("received_ts").collect()
    # Three files in arrival order: three micro-batches with one file per trigger.
    for i, chunk in enumerate([ordered[:3], ordered[3:6], ordered[6:]]):
        spark.createDataFrame(chunk, events.schema).coalesce(1).write.parquet(f"{folder}/events/part={i}")
    return folder, events


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(f"{folder}/events")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def windows_of(out):
    return sorted(tuple(r) for r in out.select("session_id", "window_start", "window_end", "events", "bid_events", "view_events", "registrations").collect())


def made_up_events(spark, n, seed, seconds):
    """Invented events, ``n`` of them, that all arrive within ``seconds``; some share their arrival time."""
    r = random.Random(seed)
    start = ts("2025-05-01 12:00:00")
    kinds = [("bid", "placed"), ("bid", "failed"), ("lot", "view"), ("registration", "completed")]
    rows = [("one", None, *r.choice(kinds), None, None, None, None, r.choice([None, 1, 1, 1, 2, 3]),
             start - timedelta(minutes=r.choice([30, 1]) * r.randrange(150)),
             start + timedelta(milliseconds=r.randrange(seconds * 1000 // 7) * 7)) for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMAS["tracking_events"])


def test_late_events_of_a_bulk_delivery_spread_over_ranges(spark):
    events = made_up_events(spark, 1500, 3, 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in audits.arrival_ranges(events).groupBy("part").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(sizes) == 4 and max(sizes) < 2 * min(sizes)
    rows = events.select("ts", "received_ts").collect()
    delay = timedelta(hours=40)
    late = [r for r in rows if any(o["received_ts"] < r["received_ts"] and o["ts"] - r["ts"] > delay for o in rows)]
    flagged = audits.flag_late(events, delay_us=int(delay.total_seconds() * 1_000_000))
    assert flagged.columns == [*events.columns, "late"] and flagged.count() == len(rows)
    assert sorted((r["ts"], r["received_ts"]) for r in flagged.where("late").collect()) == sorted((r["ts"], r["received_ts"]) for r in late)
    assert late
