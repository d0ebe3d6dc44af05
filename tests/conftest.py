"""Shared fixtures: one local Spark session and builders for small input tables."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone
from decimal import Decimal

import pytest

from gavel.session import build_session

SCHEMAS = {
    "houses": "house_id long, house_name string, is_client boolean, program_alias string, site_url string, currency string",
    "fx_rates": "currency string, eur_rate decimal(12,8)",
    "pricing": "house_id long, pricing_type string, rate decimal(12,8), min_fee decimal(18,4), fixed_fee decimal(18,4), currency string, billing_months array<string>",
    "auctions": "house_id long, auction_id long, start_ts timestamp, end_ts timestamp",
    "inventory": "house_id long, lot_id long, auction_id long, category_name string, lot_end_ts timestamp",
    "lot_wins": "house_id long, lot_id long, amount decimal(18,4), bid_id long, winner_user_id long, premium_pct decimal(18,4), commission decimal(18,4)",
    "bid_audit": "house_id long, lot_id long, current_high_bid decimal(18,4), logged_ts timestamp",
    "entered_bids": "house_id long, ledger_bid_id long, lot_id long, user_id long, amount decimal(18,4), bid_ts timestamp, bid_type string",
    "tracking_events": "program_id string, url string, category string, action string, label string, value string, currency string, source string, session_id long, ts timestamp, received_ts timestamp",
    "click_events": "program_id string, url string, ts timestamp, session_id long",
    "listings": "listing_id long, title string, url string, house_id long, category_id long, category_name string, created timestamp, updated timestamp, store string",
}


def ts(text: str) -> datetime:
    """A UTC timestamp from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def dec(x) -> Decimal | None:
    return None if x is None else Decimal(str(x))


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=4, app="gavel-tests")
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="gavel-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


def frames(spark, **rows):
    """DataFrames in the raw-table schemas; tables not given are empty."""
    out = {}
    for name, schema in SCHEMAS.items():
        out[name] = spark.createDataFrame(rows.get(name, []), schema)
    return out
