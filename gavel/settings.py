"""Run parameters of the attribution pipeline.

Every date range, month list, source label and rate the analysis depends on is a
field here, so a run for another year, source or fee rule is a new ``Settings``
value rather than a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from datetime import datetime, timezone


def utc(year: int, month: int, day: int) -> datetime:
    """A UTC instant at midnight, usable as a Spark timestamp literal."""
    return datetime(year, month, day, tzinfo=timezone.utc)


@dataclass(frozen=True)
class Settings:
    # Lots and ledger bids: auctions ending in [period_start, period_end).
    period_start: datetime = utc(2025, 1, 1)
    period_end: datetime = utc(2026, 1, 1)
    # Placed-bid tracking events start a month earlier than other traffic.
    bid_events_start: datetime = utc(2024, 12, 1)
    # Marketplace catalog slices: (store, created from, created before).
    archive_slice: tuple = ("archive", utc(2024, 11, 1), utc(2025, 5, 31))
    live_slice: tuple = ("live", utc(2025, 6, 1), utc(2025, 12, 31))
    # The traffic source whose value is measured, and the other known label.
    focal_source: str = "aggregator"
    other_source: str = "other"
    unknown_source: str = "uncertain"
    total_label: str = "Total"
    # Ledger matching: gaps in whole seconds up to this count as strict.
    strict_tolerance_s: int = 1
    # Currency of placeholder wins for houses never seen with a tracked currency.
    default_currency: str = "SEK"
    # house_id -> currency code forced on that house's tracked bids.
    currency_overrides: dict = field(default_factory=dict)
    # Funnel months (inclusive text range) and the months left out of it.
    funnel_first_month: str = "2025-01"
    funnel_last_month: str = "2025-12"
    excluded_months: tuple = ("2025-06", "2025-07")
    # Months whose uplift does not count toward a house's tier (month suffixes).
    tier_excluded_suffixes: tuple = ("-06", "-07")
    # The twelve billing months of the year.
    billing_year: int = 2025
    # House commission credited on each win, as a fraction of hammer price.
    house_commission_rate: str = "0.015"
    # Price tier cut points (fractions of lots) and house uplift tier bounds in EUR.
    tier_cuts: tuple = (0.5, 0.8)
    uplift_tier_low: int = 10000
    uplift_tier_high: int = 100000
    # Relative accuracy of approximate quantiles (Spark's percentile_approx accuracy).
    quantile_accuracy: int = 10000

    def with_(self, **changes) -> "Settings":
        return replace(self, **changes)

    @property
    def billing_months(self) -> list[str]:
        return [f"{self.billing_year}-{m:02d}" for m in range(1, 13)]


DEFAULT = Settings()
