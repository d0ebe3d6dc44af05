"""The raw input tables of one analysis, read from a folder of Parquet files."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

# Inputs: house, FX and fee dimensions; per-house operational extracts; the
# tracking streams; and the marketplace catalog.
RAW_TABLES = (
    "houses",
    "fx_rates",
    "pricing",
    "auctions",
    "inventory",
    "lot_wins",
    "bid_audit",
    "entered_bids",
    "tracking_events",
    "click_events",
    "listings",
)


@dataclass
class RawTables:
    """Lazily opened raw tables; ``overrides`` replaces any table by a DataFrame."""

    spark: SparkSession
    root: str
    overrides: dict = field(default_factory=dict)
    _cache: dict = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        return self._cache[name]

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "RawTables":
        return cls(spark, root="", overrides=dict(frames))


def read_table(spark: SparkSession, name_or_path: str, time_column: str | None = None, start=None, end=None) -> DataFrame:
    """A catalog table or Parquet path, optionally limited to ``[start, end)`` on
    ``time_column`` (the filter is pushed into the scan)."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(name_or_path) if "/" in name_or_path else spark.table(name_or_path)
    if time_column is not None:
        if start is not None:
            df = df.where(F.col(time_column) >= F.lit(start))
        if end is not None:
            df = df.where(F.col(time_column) < F.lit(end))
    return df
