"""Column expressions shared by the operators; all are built-in Spark functions."""

from gavel.functions.money import (
    MONEY,
    RATE,
    SUM_MONEY,
    half_up,
    percent_of,
    ratio,
    times_rate,
)
from gavel.functions.text import decimal_text, lot_id_from_url, lot_ref_from_url, parse_amount
from gavel.functions.time import day_of, month_of

__all__ = [
    "MONEY",
    "RATE",
    "SUM_MONEY",
    "half_up",
    "percent_of",
    "ratio",
    "times_rate",
    "decimal_text",
    "lot_id_from_url",
    "lot_ref_from_url",
    "parse_amount",
    "day_of",
    "month_of",
]
