"""Parsing of the text fields that tracking and catalog data carry."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# A plain decimal number: optional minus sign, digits, optional fraction.
PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"


def parse_amount(value: Column, scale: int = 4) -> Column:
    """Read a text bid value leniently as ``decimal(18, scale)``.

    Leading and trailing spaces are ignored; anything that is not a plain decimal
    number ('1 500', 'NaN', '', '1e3') gives NULL, as does a value too large for
    the money type.
    """
    text = F.trim(value)
    parsed = F.round(text.try_cast(DecimalType(38, 18)), scale)
    return F.when(text.rlike(PLAIN_NUMBER), parsed.try_cast(DecimalType(18, scale)))


def lot_id_from_url(url: Column) -> Column:
    """Trailing digits of the URL path before its first '?', as a long.

    '…/lot/12?x=1' gives 12; '…/lot/12/', a slug, or NULL give NULL.
    """
    path = F.substring_index(url, "?", 1)
    return F.regexp_substr(path, F.lit("[0-9]+$")).try_cast("bigint")


def lot_ref_from_url(url: Column) -> Column:
    """Text after the URL's last '/', unchanged (may be empty or carry a query)."""
    return F.substring_index(url, "/", -1)


def decimal_text(col: Column) -> Column:
    """Decimal text of an integral id, the form ids are joined on as text."""
    return col.cast("string")
