"""Row-level comparison of a Spark result with a DuckDB result.

Values are normalised to plain Python forms (timestamps to UTC, decimals to
``Decimal``, floats rounded to 9 places or 12 digits) and rows compared as multisets.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        # Sums of doubles depend on their order beyond twelve digits.
        return None if math.isnan(v) else round(v, 9) if abs(v) < 1000 else float(f"{v:.12g}")
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v).normalize()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalised_rows(rows, columns):
    out = []
    for r in rows:
        out.append(tuple(_norm(r[c] if not isinstance(r, tuple) else r[i]) for i, c in enumerate(columns)))
    return out


def diff(spark_rows, duck_rows, limit: int = 5) -> str | None:
    """None when both multisets are equal, else a short description."""
    a, b = Counter(spark_rows), Counter(duck_rows)
    if a == b:
        return None
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return (f"spark rows={sum(a.values())} duckdb rows={sum(b.values())}\n"
            f"only in spark: {only_a}\nonly in duckdb: {only_b}")
