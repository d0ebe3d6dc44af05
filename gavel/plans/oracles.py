"""Reference SQL for DuckDB that restates what the queries return.

Each file in ``sql/`` defines one table with a single SELECT over the raw
input tables (read as views of the same names) or over other fragments it
lists in a ``-- needs:`` line. ``sql_for(name)`` assembles a fragment and its
dependencies into one self-contained statement (a WITH chain in dependency
order). Tests run it next to the Spark query and compare the rows.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

NEEDS = re.compile(r"^--\s*needs:\s*(.*)$", re.M)


@lru_cache(maxsize=None)
def fragments() -> dict[str, str]:
    folder = resources.files("gavel.plans") / "sql"
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}


def needs(name: str) -> list[str]:
    found = NEEDS.search(fragments()[name])
    return [n.strip() for n in found.group(1).split(",") if n.strip()] if found else []


def _order(name: str, seen: list[str]) -> list[str]:
    for dep in needs(name):
        if dep not in seen:
            _order(dep, seen)
    if name not in seen:
        seen.append(name)
    return seen


def _body(name: str) -> str:
    lines = [ln for ln in fragments()[name].splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def sql_for(name: str) -> str:
    """One statement computing ``name`` from the raw tables."""
    chain = _order(name, [])
    deps = chain[:-1]
    if not deps:
        return _body(name)
    ctes = ",\n".join(f"{d} AS (\n{_body(d)}\n)" for d in deps)
    return f"WITH {ctes}\n{_body(name)}"


def all_sql(names=None) -> dict[str, str]:
    """Statements for the given query names (default: every fragment)."""
    chosen = names if names is not None else fragments().keys()
    return {n: sql_for(n) for n in chosen if n in fragments()}
