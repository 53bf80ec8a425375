"""Changing stored tables in place: new key columns and holiday marks."""

from __future__ import annotations

from collections.abc import Iterable

from starforge.plans.dimensions import mark_holidays
from starforge.warehouse.store import TableVersion, Warehouse


def evolve_fact_grain(wh: Warehouse, columns: list[str], after: str = "film_key",
                      table: str = "fact_revenue") -> TableVersion:
    """Grow the live fact by nullable ``bigint`` key columns placed after ``after``.

    The columns are declared over the files that are there, whose rows have no
    value for them, so no fact row is written.  Columns already present keep
    their values and take their place in the given order, so keys can be added
    one by one or together.
    """
    current = wh.live_versions()[table]
    if after not in current.column_names or after in columns:
        raise ValueError(f"no column {after!r} to place {columns} after")
    grown = wh.add_columns(current, [f"{c} bigint" for c in columns], after)
    if grown != current:
        wh.commit({table: grown})
    return grown


def mark_stored_holidays(wh: Warehouse, ranges: Iterable[tuple], table: str = "dim_time") -> TableVersion:
    """Mark holiday ranges in the stored calendar, for all later reports.

    The marked calendar must keep every row of the old one; it is written as a
    new version and published only then.
    """
    current = wh.live_versions()[table]
    marked = wh.write_table(table, mark_holidays(wh.read(current), list(ranges)))
    if marked.n_rows != current.n_rows:
        raise RuntimeError("marked calendar changed its row count; the live calendar is unchanged")
    wh.commit({table: marked})
    return marked
