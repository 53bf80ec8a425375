"""Joins whose broadcast side has a checked size bound.

A broadcast copies one side to every executor, so it is only safe for data
whose size is bounded.  :func:`bounded_broadcast` forces a broadcast only
when the side's row count is known (from a stored table's manifest, or
counted on request) and within a bound.  Otherwise it adds no hint and the
planner decides from its own size check: a side estimated under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast, anything larger is
joined by shuffling both sides, and adaptive execution re-checks the real
sizes at runtime (converting to a broadcast when a side turns out small, and
splitting skewed partitions when one key is hot).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Default bound on broadcast rows.  Dimension rows are narrow (tens of
#: bytes after pruning), so this keeps a broadcast well under 100 MB.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

_CONF_KEY = "starforge.broadcast.maxRows"


def max_broadcast_rows(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(_CONF_KEY, None)
    return int(value) if value else DEFAULT_MAX_BROADCAST_ROWS


def bounded_broadcast(df: DataFrame, max_rows: int | None = None, known_rows: int | None = None,
                      count: bool = False) -> DataFrame:
    """Hint ``df`` for broadcast only if it is known to hold at most ``max_rows`` rows.

    ``known_rows`` is a row count recorded when the table was written.  With
    ``count=True`` an unknown count is measured (one small job).  Without a
    count the planner's size-based choice stands.
    """
    limit = max_broadcast_rows(df) if max_rows is None else max_rows
    rows = known_rows
    if rows is None and count:
        rows = df.count()
    if rows is None:
        return df
    return F.broadcast(df) if rows <= limit else df
