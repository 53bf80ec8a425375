"""Surrogate keys: dense numbering at scale, continuation on append, lookups.

Parquet tables have no identity columns, a global ``row_number()`` runs in a
single task, and ``monotonically_increasing_id()`` depends on partitioning.
Dense keys are therefore assigned in three distributed steps:

1. range-partition the rows on a total order (the natural key), sort within
   partitions and write them, each tagged with its partition and position,
   to a scratch table in the shared checkpoint folder.  Writing pins the
   layout: range bounds are sampled and could differ between two
   evaluations of the same plan, and the written table cuts the lineage;
2. count rows per partition from the scratch table (one tiny row per
   partition reaches the driver) and turn the counts into offsets;
3. key = start + offset of the row's partition + its position.

The key of a row is then its rank in the natural-key order, so reruns on the
same input give the same keys whatever the partitioning or time zone.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast
from starforge.session import scratch_folder

_POS = "__sf_pos"
_PART = "__sf_part"
_LOW_BITS = (1 << 33) - 1


def _sort_columns(order_by: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order_by]


def assign_surrogate_keys(df: DataFrame, key: str, order_by: list[str], start: int = 1,
                          num_partitions: int | None = None) -> DataFrame:
    """Add ``key``: dense integers ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must be a total order of the rows (a unique natural key);
    nulls sort first.  The rows are materialised once in a scratch table, so
    the result can be used several times without renumbering.
    """
    spark = df.sparkSession
    cols = _sort_columns(order_by)
    folder = scratch_folder(spark, "keys")
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # (order is kept), so small inputs do not become many tiny files.
    ranged = (df.repartitionByRange(num_partitions, *cols) if num_partitions
              else df.repartitionByRange(*cols))
    # monotonically_increasing_id is (partition index << 33) + row position,
    # taken after the sort, so it records both in sorted order.
    (ranged.sortWithinPartitions(*cols)
     .withColumn(_POS, F.monotonically_increasing_id())
     .write.parquet(folder))
    stored = spark.read.parquet(folder)
    part = F.shiftright(F.col(_POS), 33)
    counts = {row[_PART]: row["count"] for row in stored.groupBy(part.alias(_PART)).count().collect()}
    n_parts = max(counts) + 1 if counts else 0
    sizes = [counts.get(p, 0) for p in range(n_parts)]
    offsets = [0] + list(accumulate(sizes))[:-1]
    offset_col = (F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]), (part + 1).cast("int"))
                  if offsets else F.lit(0).cast("long"))
    local = F.col(_POS).bitwiseAND(F.lit(_LOW_BITS))
    keyed = stored.withColumn(key, F.lit(start).cast("long") + offset_col + local)
    return keyed.select(key, *df.columns)


def next_key(dim: DataFrame, key: str) -> int:
    """The first key value above every key of ``dim`` (1 for an empty table)."""
    top = dim.agg(F.max(key).alias("m")).collect()[0]["m"]
    return 1 if top is None else int(top) + 1


def append_surrogate_keys(existing: DataFrame, new_rows: DataFrame, key: str, natural_key: list[str],
                          order_by: list[str] | None = None) -> DataFrame:
    """Key the rows of ``new_rows`` not yet in ``existing``, continuing above its highest key.

    Existing rows keep their keys; a natural key already present is not
    added again, so appending the same batch twice adds nothing.  Returns
    only the newly keyed rows.
    """
    known = existing.select(*[F.col(c).alias(f"__known_{c}") for c in natural_key])
    # Null-safe: an entry lacking a year or a length is the same member again.
    cond = None
    for c in natural_key:
        term = new_rows[c].eqNullSafe(known[f"__known_{c}"])
        cond = term if cond is None else cond & term
    fresh = new_rows.join(known, cond, "left_anti")
    return assign_surrogate_keys(fresh, key, order_by or natural_key, start=next_key(existing, key))


def lookup_keys(rows: DataFrame, dim: DataFrame, on: dict[str, str], keys: list[str],
                max_broadcast_rows: int | None = None, known_rows: int | None = None,
                count: bool = False) -> DataFrame:
    """Attach the surrogate ``keys`` of the dimension rows whose columns match.

    ``on`` maps a column of ``rows`` to a column of ``dim``.  The join is
    inner: unmatched rows drop and a natural value held by several dimension
    rows multiplies the row, which is the lookup semantics of the star's
    loads.  The dimension side is broadcast only when its row count is known
    (or, with ``count``, counted) to be within the bound.
    """
    renamed = {right: f"__lk_{i}" for i, right in enumerate(on.values())}
    side = dim.select(*[F.col(r).alias(a) for r, a in renamed.items()], *keys)
    side = bounded_broadcast(side, max_broadcast_rows, known_rows, count=count)
    cond = None
    for left, right in on.items():
        term = rows[left] == side[renamed[right]]
        cond = term if cond is None else cond & term
    return rows.join(side, cond, "inner").select(*[rows[c] for c in rows.columns], *[side[k] for k in keys])
