"""Integrity checks that return their findings as DataFrames.

Parquet tables accept declared constraints without enforcing them, so the
warehouse checks its tables itself before publishing.  Every check is an
aggregate that combines map-side: keys are counted before any shuffle, so a
key held by a third of all rows still costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, columns: list[str]) -> DataFrame:
    """Values of ``columns`` held by more than one row, with their row counts.

    Rows with a null in any checked column are skipped (nulls belong to
    :func:`check_not_null`).  Values compare exactly.
    """
    present = df.select(*columns).dropna(how="any", subset=columns)
    return present.groupBy(*columns).agg(F.count(F.lit(1)).alias("n_rows")).filter(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column: ``column_name`` and the number of null rows (zero included)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    return _unpivot(counts, columns, "column_name", "n_rows")


def check_foreign_key(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """One row: the number of ``fact`` rows whose non-null ``key`` has no ``dim`` row.

    The fact is first reduced to one count per key value (map-side), so the
    anti-join handles one row per distinct key however skewed the fact is.
    """
    dim_key = dim_key or key
    per_key = (fact.select(F.col(key).alias("_k")).filter(F.col("_k").isNotNull())
               .groupBy("_k").agg(F.count(F.lit(1)).alias("_n")))
    keys = dim.select(F.col(dim_key).alias("_k"))
    orphans = per_key.join(keys, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"))


def too_long(column: str, max_chars: int) -> Column:
    """Count of non-null strings longer than ``max_chars`` code points."""
    return F.count_if(F.char_length(F.col(column)) > max_chars)


def out_of_range(column: str, low, high) -> Column:
    """Count of non-null numbers outside ``[low, high]``."""
    c = F.col(column)
    return F.count_if((c < F.lit(low)) | (c > F.lit(high)))


def check_domains(df: DataFrame, spec: list[tuple[str, str, object]]) -> DataFrame:
    """Count values outside declared domains.

    ``spec`` holds ``(column, rule, bound)`` with rule ``'too_long'`` (bound:
    maximum characters) or ``'too_large'`` (bound: ``(low, high)``).  Returns
    ``column_name, rule, n_rows`` for every entry, zero counts included, from
    a single pass over ``df``.
    """
    aggs = []
    labels = []
    for i, (column, rule, bound) in enumerate(spec):
        if rule == "too_long":
            expr = too_long(column, int(bound))
        elif rule == "too_large":
            low, high = bound
            expr = out_of_range(column, low, high)
        else:
            raise ValueError(f"unknown domain rule {rule!r}")
        name = f"_c{i}"
        aggs.append(expr.alias(name))
        labels.append((name, column, rule))
    counts = df.agg(*aggs)
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule"),
                 F.col(name).cast("long").alias("n_rows"))
        for name, column, rule in labels])).alias("s"))
    return stacked.select("s.column_name", "s.rule", "s.n_rows")


def _unpivot(one_row: DataFrame, columns: list[str], name_col: str, value_col: str) -> DataFrame:
    stacked = one_row.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name_col), F.col(c).cast("long").alias(value_col)) for c in columns])).alias("s"))
    return stacked.select(f"s.{name_col}", f"s.{value_col}")
