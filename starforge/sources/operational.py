"""Reading the operational tables and reducing their change extracts.

``rental`` is an append-only change extract: a rental appears when opened
and again when returned, and some rows arrive twice.  ``payment`` rows may
arrive twice as identical copies.  Every job that counts money or rentals
first reduces these to one row per business key.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.text import fold_case_accents
from starforge.sources.schemas import SOURCE_SCHEMAS


class Sources:
    """The twelve operational tables as DataFrames, each opened when it is first used.

    A job thus reads, and needs, only the tables it names.
    """

    def __init__(self, **frames: DataFrame | Callable[[], DataFrame]):
        self._frames = frames

    def __getattr__(self, name: str) -> DataFrame:
        frames = self.__dict__.get("_frames", {})
        if name not in frames:
            raise AttributeError(name)
        if not isinstance(frames[name], DataFrame):
            frames[name] = frames[name]()
        return frames[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replace(self, **frames: DataFrame) -> "Sources":
        return Sources(**{**self._frames, **frames})

    @staticmethod
    def from_frames(frames: dict[str, DataFrame]) -> "Sources":
        """Build from ready DataFrames, conforming each to its declared schema."""
        return Sources(**{name: conform(frames[name], name) for name in SOURCE_SCHEMAS})


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` in order, cast to their types.

    Columns the frame lacks become typed nulls, so a narrow test frame or an
    older extract still fits the declared schema.
    """
    schema = SOURCE_SCHEMAS[name]
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_source(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one operational table stored as ``{location}/{name}.parquet``."""
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(f"{location.rstrip('/')}/{name}.parquet")


def read_sources(spark: SparkSession, location: str) -> Sources:
    """Read the twelve operational tables from ``location`` with declared schemas.

    Nothing is scanned here: each table is a lazy Parquet scan whose column
    pruning and filter pushdown are decided by the jobs that use it.
    """
    return Sources(**{name: partial(read_source, spark, location, name) for name in SOURCE_SCHEMAS})


# ---------------------------------------------------------------------------
# Version reduction
# ---------------------------------------------------------------------------

def latest_version(df: DataFrame, key: list[str] | str, version: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``version`` value.

    Written as one aggregate of ``max_by(column, version)`` per column: it
    hash-aggregates and combines versions map-side before the shuffle on the
    key.  A null in the latest version stays null.  Rows sharing a key and a
    version must be identical (copies), so no tie is left to chance.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != version]
    aggs = [F.max_by(F.col(c), F.col(version)).alias(c) for c in others] + [F.max(version).alias(version)]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def latest_rentals(rental: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ``rental_id``: its latest version by ``last_update``.

    ``columns`` limits the columns carried (``rental_id`` and
    ``last_update`` are always kept), so unused ones are never read.
    """
    if columns is not None:
        keep = ["rental_id"] + [c for c in columns if c not in ("rental_id", "last_update")] + ["last_update"]
        rental = rental.select(*keep)
    return latest_version(rental, "rental_id", "last_update")


def unique_payments(payment: DataFrame) -> DataFrame:
    """One row per ``payment_id``; repeated rows are identical copies."""
    return payment.dropDuplicates(["payment_id"])


def payments_per_rental(payment: DataFrame) -> DataFrame:
    """Per ``rental_id``: the number of distinct payments and their summed amount.

    Payments without a rental are dropped before any shuffle.  Two partial
    aggregates keep every hot spot small: copies of a payment collapse
    map-side on ``(rental_id, payment_id)``, and the per-rental count and sum
    combine map-side again before the shuffle on ``rental_id``, so neither a
    payment sent many times nor a rental with many payments lands whole in
    one task.  The result is hash-partitioned on ``rental_id``, so a join
    with the rental versions adds no exchange on this side.
    """
    linked = payment.select("rental_id", "payment_id", "amount").filter(F.col("rental_id").isNotNull())
    per_payment = linked.groupBy("rental_id", "payment_id").agg(F.max("amount").alias("amount"))
    return per_payment.groupBy("rental_id").agg(
        F.count(F.lit(1)).alias("n_payments"),
        F.sum("amount").alias("amount"),
    )



def unify_names(src: Sources) -> Sources:
    """``src`` with category names and film titles that differ only in case or accents made equal.

    All of them take the spelling that comes first in code-point order, so a
    star built from the result looks names up ignoring case and accents.
    """
    def unified(df: DataFrame, name: str) -> DataFrame:
        alike = Window.partitionBy(fold_case_accents(name))
        return df.withColumn(name, F.min(name).over(alike))

    return src.replace(category=unified(src.category, "name"), film=unified(src.film, "title"))
