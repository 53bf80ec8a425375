"""Approximate aggregates: distinct renters per month and duration percentiles.

Both use Spark's mergeable sketches, which aggregate partially on every task
and merge after the shuffle, so a month or a store holding a third of all
rows costs one small sketch per task rather than a sort of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.operational import latest_rentals

#: HyperLogLog++ relative standard deviation; 1% keeps estimates well inside 5%.
DISTINCT_RSD = 0.01

#: Percentile sketch accuracy: relative rank error about 1 / accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_renters_by_month(rental: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers per (year, month) of rental date, over all rows."""
    return (rental.groupBy(F.year("rental_date").cast("int").alias("year"),
                           F.month("rental_date").cast("int").alias("month_number"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("renters"))
            .orderBy("year", "month_number"))


def rental_hours(rental: DataFrame) -> DataFrame:
    """Returned rentals (latest versions) with their duration in hours."""
    current = latest_rentals(rental).filter(F.col("return_date").isNotNull())
    # Wall-clock difference: no session time zone (and so no daylight-saving
    # jump) takes part.
    micros = F.expr("timestampdiff(MICROSECOND, rental_date, return_date)")
    return current.select("rental_id", "staff_id", (micros / F.lit(3_600_000_000.0)).alias("hours"))


def approx_rental_duration_percentiles(rental: DataFrame, staff: DataFrame,
                                       accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of rental hours per store of the rental's staff."""
    stores = staff.select("staff_id", "store_id").dropDuplicates(["staff_id"])
    durations = rental_hours(rental).join(stores, "staff_id", "inner")
    return (durations.groupBy("store_id")
            .agg(F.count(F.lit(1)).alias("n_returned"),
                 F.percentile_approx("hours", [0.5, 0.9], accuracy).alias("_p"))
            .select("store_id", "n_returned",
                    F.col("_p")[0].cast("double").alias("p50_hours"),
                    F.col("_p")[1].cast("double").alias("p90_hours"))
            .orderBy("store_id"))
