"""When a store had every copy of a film out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starforge.sources.operational import Sources, latest_rentals

_MICROS_OF_HOUR = 3_600_000_000


def _micros(column: str):
    """A wall-clock time as a number, whatever the session's time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01', {column})")


def copies_out(src: Sources) -> DataFrame:
    """``inventory_id``, ``start`` and ``end`` (microseconds) of the times at which a copy was out, none overlapping.

    A rental that was never returned lasts until the copy is next rented, or
    until the latest rental of all.
    """
    rentals = latest_rentals(src.rental, ["rental_date", "inventory_id", "return_date"]).select(
        "inventory_id", _micros("rental_date").alias("start"), _micros("return_date").alias("returned"))
    last = rentals.agg(F.max("start")).first()[0]
    later = Window.partitionBy("inventory_id").orderBy("start").rangeBetween(1, Window.unboundedFollowing)
    until = F.coalesce("returned", F.min("start").over(later), F.lit(last).cast("long"))
    times = rentals.withColumn("end", F.least(until, F.lit(last).cast("long"))).filter(F.col("end") > F.col("start"))
    so_far = Window.partitionBy("inventory_id").orderBy("start", "end")
    earlier = so_far.rowsBetween(Window.unboundedPreceding, -1)
    apart = F.coalesce(F.col("start") > F.max("end").over(earlier), F.lit(True)).cast("int")
    return (times.withColumn("apart", apart).withColumn("outing", F.sum("apart").over(so_far))
            .groupBy("inventory_id", "outing").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .drop("outing"))


def film_stockouts(src: Sources) -> DataFrame:
    """How often and how long each store had all its copies of a film out.

    Each copy's outings become steps up and down in the number of copies out;
    stretches at which it equals the store's copies are counted and measured.
    """
    place = ["store_id", "film_id"]
    copies = src.inventory.select("inventory_id", *place)
    steps = (copies_out(src).join(copies, "inventory_id")
             .select(*place, F.explode(F.array(F.struct(F.col("start").alias("at"), F.lit(1).alias("step")),
                                               F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("s"))
             .groupBy(*place, "s.at").agg(F.sum("s.step").alias("step")).filter("step != 0"))
    held = copies.groupBy(*place).agg(F.count("*").alias("copies"))
    in_time = Window.partitionBy(*place).orderBy("at")
    stretches = (steps.withColumn("out", F.sum("step").over(in_time)).withColumn("until", F.lead("at").over(in_time))
                 .join(held, place).filter(F.col("out") == F.col("copies")))
    films = src.film.select("film_id", F.col("title").alias("film_title"))
    return (stretches.groupBy(*place, "copies")
            .agg(F.count("*").alias("stockouts"), (F.sum(F.col("until") - F.col("at")) / _MICROS_OF_HOUR).alias("hours_out"))
            .join(films, "film_id", "left").select(*place, "film_title", "copies", "stockouts", "hours_out"))
