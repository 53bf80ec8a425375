"""Grouping records that are linked directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import scratch_folder


def smallest_linked(links: DataFrame) -> DataFrame:
    """The smallest member of each member's group.

    ``links`` has ``member`` (a number) and ``shares``, any value that links the
    members having it.  Returns ``member`` and ``smallest``.  Each round every
    value, then every member, takes the smallest member it has met, and a member
    goes on to what that one has met.  Values are only ever reduced to one row,
    so one that very many members share makes no pairs.  The rounds' results are
    written tables; only a count reaches the driver.
    """
    spark = links.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        folder = scratch_folder(spark, "linked")
        df.write.parquet(folder)
        return spark.read.parquet(folder)

    links = stored(links.select("member", "shares").dropna().distinct())
    met = stored(links.select("member", F.col("member").alias("smallest")).distinct())
    while True:
        of_value = links.join(met, "member").groupBy("shares").agg(F.min("smallest").alias("smallest"))
        nearest = links.join(of_value, "shares").groupBy("member").agg(F.min("smallest").alias("near"))
        onward = met.select(F.col("member").alias("near"), F.col("smallest").alias("far"))
        step = stored(met.join(nearest, "member").join(onward, "near")
                      .select("member", F.least("near", "far").alias("smallest"),
                              (F.least("near", "far") < F.col("smallest")).alias("moved")))
        met = step.select("member", "smallest")
        if step.filter("moved").isEmpty():
            return met
