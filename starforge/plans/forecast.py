"""Forecasts of store activity from the star's history."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.joins import bounded_broadcast

#: Days back to the same weekday around the same time last year.
SEASON_LAGS = (350, 357, 364, 371, 378)

#: Last days before the forecast that give the level of a store younger than that.
RECENT_DAYS = 56


def daily_store_rentals(star) -> DataFrame:
    """Rentals per store and date (``store_id``, ``full_date``, ``rentals``); dates without any have no row."""
    calendar = bounded_broadcast(star.tables["dim_time"].select("date_key", "full_date"),
                                 known_rows=star.counts.get("dim_time"))
    stores = bounded_broadcast(star.tables["dim_store"].select("store_key", "store_id"),
                               known_rows=star.counts.get("dim_store"))
    return (star.tables["fact_revenue"].groupBy("date_key", "store_key")
            .agg(F.sum("total_rental").cast("long").alias("rentals"))
            .join(calendar, "date_key").join(stores, "store_key")
            .select("store_id", "full_date", "rentals"))


def store_rental_forecast(star, first: str, last: str) -> DataFrame:
    """Each store's expected rentals for every date from ``first`` to ``last``, beside the true ones.

    A date is expected to be like the same weekday of the five weeks around it
    last year, which keeps season and weekday and evens out single days.  A store
    that did not exist then gets its daily average of the last weeks.  Only
    dates before ``first`` are learnt from; stores without any have no row.
    """
    start, end = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    if (end - start).days >= min(SEASON_LAGS):
        raise ValueError(f"a forecast reaches at most {min(SEASON_LAGS)} days")
    daily = daily_store_rentals(star)
    history = daily.filter(F.col("full_date") < F.lit(start))
    recent = F.when(F.col("full_date") >= F.lit(start - _dt.timedelta(days=RECENT_DAYS)), F.col("rentals")).otherwise(0)
    stores = (history.groupBy("store_id").agg(F.min("full_date").alias("opened"), F.sum(recent).alias("recent"))
              .withColumn("level", F.col("recent") / F.least(F.datediff(F.lit(start), "opened"), F.lit(RECENT_DAYS))))
    alike = (stores.withColumn("full_date", F.explode(F.sequence(F.lit(start), F.lit(end))))
             .withColumn("lag", F.explode(F.array(*map(F.lit, SEASON_LAGS))))
             .withColumn("past_date", F.date_sub("full_date", F.col("lag"))))
    past = history.select("store_id", F.col("full_date").alias("past_date"), F.col("rentals").alias("past_rentals"))
    known = F.when(F.col("past_date") >= F.col("opened"), F.coalesce("past_rentals", F.lit(0)))
    expected = (alike.join(past, ["store_id", "past_date"], "left").groupBy("store_id", "full_date")
                .agg(F.coalesce(F.avg(known), F.first("level")).alias("forecast_rentals")))
    return (expected.join(daily, ["store_id", "full_date"], "left")
            .select("store_id", "full_date", "forecast_rentals", F.coalesce("rentals", F.lit(0)).alias("actual_rentals")))
