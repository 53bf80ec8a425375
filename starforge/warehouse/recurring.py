"""The recurring load: bring the star up to date one calendar quarter at a time.

Each quarter in which rental or payment rows arrived is merged into the stored
star (see ``incremental``) and then noted in the warehouse's ``load_log`` table.
A run loads only quarters that the log lacks or that have got more rows since,
so it can be started again after a stop: a quarter merged but not yet noted is
merged once more, which changes nothing.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.sources.operational import Sources
from starforge.warehouse.incremental import refresh_star
from starforge.warehouse.load import full_load
from starforge.warehouse.store import Warehouse

LOG_TABLE = "load_log"

LOG_SCHEMA = ("quarter_start date, new_rental_rows bigint, new_payment_rows bigint, calendar_days bigint, "
              "fact_rows bigint, total_rentals bigint, total_revenue decimal(18,2)")


def arrivals(src: Sources) -> DataFrame:
    """Rental and payment rows per quarter of their arrival, repeats included.

    Rentals arrive at ``last_update``, an instant taken in UTC whatever the
    session's zone, and payments at ``payment_date``.
    """
    utc_date = F.date_from_unix_date(F.floor(F.unix_seconds("last_update") / 86400).cast("int"))
    rows = (src.rental.select(utc_date.alias("arrived"), F.lit(1).alias("rental"), F.lit(0).alias("payment"))
            .unionByName(src.payment.select(F.to_date("payment_date").alias("arrived"), F.lit(0).alias("rental"),
                                            F.lit(1).alias("payment"))))
    return (rows.filter(F.col("arrived").isNotNull()).groupBy(F.trunc("arrived", "quarter").alias("quarter_start"))
            .agg(F.sum("rental").alias("new_rental_rows"), F.sum("payment").alias("new_payment_rows")))


def _next_quarter(start: _dt.date) -> _dt.date:
    return start.replace(year=start.year + start.month // 10, month=(start.month + 2) % 12 + 1)


def _arrived_in(src: Sources, start: _dt.date) -> tuple[DataFrame, DataFrame]:
    """The rental and payment rows of one quarter."""
    begin, end = (_dt.datetime.combine(d, _dt.time()) for d in (start, _next_quarter(start)))
    instant = lambda t: F.lit(t.replace(tzinfo=_dt.timezone.utc))
    wall = lambda t: F.lit(t.isoformat(" ")).cast("timestamp_ntz")
    return (src.rental.filter((F.col("last_update") >= instant(begin)) & (F.col("last_update") < instant(end))),
            src.payment.filter((F.col("payment_date") >= wall(begin)) & (F.col("payment_date") < wall(end))))


def load_log(wh: Warehouse) -> DataFrame:
    """What the star held after each load; empty before the first."""
    live = wh.live_versions()
    return wh.read(live[LOG_TABLE]) if LOG_TABLE in live else wh.spark.createDataFrame([], LOG_SCHEMA)


def load_quarters(wh: Warehouse, src: Sources) -> DataFrame:
    """Load every quarter of ``src`` that the star lacks, in time order, and return the log.

    The tables besides rentals and payments are taken as they are now.
    """
    # One row per quarter of history.
    noted = {r["quarter_start"]: tuple(r)[:3] for r in load_log(wh).collect()}
    due = [tuple(r) for r in arrivals(src).orderBy("quarter_start").collect() if noted.get(r[0]) != tuple(r)]
    compared = False
    for start, *n_rows in due:
        rentals, payments = _arrived_in(src, start)
        if wh.live_versions():
            star, compared = refresh_star(wh, src, rentals, payments, reference_changed=not compared), True
        else:
            star, _ = full_load(wh.spark, src.replace(rental=rentals, payment=payments), wh.root)
            compared = True
        held = star.tables["fact_summary"].agg(
            F.lit(start).alias("quarter_start"), F.lit(n_rows[0]).alias("new_rental_rows"),
            F.lit(n_rows[1]).alias("new_payment_rows"), F.lit(star.counts["dim_time"]).alias("calendar_days"),
            F.lit(star.counts["fact_revenue"]).alias("fact_rows"), F.coalesce(F.sum("total_rental"), F.lit(0)).alias("total_rentals"),
            F.coalesce(F.sum("total_revenue"), F.lit(0)).alias("total_revenue"))
        row = held.select(*(F.col(c).cast(kind).alias(c) for c, kind in
                            (column.strip().split(" ") for column in LOG_SCHEMA.split(", "))))
        log = load_log(wh).filter(F.col("quarter_start") != F.lit(start)).unionByName(row)
        wh.commit({LOG_TABLE: wh.write_table(LOG_TABLE, log.coalesce(1))})
    return load_log(wh).orderBy("quarter_start")
