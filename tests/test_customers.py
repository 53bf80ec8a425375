"""Persons under several ids, the risk of losing customers, and forecasts, within their allowed error."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge import jobs
from starforge.operators.components import smallest_linked
from starforge.plans.customers import churn_risk


def test_smallest_member_is_found_along_a_chain(spark):
    chain = [(i, f"{i // 2}a") for i in range(60)] + [(i, f"{(i + 1) // 2}b") for i in range(60)]
    links = spark.createDataFrame([*chain, (100, "x"), (101, "x"), (101, "x"), (102, None)], "member long, shares string")
    found = {r["member"]: r["smallest"] for r in smallest_linked(links).collect()}
    assert found == {**{i: 0 for i in range(60)}, 100: 100, 101: 100}
    assert smallest_linked(links.limit(0)).collect() == []


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_churn_risk_beats_one_share_for_all(spark, request, scale):
    source = request.getfixturevalue(scale)
    found = jobs.customer_churn_risk(spark, source).collect()
    days = jobs.fact_by_store(spark, source).select("customer_id", "full_date").distinct().collect()
    before = {r[0] for r in days if r[1] < dt.date(2006, 7, 1)}
    came = {r[0] for r in days if dt.date(2006, 7, 1) <= r[1] < dt.date(2006, 10, 1)}
    base = len(before - came) / len(before)
    error = lambda risk: sum((risk(r) - r["was_lost"]) ** 2 for r in found) / len(found)
    assert all(0 <= r["risk"] <= 1 for r in found)
    assert error(lambda r: r["risk"]) < error(lambda r: base) + (0.01 if len(found) < 200 else 0)


def test_later_rentals_change_no_risk(spark, sf0001):
    star = jobs.loaded_star(spark, sf0001)
    from dataclasses import replace

    cut = replace(star, tables={**star.tables, "fact_revenue": star.tables["fact_revenue"].filter("date_key < 20061001")})
    risks = lambda s: {r["customer_id"]: r["risk"] for r in churn_risk(s, jobs.CHURN_QUARTER, jobs.CHURN_LEARNT_FROM).collect()}
    assert risks(cut) == risks(star)


@pytest.mark.parametrize("scale", ["sf0001", "sf001"])
def test_forecast_beats_the_day_a_year_earlier(spark, request, scale):
    source = request.getfixturevalue(scale)
    forecast = jobs.store_rental_forecast(spark, source)
    sold = (jobs.fact_by_store(spark, source).groupBy("store_id", F.date_add("full_date", 364).alias("full_date"))
            .agg(F.sum("total_rental").alias("year_before")))
    ours, theirs = forecast.join(sold, ["store_id", "full_date"], "left").agg(
        F.sum(F.abs(F.col("forecast_rentals") - F.col("actual_rentals"))), F.sum(F.abs(F.coalesce("year_before", F.lit(0)) - F.col("actual_rentals")))).first()
    assert ours <= theirs
