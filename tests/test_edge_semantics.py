"""Golden tests on the hand-sized edge fixture: the semantics that change results."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_fixture import edge_sources
from starforge.plans import reports as R
from starforge.plans import source_queries as Q
from starforge.plans.dimensions import mark_holidays
from starforge.plans.facts import build_fact, resolve_fact
from starforge.warehouse.load import full_load, write_dimensions, write_fact
from starforge.warehouse.store import Warehouse

D = Decimal


@pytest.fixture(scope="module")
def edge(spark):
    from starforge.session import scratch_folder

    src = edge_sources(spark)
    star, counts = full_load(spark, src, scratch_folder(spark, "edge"))
    return src, star, {r["table_name"]: r["n_rows"] for r in counts.collect()}


def test_dimension_sizes(edge):
    _, _, counts = edge
    assert counts == {"dim_time": 5, "dim_category": 2, "dim_film": 4, "dim_customer": 3, "dim_store": 2,
                      "fact_revenue": 5}


def test_final_fact_rows(edge):
    _, star, _ = edge
    rows = {tuple(r) for r in star.tables["fact_revenue"].drop("fact_id").collect()}
    assert rows == {
        (20050101, 1, 1, 1, 1, 3, D("3.50")),
        (20050404, 1, 2, 2, 2, 1, D("3.00")),
        (20050404, 2, 2, 2, 2, 1, D("3.00")),
        (20050614, 2, 3, 3, 2, 1, D("5.00")),
        (20050614, 2, 4, 3, 2, 1, D("5.00")),
    }
    ids = [r["fact_id"] for r in star.tables["fact_revenue"].collect()]
    assert len(set(ids)) == len(ids) and min(ids) >= 1


def test_film_grain_keeps_customer_without_store(edge, spark):
    src, star, _ = edge
    fact = build_fact(src, star.dims(), "film")
    rows = fact.collect()
    assert len(rows) == 6
    assert sum(r["total_revenue"] for r in rows) == D("26.50")


def test_calendar_attributes(edge):
    _, star, _ = edge
    first = star.tables["dim_time"].filter(F.col("date_key") == 20050101).collect()[0]
    assert first["week_of_year"] == 53 and first["year"] == 2005
    assert first["day_of_week"] == "Saturday" and first["is_weekend"] is True
    assert first["month"] == "January" and first["quarter"] == "Q1" and first["is_holiday"] is False


def test_day_type_split(edge):
    _, star, _ = edge
    got = {r["day_type"]: r["total_revenue"] for r in R.revenue_by_day_type(star).collect()}
    assert got == {"Fin de Semana": D("3.50"), "Día de Semana": D("16.00")}


def test_holidays(edge):
    _, star, _ = edge
    assert [tuple(r) for r in R.holiday_revenue_total(star).collect()] == [(None,)]
    assert R.holiday_revenue_by_date(star).count() == 0
    marked = mark_holidays(star.tables["dim_time"], [("2005-06-14", "2005-06-20")])
    assert R.holiday_revenue_total(star, marked).collect()[0][0] == D("10.00")
    assert [(str(r[0]), r[1]) for r in R.holiday_revenue_by_date(star, marked).collect()] == [
        ("2005-06-14", D("10.00"))]
    twice = mark_holidays(marked, [("2005-06-14", "2005-06-20"), ("2005-06-15", "2005-06-16")])
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in marked.collect())


def test_activity_counts_fact_rows_and_top_customers_sum(edge):
    _, star, _ = edge
    activity = {(r["customer_id"], str(r["full_date"])): r["total_rental"]
                for r in R.customer_daily_activity(star).collect()}
    assert activity[(1, "2005-01-01")] == 1
    top = [tuple(r) for r in R.top_customers(star).collect()]
    assert top == [(1, "Sam Gil", 3), (2, "Sam Gil", 2), (3, None, 2)]
    assert [tuple(r) for r in R.top_customers(star, 2).collect()] == top[:2]


def test_month_and_weekday_orders(edge):
    _, star, _ = edge
    assert [(r["month"], r["total_rentals"]) for r in R.monthly_rental_trend(star).collect()] == [
        ("April", 2), ("January", 3), ("June", 2)]
    assert [(r["month_number"], r["total_rentals"])
            for r in R.monthly_rental_trend(star, chronological=True).collect()] == [(1, 3), (4, 2), (6, 2)]
    assert [tuple(r) for r in R.rentals_by_weekday(star).collect()] == [
        ("Monday", 2), ("Tuesday", 2), ("Saturday", 3)]


def test_titles_merge_in_film_reports(edge):
    _, star, _ = edge
    assert [tuple(r) for r in R.top_films_by_revenue(star).collect()] == [
        ("TWIN", D("10.00")), ("BETA", D("6.00")), ("ALPHA", D("3.50"))]


def test_manager_draft_total(edge):
    src, _, _ = edge
    assert [tuple(r) for r in Q.manager_category_revenue(src, 11).collect()] == [(1, D("10.50"), D("78.00"))]
    assert Q.manager_category_revenue(src, 99).count() == 0


def test_rollup_matches(edge):
    _, star, _ = edge
    rows = R.revenue_rollup_consistency(star).collect()
    assert len(rows) == 8 and all(r["matches"] for r in rows)
    assert {r["fact_total"] for r in rows} == {D("19.50")}


def test_resolved_fact_and_grain_lookup(edge, spark):
    src, star, _ = edge
    resolved = resolve_fact(star.tables["fact_revenue"], star.dims())
    assert resolved.columns == ["full_date", "category_name", "film_title", "release_year", "rental_rate",
                                "length", "customer_id", "store_id", "total_rental", "total_revenue"]
    assert resolved.filter(F.col("film_title") == "TWIN").count() == 2


def test_fact_at_film_grain_written_against_stored_dims(edge, spark, scratch):
    src, _, _ = edge
    wh = Warehouse(spark, scratch)
    dims = write_dimensions(wh, src, ("dim_time", "dim_category", "dim_film"))
    version = write_fact(wh, src, dims, "film")
    assert version.n_rows == 6


def test_date_partitioned_fact_reads_back_in_declared_order(spark, edge):
    from starforge.session import scratch_folder

    src, star, _ = edge
    parted, _ = full_load(spark, src, scratch_folder(spark, "edge-parted"), partition_by_date=True)
    fact = parted.tables["fact_revenue"]
    assert fact.columns == star.tables["fact_revenue"].columns
    assert sorted(tuple(r)[1:] for r in fact.collect()) == sorted(
        tuple(r)[1:] for r in star.tables["fact_revenue"].collect())
    assert [tuple(r) for r in R.revenue_by_quarter_in_year(parted, 2005).collect()] == [
        tuple(r) for r in R.revenue_by_quarter_in_year(star, 2005).collect()]


def test_dense_fact_ids_follow_the_grain_keys(edge):
    src, star, _ = edge
    dense = build_fact(src, star.dims(), "store", dense_ids=True).collect()
    ordered = sorted(dense, key=lambda r: (r["date_key"], r["category_key"], r["film_key"], r["customer_key"],
                                           r["store_key"]))
    assert [r["fact_id"] for r in ordered] == list(range(1, len(dense) + 1))
    assert sorted(tuple(r)[1:] for r in dense) == sorted(
        tuple(r)[1:] for r in star.tables["fact_revenue"].collect())
