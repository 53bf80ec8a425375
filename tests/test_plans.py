"""Plan shape: no Python evaluation, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from edge_fixture import edge_sources
from starforge import jobs
from starforge.warehouse.load import log_rows

REPORT_JOBS = [
    "revenue_by_category_month", "film_rentals_by_year", "revenue_by_quarter", "revenue_by_quarter_in_year",
    "revenue_by_day_type", "holiday_revenue_total", "customer_daily_activity", "revenue_by_store",
    "top_customers", "monthly_rental_trend", "category_performance", "category_performance_folded",
    "rentals_by_weekday", "top_films_by_rentals", "customers_by_country", "store_monthly_revenue",
    "store_monthly_revenue_change", "revenue_by_category_day", "store_category_monthly_revenue",
    "rentals_by_city", "fact_by_store", "unpaid_rentals", "orphan_payments", "payment_fact_reconciliation",
    "approx_distinct_renters_by_month", "approx_rental_duration_percentiles", "star_integrity_audit",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_no_python_rows_or_cartesian_products(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for operator in FORBIDDEN:
        assert operator not in text, f"{name} uses {operator}"


def _fact_scans(text: str) -> list[str]:
    """Scan lines reading the fact (the only table with ``total_revenue``)."""
    return [line.split("FileScan parquet ")[1] for line in text.splitlines()
            if "FileScan parquet" in line and "total_revenue" in line.split("]")[0]]


def test_fact_scan_reads_only_needed_columns(spark, sf001):
    scans = _fact_scans(plan_text(jobs.revenue_by_category_month(spark, sf001)))
    assert scans
    for line in scans:
        columns = line.split("]")[0]
        assert "customer_key" not in columns and "film_key" not in columns and "fact_id" not in columns


def test_year_filter_reaches_the_fact_scan(spark, sf001):
    scans = _fact_scans(plan_text(jobs.revenue_by_quarter_in_year(spark, sf001)))
    assert scans and all("PushedFilters: [IsNotNull(date_key), GreaterThanOrEqual(date_" in line for line in scans)


def test_top_k_does_not_sort_everything(spark, sf001):
    text = plan_text(jobs.top_customers(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_previous_month_window_is_partitioned_by_store(spark, sf001):
    text = plan_text(jobs.store_monthly_revenue_change(spark, sf001))
    windows = [line for line in text.splitlines() if "Window [" in line]
    assert windows and all("[store_id" in line.split("], [")[1] or "store_id" in line for line in windows)


def test_rental_versions_reduce_by_hash_aggregate(spark, sf001):
    text = plan_text(jobs.unpaid_rentals(spark, sf001))
    assert "SortAggregate" not in text and "max_by" in text


def test_fact_load_shuffles_only_on_rental_id_and_the_grain(spark, sf001):
    from starforge.plans.facts import build_fact

    ls = jobs.loaded(spark, sf001)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        text = plan_text(build_fact(ls.src, ls.star.dims(), "store"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    exchanges = [line.split("Exchange ")[1].split(",")[0] for line in text.splitlines()
                 if "Exchange hashpartitioning" in line]
    # Rental versions, payment copies, payments per rental, and the final grain.
    assert len(exchanges) == 4
    assert sum("rental_id" in e for e in exchanges) == 3
    assert "SortAggregate" not in text and "SortMergeJoin" not in text


@pytest.mark.parametrize("name", ["holiday_revenue_total", "holiday_revenue_by_date"])
def test_holidays_reach_the_fact_scan(spark, sf001, name):
    scans = _fact_scans(plan_text(getattr(jobs, name)(spark, sf001)))
    assert scans and all("In(date_key" in line or "GreaterThanOrEqual(date_" in line for line in scans)


def test_daily_activity_sort_is_spread(spark, sf001):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = jobs.customer_daily_activity(spark, sf001).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(r["count"] for r in sizes) < 0.5 * sum(r["count"] for r in sizes)


def test_command_line_lists_every_job():
    from starforge.__main__ import job_names
    from starforge.sql import available

    assert set(available()) - {"fact_table_export_resolved"} <= set(job_names())
    assert "loaded_star" not in job_names()


def test_command_line_reports_on_a_published_star(spark, sf0001, tmp_path):
    from starforge.__main__ import main

    wh, out = str(tmp_path / "star"), str(tmp_path / "out")
    assert main(["publish", "--source", sf0001, "--warehouse", wh, "--partition-by-date"]) == 0
    assert any(p.name.startswith("date_key=") for p in (tmp_path / "star").glob("fact_revenue_*/*"))
    assert main(["report", "top_customers", "--warehouse", wh, "--year", "2005", "-n", "3", "--output", f"{out}1"]) == 0
    assert spark.read.parquet(f"{out}1").count() == 3
    assert main(["report", "holiday_revenue_by_date", "--warehouse", wh, "--holidays", "2005-07-01:2005-07-31",
                 "--output", f"{out}2"]) == 0
    assert {r["full_date"].month for r in spark.read.parquet(f"{out}2").collect()} == {7}
    with pytest.raises(SystemExit):
        main(["report", "revenue_by_store", "--warehouse", wh, "-n", "3"])


def test_command_line_keeps_a_published_star_up_to_date(spark, sf0001, tmp_path):
    """Each command is a run of its own: nothing but the folder is handed on."""
    from starforge.__main__ import main
    from starforge.warehouse.store import Warehouse

    for table in ("country", "city", "category", "address", "store", "staff", "renter", "film", "film_category", "inventory"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf0001}/{table}.parquet")
    for table, column in (("rental", "last_update"), ("payment", "payment_date")):
        spark.read.parquet(f"{sf0001}/{table}.parquet").filter(f"{column} < '2006-01-01'").write.parquet(
            str(tmp_path / f"{table}.parquet"))
    wh = str(tmp_path / "star")
    assert main(["publish", "--source", str(tmp_path), "--warehouse", wh]) == 0
    assert main(["mark-holidays", "2005-06-14:2005-06-20", "2005-07-01", "--warehouse", wh]) == 0
    assert main(["refresh", "--source", sf0001, "--warehouse", wh]) == 0
    assert main(["erase-customers", "2", "--warehouse", wh]) == 0
    whole, star = jobs.loaded_star(spark, sf0001), Warehouse(spark, wh).star()
    assert star.counts["fact_revenue"] == whole.counts["fact_revenue"] == star.tables["fact_revenue"].count()
    assert {r["full_date"].month for r in star.tables["dim_time"].filter("is_holiday").collect()} == {6, 7}
    assert star.tables["dim_customer"].filter("customer_name IS NULL AND email IS NULL").count() >= 1
    assert main(["reload", "--source", sf0001, "--warehouse", wh]) == 0
    assert main(["report", "holiday_revenue_by_date", "--warehouse", wh, "--output", str(tmp_path / "out")]) == 0
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0
    with pytest.raises(SystemExit):
        main(["refresh", "--source", sf0001, "--warehouse", str(tmp_path / "nothing")])


def test_command_line_runs_a_job_to_parquet(spark, sf0001, tmp_path):
    from starforge.__main__ import main

    out = str(tmp_path / "customers_by_country")
    assert main(["run", "customers_by_country", "--source", sf0001, "--output", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["country", "total_customers"] and written.count() > 0
    assert main(["run", "no_such_job", "--source", sf0001]) == 2


def test_reconciliation_sums_up_per_rental_without_a_join(spark, sf001):
    text = plan_text(jobs.payment_fact_reconciliation(spark, sf001))
    assert "Join" not in text and "Sort" not in text


def test_logs_take_rows_as_they_come_without_a_shuffle(spark):
    assert all("Exchange" not in plan_text(rows) for rows in log_rows(edge_sources(spark)).values())
