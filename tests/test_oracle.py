"""Each job against its reference SQL, run by DuckDB over the same sample tables."""

from __future__ import annotations

import pytest

from compare import diff, duck, out_of_order, rows_of_duck, rows_of_spark, stated_order, types_of_duck
from starforge import jobs
from starforge.sql import available, reference_sql, statement

#: Reference SQL that checks a derived view rather than a job's own output.
RESOLVED_VIEWS = {"fact_table_export_resolved": "fact_table_export"}


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", [n for n in available() if n not in RESOLVED_VIEWS])
def test_job_matches_reference_sql(spark, sf001, con, name):
    result = getattr(jobs, name)(spark, sf001)
    columns, expected = rows_of_duck(con, reference_sql(name))
    assert result.columns == columns
    assert result.dtypes == types_of_duck(con, reference_sql(name))
    found = rows_of_spark(result)
    problems = diff(found, expected) or out_of_order(columns, found, stated_order(statement(name)))
    assert not problems, problems


ODD_JOBS = [n for n in available() if n not in RESOLVED_VIEWS]


@pytest.fixture(scope="module")
def odd_con(odd_dir):
    return duck(odd_dir)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_con, name):
    result = getattr(jobs, name)(spark, odd_dir)
    columns, expected = rows_of_duck(odd_con, reference_sql(name))
    assert result.columns == columns
    problems = diff(rows_of_spark(result), expected)
    assert not problems, problems


def test_bridge_audit_accounts_for_the_film_grain_fact(spark, sf001):
    from pyspark.sql import functions as F

    audit_total = jobs.film_category_bridge_audit(spark, sf001).agg(F.sum("fact_revenue")).collect()[0][0]
    fact_total = jobs.fact_by_film(spark, sf001).agg(F.sum("total_revenue")).collect()[0][0]
    assert audit_total == fact_total


CUSTOMER_TABLES = ("renter", "address", "city", "country", "store")
CATALOGUE_TABLES = ("rental", "payment", "inventory", "film", "film_category", "category")


@pytest.mark.parametrize("name, tables", [
    ("dim_time_build", ("rental",)), ("dim_category_build", ("category",)), ("dim_film_build", ("film",)),
    ("dim_customer_build", CUSTOMER_TABLES), ("customers_by_country", CUSTOMER_TABLES),
    ("dim_store_build", ("store", "address", "city", "country", "staff")), ("dim_staff_build", ("staff",)),
    ("fact_by_film", CATALOGUE_TABLES), ("fact_by_customer", CATALOGUE_TABLES + CUSTOMER_TABLES),
    ("customer_rental_detail", ("rental", "inventory") + CUSTOMER_TABLES),
    ("film_title_key_lookup", ("rental", "inventory", "film"))])
def test_job_needs_only_its_own_tables(spark, sf0001, tmp_path, name, tables):
    for table in tables:
        (tmp_path / f"{table}.parquet").symlink_to(f"{sf0001}/{table}.parquet")
    assert getattr(jobs, name)(spark, str(tmp_path)).count() > 0


def test_changed_sources_are_read_again(spark, sf0001, tmp_path):
    source = spark.read.parquet(f"{sf0001}/category.parquet")
    source.write.parquet(str(tmp_path / "category.parquet"))
    n = jobs.dim_category_build(spark, str(tmp_path)).count()
    more = source.limit(1).selectExpr("category_id + 1000 AS category_id", "'A new one' AS name", "last_update")
    more.write.mode("append").parquet(str(tmp_path / "category.parquet"))
    assert jobs.dim_category_build(spark, str(tmp_path)).count() == n + 1


def test_tables_created_appended_and_reloaded(spark, sf0001):
    rows = {(r["stage"], r["table_name"]): r for r in jobs.star_create_append_reload(spark, sf0001).collect()}
    whole = jobs.loaded_star(spark, sf0001).counts
    for (stage, table), r in rows.items():
        assert r["stored_columns"] == rows["created", table]["stored_columns"]
        if stage in ("second append", "reloaded"):
            assert r["n_rows"] == whole[table] > 0
    assert all(rows["created", t]["n_rows"] == 0 for s, t in rows if s == "created")
    assert 0 < rows["first append", "fact_revenue"]["n_rows"] < whole["fact_revenue"]


def test_year_reports_agree_with_the_year_s_quarters(spark, sf0001):
    found = {r["report_name"]: r for r in jobs.stored_star_year_reports(spark, sf0001).collect()}
    revenue = sum(r["revenue_per_quarter"] for r in jobs.revenue_by_quarter_in_year(spark, sf0001).collect())
    for name in ("revenue_by_category_month", "revenue_by_quarter", "revenue_by_day_type", "revenue_by_store",
                 "category_performance", "store_monthly_revenue"):
        assert found[name]["total_revenue"] == revenue
    assert found["monthly_rental_trend"]["total_revenue"] is None
    assert found["monthly_rental_trend"]["total_rentals"] == found["rentals_by_weekday"]["total_rentals"] > 0
    assert found["top_customers"]["n_rows"] == 10 and len(found) == 12
