"""Surrogate-key laws and integrity checks on deliberately damaged input."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_fixture import edge_sources
from starforge.operators.integrity import check_domains, check_foreign_key, check_not_null, check_unique
from starforge.operators.keys import append_surrogate_keys, assign_surrogate_keys
from starforge.plans import audit
from starforge.warehouse.load import full_load, staged_publish
from starforge.warehouse.store import FACT_COMPANIONS, Warehouse


def test_dense_keys_follow_natural_order_and_ignore_partitioning(spark):
    rows = [(f"t{i % 37:02d}", i % 5 if i % 7 else None) for i in range(300)]
    df = spark.createDataFrame(rows, "title string, year int").distinct()
    n = df.count()
    a = assign_surrogate_keys(df.repartition(7), "k", ["title", "year"], num_partitions=5)
    b = assign_surrogate_keys(df.repartition(3), "k", ["title", "year"], num_partitions=11)
    ka = {(r["title"], r["year"]): r["k"] for r in a.collect()}
    kb = {(r["title"], r["year"]): r["k"] for r in b.collect()}
    assert sorted(ka.values()) == list(range(1, n + 1))
    assert ka == kb
    ordered = sorted(ka, key=lambda t: (t[0], -1 if t[1] is None else t[1]))
    assert [ka[t] for t in ordered] == list(range(1, n + 1))


def test_keys_do_not_depend_on_session_time_zone(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2005-01-01', DATE'2005-03-01')) AS d")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        a = {r["d"]: r["k"] for r in assign_surrogate_keys(df, "k", ["d"]).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    b = {r["d"]: r["k"] for r in assign_surrogate_keys(df, "k", ["d"]).collect()}
    assert a == b


def test_append_continues_above_highest_key(spark):
    old = assign_surrogate_keys(spark.createDataFrame([(i,) for i in (5, 1, 3)], "id long"), "k", ["id"])
    new_rows = spark.createDataFrame([(i,) for i in (3, 4, 9)], "id long")
    added = {r["id"]: r["k"] for r in append_surrogate_keys(old, new_rows, "k", ["id"]).collect()}
    assert added == {4: 4, 9: 5}


def test_empty_input_gets_no_keys(spark):
    empty = spark.createDataFrame([], "id long")
    assert assign_surrogate_keys(empty, "k", ["id"]).count() == 0


def test_unique_not_null_foreign_key_and_domains(spark):
    dim = spark.createDataFrame([(1, "Drama"), (2, "Drama"), (3, "DRAMA"), (4, None)], "k long, name string")
    dups = [tuple(r) for r in check_unique(dim, ["name"]).collect()]
    assert dups == [("Drama", 2)]
    nulls = {r["column_name"]: r["n_rows"] for r in check_not_null(dim, ["k", "name"]).collect()}
    assert nulls == {"k": 0, "name": 1}
    fact = spark.createDataFrame([(1,), (99,), (None,), (99,)], "k long")
    assert check_foreign_key(fact, dim, "k").collect()[0]["n_rows"] == 2
    values = spark.createDataFrame(
        [("x" * 51, Decimal("100.00")), ("á" * 50, Decimal("99.99")), (None, None)],
        "name string, rate decimal(5,2)")
    found = {(r["column_name"], r["rule"]): r["n_rows"] for r in check_domains(
        values, [("name", "too_long", 50), ("rate", "too_large", (Decimal("-99.99"), Decimal("99.99")))]).collect()}
    assert found == {("name", "too_long"): 1, ("rate", "too_large"): 1}


def test_decomposed_accents_count_as_two_characters(spark):
    decomposed = "e\u0301" * 26  # 26 letters written as 52 code points
    df = spark.createDataFrame([(decomposed,), ("\u00e9" * 50,)], "name string")
    assert check_domains(df, [("name", "too_long", 50)]).collect()[0]["n_rows"] == 1


@pytest.fixture
def edge_src(spark):
    return edge_sources(spark)


def _live(spark, root):
    wh = Warehouse(spark, root)
    return wh.live_versions()


def test_clean_star_publishes_and_reports_no_findings(spark, edge_src, scratch):
    result, rows = staged_publish(spark, edge_src, scratch)
    assert result.published
    assert all(r["published"] and r["n_findings"] == 0 for r in rows.collect())
    # The lookups of the fact load are published with the star, and so is what belongs to the fact.
    lookups = {"copy_bridge", "staff_stores"}
    assert set(_live(spark, scratch)) == {r["table_name"] for r in rows.collect()} | lookups | {*FACT_COMPANIONS}
    star = Warehouse(spark, scratch).star()
    findings = audit.integrity_audit(star).filter(F.col("n_rows") > 0).collect()
    # Shared titles are reported but never block publication.
    assert [(r["check"], r["table_name"], r["column_name"], r["detail"]) for r in findings] == [
        ("unique", "dim_film", "film_title", "TWIN")]


@pytest.mark.parametrize("table,change,expect_table", [
    ("dim_category", lambda df: df.unionByName(df.filter(F.col("category_name") == "Drama")
                                               .withColumn("category_key", F.lit(7).cast("long"))),
     "dim_category"),
    ("dim_film", lambda df: df.withColumn("film_title", F.when(F.col("film_key") == 1, None)
                                          .otherwise(F.col("film_title"))), "dim_film"),
    ("fact_revenue", lambda df: df.withColumn("store_key", F.when(F.col("fact_id") == F.lit(1), F.lit(99))
                                              .otherwise(F.col("store_key")).cast("long")), "fact_revenue"),
    ("dim_category", lambda df: df.withColumn("category_name", F.when(F.col("category_key") == 1, F.lit("x" * 51))
                                              .otherwise(F.col("category_name"))), "dim_category"),
    ("dim_film", lambda df: df.withColumn("rental_rate", F.when(F.col("film_key") == 1, F.lit(100).cast("decimal(5,2)"))
                                          .otherwise(F.col("rental_rate"))), "dim_film"),
])
def test_planted_fault_blocks_publication_and_keeps_live_star(spark, edge_src, scratch, table, change,
                                                               expect_table):
    staged_publish(spark, edge_src, scratch)
    live_before = _live(spark, scratch)
    result, rows = staged_publish(spark, edge_src, scratch, tamper={table: change})
    assert not result.published
    by_table = {r["table_name"]: r["n_findings"] for r in rows.collect()}
    assert by_table[expect_table] >= 1
    assert _live(spark, scratch) == live_before
    wh = Warehouse(spark, scratch)
    assert all(spark.table(f"{wh.schema}.{name}").count() == version.n_rows for name, version in live_before.items())


def test_tolerated_values_do_not_block(spark, edge_src, scratch):
    tamper = {
        "dim_category": lambda df: df.withColumn(
            "category_name", F.when(F.col("category_key") == 1, F.lit("á" * 50)).otherwise(F.col("category_name"))),
        "fact_revenue": lambda df: df.withColumn(
            "store_key", F.when(F.col("fact_id") == F.lit(1), F.lit(None)).otherwise(F.col("store_key")).cast("long")),
    }
    result, _ = staged_publish(spark, edge_src, scratch, tamper=tamper)
    assert result.published


def test_full_load_twice_gives_same_tables(spark, edge_src, scratch):
    _, first = full_load(spark, edge_src, scratch)
    star_a = Warehouse(spark, scratch).star()
    fact_a = sorted(tuple(r) for r in star_a.tables["fact_revenue"].collect())
    _, second = full_load(spark, edge_src, scratch)
    star_b = Warehouse(spark, scratch).star()
    assert sorted(first.collect()) == sorted(second.collect())
    assert sorted(tuple(r) for r in star_b.tables["fact_revenue"].collect()) == fact_a


def test_dense_keys_with_adaptive_ranges_on_larger_input(spark):
    df = spark.range(0, 20000, numPartitions=13).selectExpr("(id * 7919) % 20000 AS id", "id % 3 AS g")
    keyed = assign_surrogate_keys(df, "k", ["id"])
    rows = keyed.collect()
    assert sorted(r["k"] for r in rows) == list(range(1, 20001))
    assert all(r["k"] == r["id"] + 1 for r in rows)
