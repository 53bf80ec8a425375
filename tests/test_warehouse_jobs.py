"""Maintenance jobs: recovery, grain evolution, holiday marking, appends, refresh, streams."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_fixture import edge_sources
from starforge import jobs
from starforge.plans.facts import resolve_fact
from starforge.session import settings
from starforge.sources.operational import Sources, conform
from starforge.sources.schemas import SOURCE_SCHEMAS
from starforge.sources.validation import validate_sources
from starforge.streaming.daily import payment_daily_revenue, rental_daily_counts, run_daily_stream
from starforge.warehouse import evolve, incremental, load
from starforge.warehouse.load import full_load, recover, stage_star, staged_publish, write_dimensions, write_fact
from starforge.warehouse.store import STAR_TABLES, Warehouse


def test_interrupted_publication_leaves_old_star_live(spark, scratch):
    src = edge_sources(spark)
    wh = Warehouse(spark, scratch)
    first = stage_star(wh, src)
    wh.commit(first)
    stage_star(wh, src)  # stops before it is published
    rows = recover(spark, scratch).collect()
    live = {r["table_name"]: r for r in rows if r["state"] == "live"}
    assert set(live) == set(STAR_TABLES) and all(r["readable"] for r in live.values())
    assert {r["stored_as"] for r in live.values()} == {first[n].table for n in STAR_TABLES}
    assert {r["table_name"] for r in rows if r["state"] == "unpublished"} == set(STAR_TABLES)


def test_grain_evolution_adds_null_keys_in_position_and_writes_no_row(spark, scratch):
    src = edge_sources(spark)
    wh = Warehouse(spark, scratch)
    dims = write_dimensions(wh, src, ("dim_time", "dim_category", "dim_film"))
    dims["fact_revenue"] = write_fact(wh, src, dims, "film")
    wh.commit(dims)
    stored = wh.star().tables["fact_revenue"]
    before, files = {r["fact_id"]: tuple(r) for r in stored.collect()}, set(stored.inputFiles())
    evolve.evolve_fact_grain(wh, ["customer_key", "store_key"], after="film_key")
    fact = wh.star().tables["fact_revenue"]
    assert fact.columns == ["fact_id", "date_key", "category_key", "film_key", "customer_key", "store_key",
                            "total_rental", "total_revenue"] == spark.table(f"{wh.schema}.fact_revenue").columns
    after = fact.collect()
    assert len(after) == len(before) == 6 and set(fact.inputFiles()) == files
    assert all(r["customer_key"] is None and r["store_key"] is None for r in after)
    assert {r["fact_id"]: (r[0], r[1], r[2], r[3], r[6], r[7]) for r in after} == before
    live = wh.live_versions()
    evolve.evolve_fact_grain(wh, ["customer_key", "store_key"], after="film_key")
    assert wh.live_versions() == live


def test_holiday_marking_replaces_stored_calendar(spark, scratch):
    src = edge_sources(spark)
    wh = Warehouse(spark, scratch)
    wh.commit(write_dimensions(wh, src, ("dim_time",)))
    evolve.mark_stored_holidays(wh, [("2005-06-14", "2005-06-20")])
    evolve.mark_stored_holidays(wh, [("2006-02-14", "2006-02-14"), ("2005-06-14", "2005-06-20")])
    marked = {str(r["full_date"]): r["is_holiday"] for r in wh.star().tables["dim_time"].collect()}
    assert marked == {"2005-01-01": False, "2005-04-04": False, "2005-06-14": True, "2005-06-19": True,
                      "2006-02-14": True}


def test_dimension_append_keeps_old_keys(spark, scratch):
    src = edge_sources(spark)
    wh = Warehouse(spark, scratch)
    early = src.replace(renter=src.renter.filter(F.col("customer_id") != 2))
    wh.commit(write_dimensions(wh, early, ("dim_customer",)))
    old = {r["customer_id"]: r["customer_key"] for r in wh.star().tables["dim_customer"].collect()}
    from starforge.plans.dimensions import customer_rows

    version, added = incremental.append_dimension_members(wh, "dim_customer", customer_rows(src))
    wh.commit({"dim_customer": version})
    final = {r["customer_id"]: r["customer_key"] for r in wh.star().tables["dim_customer"].collect()}
    assert added == 1 and {k: final[k] for k in old} == old and final[2] > max(old.values())
    again, added_again = incremental.append_dimension_members(wh, "dim_customer", customer_rows(src))
    assert added_again == 0 and again == version


def _fact_rows(star):
    return Counter(tuple(r) for r in resolve_fact(star.tables["fact_revenue"], star.dims()).collect())


def test_incremental_refresh_equals_full_rebuild(spark, scratch):
    src = edge_sources(spark)
    cutoff = F.lit("2005-04-01 00:00:00").cast("timestamp_ntz")
    paid_by = F.lit("2005-01-03 00:00:00").cast("timestamp_ntz")
    # Rentals 3..6 and their payments arrive later; a late payment for rental 2 too.
    first = src.replace(rental=src.rental.filter(F.col("rental_date") < cutoff),
                        payment=src.payment.filter(F.col("payment_date") < paid_by))
    new_rentals = src.rental.filter(F.col("rental_date") >= cutoff)
    new_payments = src.payment.filter(F.col("payment_date") >= paid_by)
    wh = Warehouse(spark, scratch)
    full_load(spark, first, scratch)
    untouched_before = wh.star().tables["fact_revenue"].count()
    refreshed = incremental.refresh_star(wh, src, new_rentals, new_payments)
    full_star, _ = full_load(spark, src, scratch + "-full")
    assert _fact_rows(refreshed) == _fact_rows(full_star)
    assert untouched_before == 1
    live = wh.live_versions()
    again = incremental.refresh_star(wh, src, new_rentals.limit(0), new_payments.limit(0))
    assert wh.live_versions() == live and _fact_rows(again) == _fact_rows(full_star)
    # Re-sending the same rows cannot count them twice.
    resent = incremental.refresh_star(wh, src, new_rentals, new_payments)
    assert _fact_rows(resent) == _fact_rows(full_star)


def test_validation_finds_planted_problems(spark, tmp_path):
    src = edge_sources(spark)
    # Made-up damage: a repeated payment row and a rental pointing at a missing copy.
    payment = src.payment.unionByName(src.payment.filter(F.col("payment_id") == 1))
    rental = src.rental.unionByName(src.rental.filter(F.col("rental_id") == 1)
                                    .withColumn("rental_id", F.lit(77).cast("long"))
                                    .withColumn("inventory_id", F.lit(555).cast("long")))
    damaged = src.replace(payment=payment, rental=rental)
    findings, clean = validate_sources(damaged, str(tmp_path / "quarantine"))
    got = {(r["table_name"], r["column_name"], r["rule"]): r["n_rows"] for r in findings.collect()}
    assert got[("payment", None, "repeat")] == 1
    assert got[("rental", "inventory_id", "orphan")] == 1
    assert got[("renter", "store_id", "orphan")] == 1
    assert ("payment", "payment_id", "versions") not in got  # identical copies are not versions
    assert clean.payment.count() == 7 and clean.rental.filter(F.col("rental_id") == 77).count() == 0
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / "rental")).collect()
    assert [(r["rental_id"], r["_rule"]) for r in quarantined] == [(77, "orphan")]


def test_streams_count_resent_rows_once_and_resume(spark, scratch, tmp_path):
    src = edge_sources(spark)
    folder = tmp_path / "rental_stream"
    # The change stream arrives in two files; the second re-sends a row and a late version.
    src.rental.filter(F.col("rental_id") <= 3).write.parquet(str(folder))
    batch2 = src.rental.filter(F.col("rental_id") >= 3).unionByName(
        src.rental.filter(F.col("rental_id") == 1).withColumn("last_update", F.current_timestamp()))
    staff = src.staff
    out = run_daily_stream(spark, "rental", str(folder), staff, scratch + "/wh", scratch + "/cp")
    assert sum(r["rentals"] for r in out.collect()) == 3
    batch2.write.mode("append").parquet(str(folder))
    expected = {(str(r["rental_day"]), r["store_id"]): r["rentals"]
                for r in rental_daily_counts(src.rental, staff).collect()}
    out = run_daily_stream(spark, "rental", str(folder), staff, scratch + "/wh", scratch + "/cp")
    got = {(str(r["rental_day"]), r["store_id"]): r["rentals"] for r in out.collect()}
    assert got == expected


def test_payment_stream_matches_batch(spark, scratch, tmp_path):
    src = edge_sources(spark)
    folder = tmp_path / "payment_stream"
    src.payment.unionByName(src.payment.filter(F.col("payment_id") == 2)).write.parquet(str(folder))
    out = run_daily_stream(spark, "payment", str(folder), src.staff, scratch + "/wh", scratch + "/cp")
    expected = Counter(tuple(r) for r in payment_daily_revenue(src.payment, src.staff).collect())
    assert Counter(tuple(r) for r in out.collect()) == expected
    assert sum(r["payments"] for r in out.collect()) == 7


def test_sources_conform_to_declared_schema(spark):
    src = edge_sources(spark)
    assert isinstance(src, Sources)
    assert src.rental.schema["rental_date"].dataType.typeName() == "timestamp_ntz"


def test_create_append_and_refresh_keep_declared_types(spark, scratch):
    from starforge.warehouse.model import STAR_SCHEMAS, append_rows, create_star, full_refresh

    wh = Warehouse(spark, scratch)
    create_star(wh)
    star = wh.star()
    assert all(star.tables[n].count() == 0 for n in STAR_SCHEMAS)
    assert star.tables["fact_revenue"].schema == STAR_SCHEMAS["fact_revenue"]
    rows = spark.createDataFrame([(1, 20050101, 3, 2, 5)], "fact_id int, date_key string, film_key int, "
                                                           "category_key int, total_rental int")
    append_rows(wh, "fact_revenue", rows)
    append_rows(wh, "fact_revenue", rows.withColumn("fact_id", F.lit(2)))
    fact = wh.star().tables["fact_revenue"]
    assert fact.schema == STAR_SCHEMAS["fact_revenue"]
    got = sorted(tuple(r) for r in fact.collect())
    assert got == [(1, 20050101, 2, 3, None, None, 5, None), (2, 20050101, 2, 3, None, None, 5, None)]
    full_refresh(wh, "fact_revenue", rows.withColumn("fact_id", F.lit(9)))
    assert [r["fact_id"] for r in wh.star().tables["fact_revenue"].collect()] == [9]


def test_recovery_can_finish_an_interrupted_publication(spark, scratch):
    src = edge_sources(spark)
    wh = Warehouse(spark, scratch)
    wh.commit(stage_star(wh, src))
    second = stage_star(wh, src)  # stops before its commit
    rows = recover(spark, scratch, roll_forward=True).collect()
    live = {r["table_name"]: r for r in rows if r["state"] == "live"}
    assert all(r["readable"] for r in live.values())
    assert {r["stored_as"] for r in live.values()} == {second[n].table for n in STAR_TABLES}
    assert not [r for r in rows if r["state"] == "unpublished"]


def _payment(spark, rows):
    paid = [(i, r, 1, 11, Decimal(a)) for i, r, a in rows]
    frame = spark.createDataFrame(paid, "payment_id long, rental_id long, customer_id long, staff_id long, amount decimal(5,2)")
    return conform(frame.withColumn("payment_date", F.lit("2006-03-01 10:00:00").cast("timestamp_ntz")), "payment")


def test_payments_can_arrive_before_their_rental(spark, scratch):
    src = edge_sources(spark)
    early = src.rental.filter(F.col("rental_id") < 5)
    full_load(spark, src.replace(rental=early), scratch)
    wh, paid = Warehouse(spark, scratch), _payment(spark, [(90, 5, "10.00")])
    none = src.rental.limit(0)
    incremental.refresh_star(wh, src, none, paid)
    refreshed = incremental.refresh_star(wh, src, src.rental.filter(F.col("rental_id") >= 5), paid.limit(0))
    rebuilt, _ = full_load(spark, src.replace(payment=src.payment.unionByName(paid)), scratch + "-full")
    assert _fact_rows(refreshed) == _fact_rows(rebuilt)


def test_refresh_follows_any_load_of_the_same_warehouse(spark, scratch):
    src = edge_sources(spark)
    more, last = _payment(spark, [(91, 1, "4.00")]), _payment(spark, [(92, 2, "1.00")])
    wh = Warehouse(spark, scratch)
    staged_publish(spark, src, scratch)
    incremental.refresh_star(wh, src, src.rental.limit(0), more)
    # A later full load knows nothing of that payment, and neither may the state.
    full_load(spark, src, scratch)
    refreshed = incremental.refresh_star(wh, src, src.rental.limit(0), last)
    rebuilt, _ = full_load(spark, src.replace(payment=src.payment.unionByName(last)), scratch + "-full")
    assert _fact_rows(refreshed) == _fact_rows(rebuilt)
    full_load(spark, src, scratch, keep_state=False)
    with pytest.raises(ValueError, match="no refresh state"):
        incremental.refresh_star(wh, src, src.rental.limit(0), last)


def test_keys_can_be_added_one_by_one_or_together(spark, scratch):
    wh = Warehouse(spark, scratch)
    fact = spark.createDataFrame([(1, 2, 3)], "fact_id long, film_key long, total long")
    both, in_order = ["customer_key", "store_key"], ["fact_id", "film_key", "customer_key", "store_key", "total"]
    for steps in ([(both, "film_key")], [(["customer_key"], "film_key"), (both, "film_key")],
                  [(["customer_key"], "film_key"), (["store_key"], "customer_key")]):
        wh.commit({"fact_revenue": wh.write_table("fact_revenue", fact)})
        for columns, after in steps:
            evolve.evolve_fact_grain(wh, columns, after)
        grown = wh.star().tables["fact_revenue"]
        assert grown.columns == in_order and [tuple(r) for r in grown.collect()] == [(1, 2, None, None, 3)]
    with pytest.raises(ValueError):
        evolve.evolve_fact_grain(wh, both, "no_such_column")


def test_loads_refuse_rows_of_another_type(spark):
    from starforge.warehouse.model import declared

    rows = spark.createDataFrame([("1", "Action")], "category_key string, category_name string")
    with pytest.raises(TypeError, match="category_key"):
        declared("dim_category", rows)


def test_upkeep_keeps_a_warehouse_whose_customers_have_overlong_addresses(spark, scratch):
    src = edge_sources(spark)
    overlong = F.when(F.col("address_id") == 100, F.repeat(F.lit("Oak "), 100)).otherwise(F.col("address"))  # made up
    src = src.replace(address=src.address.withColumn("address", overlong))
    for name in SOURCE_SCHEMAS:
        src.table(name).write.parquet(f"{scratch}/{name}.parquet")
    d = Decimal
    assert [tuple(r) for r in jobs.published_warehouse_upkeep(spark, scratch).collect()] == [
        ("publish", 5, 0, 7, d("19.50"), None), ("mark 2005", 5, 2, 7, d("19.50"), d("10.00")),
        ("refresh", 5, 2, 7, d("19.50"), d("10.00")), ("mark 2006", 5, 2, 7, d("19.50"), d("10.00")),
        ("reload", 5, 2, 7, d("19.50"), d("10.00"))]


def test_fact_is_built_in_small_tasks(spark, scratch, monkeypatch):
    size, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before, write = spark.conf.get(size), Warehouse.write_table

    def noted(self, name, *args):
        seen.extend([spark.conf.get(size)] if name == "fact_revenue" else [])
        return write(self, name, *args)

    monkeypatch.setattr(Warehouse, "write_table", noted)
    full_load(spark, edge_sources(spark), scratch, keep_state=False)
    assert seen == ["12MB"] and spark.conf.get(size) == before


def test_tasks_of_the_fact_stay_small_with_few_shuffle_partitions(spark, scratch, monkeypatch):
    src, n = edge_sources(spark), 4000
    ids = spark.range(1, n + 1).withColumn("day", F.expr("timestamp_ntz'2005-01-01 10:00:00' + make_dt_interval(id % 700)"))
    rentals = ids.selectExpr("id AS rental_id", "day AS rental_date", "1L AS inventory_id", "id % 3 + 1 AS customer_id",
                             "id % 2 + 11 AS staff_id", "timestamp'2007-01-01' AS last_update")
    payments = ids.selectExpr("id AS payment_id", "id AS rental_id", "1L AS customer_id", "11L AS staff_id",
                              "1.00BD AS amount", "day AS payment_date")
    src = src.replace(rental=rentals, payment=payments)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    monkeypatch.setitem(load.FACT_TASKS, size, "1KB")  # few rows stand for many
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1KB"}):
        star, _ = full_load(spark, src, scratch, keep_state=False)
    fact = star.tables["fact_revenue"]
    assert fact.agg(F.sum("total_rental")).first()[0] == n
    tasks = fact.select(F.shiftright(F.col("fact_id") - 1, 33)).distinct().count()
    assert tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
