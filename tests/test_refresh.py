"""Refreshes: equal to a full rebuild whatever changed, at the cost of the change, also after a stop."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from edge_fixture import edge_sources
from starforge.plans.facts import resolve_fact
from starforge.sources.operational import conform
from starforge.warehouse import incremental, load
from starforge.warehouse.erasure import erase_customers
from starforge.warehouse.incremental import refresh_all, refresh_star
from starforge.warehouse.load import full_load
from starforge.warehouse.store import Warehouse

DIMENSION_KEYS = {"dim_category": "category_key", "dim_film": "film_key", "dim_customer": "customer_key",
                  "dim_store": "store_key"}


def contents(star) -> dict[str, Counter]:
    """The star in natural values: dimensions without their keys, and the resolved fact and summary."""
    rows = lambda df: Counter(tuple(r) for r in df.collect())
    found = {name: rows(star.tables[name].drop(key)) for name, key in DIMENSION_KEYS.items()}
    found["fact"] = rows(resolve_fact(star.tables["fact_revenue"], star.dims()))
    dims = star.dims()
    found["summary"] = rows(star.tables["fact_summary"].join(dims.dim_category, "category_key").join(dims.dim_store, "store_key")
                            .select("date_key", "category_name", "store_id", "total_rental", "total_revenue"))
    return found | {"dim_time": rows(star.tables["dim_time"])}


def payments(spark, rows):
    frame = spark.createDataFrame([(i, r, 1, 11, Decimal(a)) for i, r, a in rows],
                                  "payment_id long, rental_id long, customer_id long, staff_id long, amount decimal(5,2)")
    return conform(frame.withColumn("payment_date", F.lit("2006-03-01 10:00:00").cast("timestamp_ntz")), "payment")


def changed(df, column: str, where: str, value: str):
    return df.withColumn(column, F.when(F.expr(where), F.expr(value)).otherwise(F.col(column)).cast(df.schema[column].dataType))


def catalogue_changes(s) -> dict:
    """A film's rate changes, one takes another's title, one loses its year, and one gets a second category."""
    film = changed(changed(s.film, "rental_rate", "film_id = 1", "3.99"), "title", "film_id = 2", "'TWIN'")
    return {"film": changed(film, "release_year", "film_id = 3", "null"),
            "film_category": s.film_category.union(
                s.film_category.filter("film_id = 1").withColumn("category_id", F.lit(2).cast("long")))}


def people_changes(s) -> dict:
    """A customer moves, one leaves with a store, one comes to exist; a store and a staff member change."""
    renter = changed(changed(s.renter, "address_id", "customer_id = 1", "200"), "store_id", "customer_id = 2", "9")
    return {"renter": changed(renter, "store_id", "customer_id = 4", "1"),
            "store": changed(s.store, "manager_staff_id", "store_id = 1", "12"),
            "staff": changed(s.staff, "store_id", "staff_id = 11", "2")}


def store_and_date_changes(s) -> dict:
    """A store goes, and a rental gets another date."""
    moved = changed(s.rental.filter("rental_id = 3"), "rental_date", "true", "timestamp_ntz'2005-05-05 09:00:00'")
    return {"store": s.store.filter("store_id = 2"),
            "rental": s.rental.union(changed(moved, "last_update", "true", "timestamp'2007-01-01 00:00:00'"))}


CHANGES = [catalogue_changes, people_changes, store_and_date_changes]


@pytest.mark.parametrize("change", CHANGES)
def test_refresh_after_a_change_equals_a_full_load(spark, scratch, change):
    src = edge_sources(spark)
    before, _ = full_load(spark, src, scratch)
    keys = {name: {r[0]: tuple(r)[1:] for r in before.tables[name].collect()} for name in DIMENSION_KEYS}
    later = src.replace(**change(src), payment=src.payment.union(payments(spark, [(90, 1, "4.00")])))
    star = refresh_all(Warehouse(spark, scratch), later)
    rebuilt, _ = full_load(spark, later, f"{scratch}-full", keep_state=False)
    # The calendar of a rebuild has the dates of all versions of a rental too.
    assert contents(star) == contents(rebuilt)
    assert star.counts["fact_revenue"] == rebuilt.counts["fact_revenue"] == star.tables["fact_revenue"].count()
    for name, old in keys.items():
        now = {r[0]: tuple(r)[1:] for r in star.tables[name].collect()}
        same_member = (lambda a, b: a[0] == b[0]) if name in ("dim_customer", "dim_store") else (lambda a, b: a == b)
        assert all(same_member(now[k], old[k]) for k in now.keys() & old.keys())
        assert all(k > max(old) for k in now.keys() - old.keys())
    live = Warehouse(spark, scratch).live_versions()
    refresh_all(Warehouse(spark, scratch), later)
    assert Warehouse(spark, scratch).live_versions() == live


def test_only_touched_dates_and_blocks_are_read_and_written(spark, scratch, monkeypatch):
    monkeypatch.setattr(load, "LOG_BLOCK", 2)
    src = edge_sources(spark)
    full_load(spark, src, scratch)
    wh, read = Warehouse(spark, scratch), {}
    stored = {r["fact_id"]: tuple(r) for r in wh.star().tables["fact_revenue"].collect()}
    files = lambda: set(wh.star().tables["fact_revenue"].inputFiles())
    before, replace = files(), Warehouse.replace_partitions

    def noted(self, version, rows, emptied):
        read["written"] = {r["date_key"] for r in rows.select("date_key").distinct().collect()}
        replace(self, version, rows, emptied)

    monkeypatch.setattr(Warehouse, "replace_partitions", noted)
    refresh_star(wh, src, src.rental.limit(0), payments(spark, [(90, 1, "4.00")]), reference_changed=False)
    assert read["written"] == {20050101}
    assert {f for f in before ^ files() if "date_key=20050101" not in f} == set()
    after = {r["fact_id"]: tuple(r) for r in wh.star().tables["fact_revenue"].collect()}
    assert {k for k in after if after[k] != stored.get(k)} == {k for k, r in stored.items() if r[1] == 20050101}


def test_logged_rows_far_from_touched_rentals_are_left_out(spark):
    ids = lambda *numbers: spark.createDataFrame([(n,) for n in numbers], "rental_id long")
    far = 5 * incremental.NEIGHBOURS
    found = incremental._near(ids(1, 2, far, far + 1, far + 1), ids(far, far + 3))
    assert found.columns == ["rental_id"]
    assert sorted(r[0] for r in found.collect()) == [far, far + 1, far + 1]


def test_an_older_version_that_comes_late_brings_its_date(spark, scratch):
    src = edge_sources(spark)
    full_load(spark, src, scratch)
    old = (src.rental.filter("rental_id = 1").limit(1).withColumn("last_update", F.expr("last_update - INTERVAL 900 DAYS"))
           .withColumn("rental_date", F.lit("2003-02-03 10:00:00").cast("timestamp_ntz")))
    later = src.replace(rental=src.rental.union(old.select(*src.rental.columns)))
    star = refresh_all(Warehouse(spark, scratch), later)
    rebuilt, _ = full_load(spark, later, f"{scratch}-full", keep_state=False)
    assert contents(star) == contents(rebuilt)
    assert star.tables["dim_time"].filter("date_key = 20030203").count() == 1


def test_a_stop_at_any_point_counts_nothing_twice(spark, scratch, monkeypatch):
    src = edge_sources(spark)
    more = payments(spark, [(90, 1, "4.00"), (91, 5, "2.00")])
    rebuilt, _ = full_load(spark, src.replace(payment=src.payment.union(more)), f"{scratch}-full", keep_state=False)
    expected = contents(rebuilt)
    for number, step in enumerate(("_point", "append")):
        root, calls, original = f"{scratch}-{number}", [], getattr(Warehouse, step)
        full_load(spark, src, root)

        def stops(self, *args, **named):
            calls.append(step)
            if len(calls) == 1 and number != 1:
                raise RuntimeError("stopped")
            result = original(self, *args, **named)
            if number == 1:  # the rows are in, but that is not noted yet
                raise RuntimeError("stopped")
            return result

        monkeypatch.setattr(Warehouse, step, stops)
        with pytest.raises(RuntimeError):
            refresh_star(Warehouse(spark, root), src, src.rental.limit(0), more)
        monkeypatch.undo()
        assert contents(refresh_star(Warehouse(spark, root), src, src.rental.limit(0), more)) == expected
        last = payments(spark, [(92, 2, "1.00")])
        again = refresh_star(Warehouse(spark, root), src, src.rental.limit(0), last)
        assert again.tables["fact_revenue"].agg(F.sum("total_revenue")).first()[0] == sum(
            r[-1] * n for r, n in expected["fact"].items()) + 1


def test_a_new_session_finds_the_star_by_its_folder(spark, scratch):
    src = edge_sources(spark)
    star, _ = full_load(spark, src, scratch)
    expected, wh = contents(star), Warehouse(spark, scratch)
    # What a session without the tables in its catalog sees: the same folder under a schema of its own.
    other = Warehouse(spark, scratch)
    other.schema = f"{wh.schema}_again"
    spark.sql(f"CREATE SCHEMA {other.schema} LOCATION '{scratch}'")
    assert contents(other.star()) == expected
    refreshed = refresh_star(other, src, src.rental.limit(0), payments(spark, [(90, 1, "4.00")]))
    assert refreshed.tables["fact_revenue"].agg(F.sum("total_revenue")).first()[0] == Decimal("23.50")
    assert spark.table(f"{other.schema}.dim_film").count() == 4


def test_erased_customers_leave_no_copy_and_stay_erased(spark, scratch):
    src = edge_sources(spark)
    full_load(spark, src, scratch)
    figures = contents(Warehouse(spark, scratch).star())["fact"]
    session = Warehouse(spark, scratch)
    session.schema += "_later"  # the tables to erase from were written by another session
    spark.sql(f"CREATE SCHEMA {session.schema} LOCATION '{scratch}'")
    session.record_staging({"dim_customer": session.write_table("dim_customer", session.star().tables["dim_customer"])})
    ids = spark.createDataFrame([(1,), (77,), (None,)], "customer_id int")
    for _ in range(2):
        erase_customers(session, ids)
    everything = spark.read.option("recursiveFileLookup", "true").option("mergeSchema", "true").option(
        "pathGlobFilter", "*.parquet").parquet(scratch)
    assert everything.filter("email = 'sam@example.com'").count() == 0
    for load_again in (session.star, lambda: refresh_all(session, src), lambda: full_load(spark, src, scratch)[0]):
        star = load_again()
        people = {r["customer_id"]: r for r in star.tables["dim_customer"].collect()}
        assert [people[1][c] for c in ("customer_name", "email", "address", "city")] == [None, None, None, "Lugo"]
        assert people[2]["customer_name"] == "Sam Gil" and people[2]["address"] == "2 Elm St"
        assert contents(star)["fact"] == figures
