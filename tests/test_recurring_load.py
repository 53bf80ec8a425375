"""The recurring load: every quarter's star, restarts and late rows."""

from __future__ import annotations

import datetime as dt

import pytest

from compare import duck, rows_of_duck
from edge_fixture import edge_sources
from starforge.sources import read_sources
from starforge.sql import reference_sql
from starforge.warehouse import recurring
from starforge.warehouse.store import Warehouse


def _arrived_before(con, source_dir: str, end: dt.date) -> None:
    for table, column in (("rental", "last_update"), ("payment", "payment_date")):
        con.execute(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM read_parquet('{source_dir}/{table}.parquet') "
                    f"WHERE {column} < '{end} 00:00:00'")


def test_each_load_leaves_the_star_of_all_rows_so_far(spark, odd_dir, scratch, monkeypatch):
    """Also after a stop between a merge and its note, and when run again."""
    src, wh = read_sources(spark, odd_dir), Warehouse(spark, scratch)
    year = src.replace(rental=src.rental.filter("last_update < '2006-01-01'"),
                       payment=src.payment.filter("payment_date < '2006-01-01'"))
    commit, notes = Warehouse.commit, []

    def stops(self, versions, **options):
        if recurring.LOG_TABLE in versions:
            notes.append(versions)
            if len(notes) == 2:
                raise RuntimeError("stopped before the load was noted")
        return commit(self, versions, **options)

    monkeypatch.setattr(Warehouse, "commit", stops)
    with pytest.raises(RuntimeError):
        recurring.load_quarters(wh, year)
    assert recurring.load_log(wh).count() == 1
    log = recurring.load_quarters(wh, year).collect()
    live = wh.live_versions()
    assert recurring.load_quarters(wh, year).collect() == log and len(log) == 4
    assert wh.live_versions() == live and len(notes) == 5

    con, before = duck(odd_dir), (0, 0)
    for row in log:
        _arrived_before(con, odd_dir, recurring._next_quarter(row["quarter_start"]))
        arrived = con.execute("SELECT (SELECT count(*) FROM rental), (SELECT count(*) FROM payment)").fetchone()
        assert (row["new_rental_rows"], row["new_payment_rows"]) == tuple(a - b for a, b in zip(arrived, before))
        before = arrived
        fact = con.execute("SELECT count(*), coalesce(sum(total_rental), 0), coalesce(sum(total_revenue), 0) FROM ("
                           + reference_sql("fact_by_store") + ")").fetchone()
        assert (row["fact_rows"], row["total_rentals"], row["total_revenue"]) == fact
        assert row["calendar_days"] == len(rows_of_duck(con, reference_sql("dim_time_build"))[1])


def test_a_first_quarter_without_rentals_is_loaded(spark, scratch):
    src = edge_sources(spark)
    early = src.replace(rental=src.rental.selectExpr(
        "* EXCEPT (last_update)", "timestamp'2006-02-01 00:00:00' AS last_update").select(src.rental.columns))
    log = recurring.load_quarters(Warehouse(spark, scratch), early).collect()
    assert [(r["quarter_start"], r["new_rental_rows"], r["fact_rows"]) for r in log[:-1]] == [
        (dt.date(2005, 1, 1), 0, 0), (dt.date(2005, 4, 1), 0, 0)]
    assert log[-1]["new_payment_rows"] == 0 and log[-1]["fact_rows"] > 0


def test_quarters_follow_each_other_over_the_year_end():
    starts = [dt.date(2005, 1, 1)]
    for _ in range(4):
        starts.append(recurring._next_quarter(starts[-1]))
    assert starts == [dt.date(2005, m, 1) for m in (1, 4, 7, 10)] + [dt.date(2006, 1, 1)]
