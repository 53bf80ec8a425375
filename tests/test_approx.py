"""Approximate jobs against exact answers computed by DuckDB over the same tables."""

from __future__ import annotations

from compare import duck
from starforge import jobs


def test_distinct_renters_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = {(y, m): n for y, m, n in con.execute(
        "SELECT year(rental_date), month(rental_date), count(DISTINCT customer_id) FROM rental GROUP BY 1, 2"
    ).fetchall()}
    got = {(r["year"], r["month_number"]): r["renters"]
           for r in jobs.approx_distinct_renters_by_month(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n, key


def test_duration_percentiles_within_rank_bounds(spark, sf001):
    con = duck(sf001)
    bounds = {}
    for store, n, p49, p51, p89, p91 in con.execute("""
        WITH latest AS (
            SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn
                           FROM rental) WHERE rn = 1 AND return_date IS NOT NULL
        ),
        hours AS (
            SELECT s.store_id, epoch_us(l.return_date) - epoch_us(l.rental_date) AS us
            FROM latest l JOIN staff s ON s.staff_id = l.staff_id
        )
        SELECT store_id, count(*), quantile_disc(us, 0.49), quantile_disc(us, 0.51),
               quantile_disc(us, 0.89), quantile_disc(us, 0.91)
        FROM hours GROUP BY store_id""").fetchall():
        bounds[store] = (n, p49 / 3.6e9, p51 / 3.6e9, p89 / 3.6e9, p91 / 3.6e9)
    rows = jobs.approx_rental_duration_percentiles(spark, sf001).collect()
    assert {r["store_id"] for r in rows} == set(bounds)
    for r in rows:
        n, p49, p51, p89, p91 = bounds[r["store_id"]]
        assert r["n_returned"] == n
        assert p49 - 1e-9 <= r["p50_hours"] <= p51 + 1e-9
        assert p89 - 1e-9 <= r["p90_hours"] <= p91 + 1e-9
