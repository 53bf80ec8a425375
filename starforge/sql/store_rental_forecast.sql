-- Expected rentals: the same weekday in the five weeks around the date last year, from the store's opening on,
-- or else the daily average of the last 56 days.
SELECT h.store_id, CAST(d.full_date AS DATE) AS full_date,
       coalesce((SELECT avg(coalesce(p.n, 0))
                 FROM (SELECT unnest([350, 357, 364, 371, 378]) AS lag) l
                 LEFT JOIN (SELECT store_id, t.full_date, sum(total_rental) AS n
                            FROM fact JOIN dim_time t USING (date_key) JOIN dim_store USING (store_key)
                            GROUP BY ALL) p
                   ON p.store_id = h.store_id AND p.full_date = CAST(d.full_date AS DATE) - CAST(l.lag AS INTEGER)
                 WHERE CAST(d.full_date AS DATE) - CAST(l.lag AS INTEGER) >= h.opened), h.level) AS forecast_rentals,
       CAST(coalesce(a.n, 0) AS BIGINT) AS actual_rentals
FROM (SELECT store_id, min(t.full_date) AS opened,
             coalesce(sum(total_rental) FILTER (t.full_date >= DATE '2006-10-01' - 56), 0)
               / least(56, DATE '2006-10-01' - min(t.full_date)) AS level
      FROM fact JOIN dim_time t USING (date_key) JOIN dim_store USING (store_key)
      WHERE t.full_date < DATE '2006-10-01' GROUP BY store_id) h
CROSS JOIN (SELECT unnest(generate_series(DATE '2006-10-01', DATE '2006-12-31', INTERVAL 1 DAY)) AS full_date) d
LEFT JOIN (SELECT store_id, t.full_date, sum(total_rental) AS n
           FROM fact JOIN dim_time t USING (date_key) JOIN dim_store USING (store_key) GROUP BY ALL) a
  ON a.store_id = h.store_id AND a.full_date = CAST(d.full_date AS DATE)
