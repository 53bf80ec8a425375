-- Days from rental to payment per store of the rental's staff member and rental month.
WITH lags AS (
    SELECT s.store_id, r.rental_date,
           datediff('day', CAST(r.rental_date AS DATE), CAST(p.payment_date AS DATE)) AS lag
    FROM payment_once p JOIN rental_latest r ON r.rental_id = p.rental_id
    JOIN staff s ON s.staff_id = r.staff_id
)
SELECT store_id, CAST(year(rental_date) AS INTEGER) AS year, CAST(month(rental_date) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS n_payments,
       CAST(count(*) FILTER (WHERE lag < 0) AS BIGINT) AS early_payments,
       CAST(count(*) FILTER (WHERE lag = 0) AS BIGINT) AS same_day_payments,
       CAST(avg(lag) AS DOUBLE) AS avg_lag_days,
       CAST(max(lag) AS INTEGER) AS max_lag_days
FROM lags GROUP BY 1, 2, 3 ORDER BY 1, 2, 3
