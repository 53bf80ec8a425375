-- Customers with no rental in the 90 days after their last one, per month and store of that last day.
WITH visits AS (
    SELECT DISTINCT f.customer_key, f.store_key, t.full_date, t.year, t.month_number
    FROM fact f JOIN dim_time t ON t.date_key = f.date_key
), last_day AS (
    SELECT customer_key, max(full_date) AS full_date FROM visits GROUP BY customer_key
)
SELECT v.year, v.month_number, s.store_id, count(*) AS lost_customers
FROM visits v JOIN last_day l ON l.customer_key = v.customer_key AND l.full_date = v.full_date
JOIN dim_store s ON s.store_key = v.store_key
WHERE v.full_date + 90 <= (SELECT max(full_date) FROM visits)
GROUP BY v.year, v.month_number, s.store_id
