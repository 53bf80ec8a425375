-- Fact rows per customer and day.
SELECT c.customer_key, c.customer_id, c.customer_name, t.full_date, CAST(count(*) AS BIGINT) AS total_rental
FROM fact f JOIN dim_customer c ON c.customer_key = f.customer_key JOIN dim_time t ON t.date_key = f.date_key
GROUP BY c.customer_key, c.customer_id, c.customer_name, t.full_date
ORDER BY total_rental DESC
