-- Rentals, revenue and first/last rental date per customer of the final fact.
SELECT c.customer_id, c.customer_name, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals,
       CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue,
       min(t.full_date) AS first_rental_date, max(t.full_date) AS last_rental_date
FROM fact f JOIN dim_customer c ON c.customer_key = f.customer_key JOIN dim_time t ON t.date_key = f.date_key
GROUP BY c.customer_key, c.customer_id, c.customer_name
ORDER BY total_revenue DESC, c.customer_id
