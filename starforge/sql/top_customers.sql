-- The ten customers with most rentals, ties by customer id.
SELECT c.customer_id, c.customer_name, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals
FROM fact f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.customer_key, c.customer_id, c.customer_name
ORDER BY total_rentals DESC, c.customer_id
LIMIT 10
