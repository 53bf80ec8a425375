-- Customers per country in the customer dimension.
SELECT country, CAST(count(*) AS BIGINT) AS total_customers
FROM dim_customer GROUP BY country ORDER BY total_customers DESC
