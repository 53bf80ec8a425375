-- Rentals and revenue per category name.
SELECT c.category_name, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals,
       CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_category c ON c.category_key = f.category_key
GROUP BY c.category_name
ORDER BY total_rentals DESC
