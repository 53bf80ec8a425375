-- Revenue per store, category and month.
SELECT s.store_id, c.category_name, t.year, t.month_number, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_category c ON c.category_key = f.category_key
JOIN dim_store s ON s.store_key = f.store_key
GROUP BY s.store_id, c.category_name, t.year, t.month_number
ORDER BY s.store_id, c.category_name, t.year, t.month_number
