-- Revenue per store per calendar month with the manager's name.
SELECT t.year, t.month, s.store_id, s.manager_name, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_store s ON s.store_key = f.store_key
GROUP BY t.year, t.month, s.store_id, s.manager_name
ORDER BY t.year, t.month, s.store_id
