-- Revenue per store with its manager's name.
SELECT s.store_key, s.store_id, s.manager_name, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_store s ON s.store_key = f.store_key
GROUP BY s.store_key, s.store_id, s.manager_name
