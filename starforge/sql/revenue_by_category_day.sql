-- Revenue per category per day.
SELECT t.full_date, c.category_name, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_category c ON c.category_key = f.category_key
GROUP BY t.full_date, c.category_name
ORDER BY t.full_date, c.category_name
