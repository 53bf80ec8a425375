-- Revenue per category per calendar month, month names in alphabetical order.
SELECT c.category_name, t.year, t.month, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_category c ON c.category_key = f.category_key
GROUP BY c.category_name, t.year, t.month
ORDER BY t.year, t.month, c.category_name
