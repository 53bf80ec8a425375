-- Revenue per year and quarter.
SELECT t.year, t.quarter, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS revenue_per_quarter
FROM fact f JOIN dim_time t ON t.date_key = f.date_key
GROUP BY t.year, t.quarter
ORDER BY t.quarter
