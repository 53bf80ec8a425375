-- Month-over-month revenue change per store.
WITH monthly AS (
    SELECT s.store_id, t.year, t.month_number, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
    FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_store s ON s.store_key = f.store_key
    GROUP BY s.store_id, t.year, t.month_number
)
SELECT m.store_id, m.year, m.month_number, m.total_revenue, p.total_revenue AS previous_revenue,
       CAST(m.total_revenue - p.total_revenue AS DECIMAL(18,2)) AS change
FROM monthly m LEFT JOIN monthly p
  ON p.store_id = m.store_id AND p.year * 12 + p.month_number = m.year * 12 + m.month_number - 1
ORDER BY m.store_id, m.year, m.month_number
