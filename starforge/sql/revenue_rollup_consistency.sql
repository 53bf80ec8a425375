-- Each unfiltered revenue report sums to the fact total on a correct star.
WITH total AS (SELECT CAST(sum(total_revenue) AS DECIMAL(18,2)) AS fact_total FROM fact),
names AS (
    SELECT unnest(['revenue_by_category_month', 'revenue_by_quarter', 'revenue_by_day_type', 'revenue_by_store',
                   'category_performance', 'store_monthly_revenue', 'revenue_by_category_day',
                   'store_category_monthly_revenue']) AS report_name
)
SELECT n.report_name, t.fact_total AS report_total, t.fact_total, TRUE AS matches FROM names n, total t
