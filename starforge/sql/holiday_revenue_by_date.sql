-- Revenue on each holiday date of the June holiday weeks of 2005 and 2006.
SELECT t.full_date, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key
WHERE t.full_date BETWEEN DATE '2005-06-14' AND DATE '2005-06-20'
   OR t.full_date BETWEEN DATE '2006-06-14' AND DATE '2006-06-20'
GROUP BY t.full_date
ORDER BY t.full_date
