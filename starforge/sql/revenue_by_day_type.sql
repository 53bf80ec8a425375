-- Revenue on weekend days against weekdays.
SELECT CASE WHEN t.is_weekend THEN 'Fin de Semana' ELSE 'Día de Semana' END AS day_type,
       CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key
GROUP BY 1
