-- Rentals per calendar month, month names in alphabetical order.
SELECT t.year, t.month, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals
FROM fact f JOIN dim_time t ON t.date_key = f.date_key
GROUP BY t.year, t.month
ORDER BY t.year, t.month
