-- Rentals per day of the week, Monday first.
SELECT t.day_of_week, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals
FROM fact f JOIN dim_time t ON t.date_key = f.date_key
GROUP BY t.day_of_week
ORDER BY min(isodow(t.full_date))
