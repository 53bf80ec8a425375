-- Rentals per film title per year, entries sharing a title merged.
SELECT t.year, d.film_title, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals
FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_film d ON d.film_key = f.film_key
GROUP BY t.year, d.film_title
ORDER BY t.year, total_rentals DESC
