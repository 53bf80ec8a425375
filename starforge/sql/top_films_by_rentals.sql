-- The five most rented titles with their revenue, ties by title.
SELECT d.film_title, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals,
       CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_film d ON d.film_key = f.film_key
GROUP BY d.film_title
ORDER BY total_rentals DESC, d.film_title
LIMIT 5
