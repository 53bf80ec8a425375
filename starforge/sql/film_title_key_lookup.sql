-- Rentals resolved to every film entry sharing their film's title.
SELECT r.rental_id, d.film_title, d.release_year, d.rental_rate, d.length
FROM rental_latest r JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id JOIN dim_film d ON d.film_title = f.title
