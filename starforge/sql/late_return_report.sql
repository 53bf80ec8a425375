-- Returned and late-returned rentals per store of the rental's staff member and month.
SELECT s.store_id, CAST(year(r.rental_date) AS INTEGER) AS year, CAST(month(r.rental_date) AS INTEGER) AS month_number,
       CAST(count(*) AS BIGINT) AS returned,
       CAST(count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration)) AS DOUBLE) / count(*) AS late_share
FROM rental_latest r JOIN inventory i ON i.inventory_id = r.inventory_id JOIN film f ON f.film_id = i.film_id
JOIN staff s ON s.staff_id = r.staff_id
WHERE r.return_date IS NOT NULL
GROUP BY 1, 2, 3
ORDER BY 1, 2, 3
