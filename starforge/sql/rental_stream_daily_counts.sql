-- Distinct rentals per rental day and store of the rental's staff member (null when unknown).
SELECT CAST(r.rental_date AS DATE) AS rental_day, s.store_id, CAST(count(DISTINCT r.rental_id) AS BIGINT) AS rentals
FROM rental r LEFT JOIN staff s ON s.staff_id = r.staff_id
GROUP BY 1, 2
