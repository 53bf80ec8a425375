-- Rentals per physical copy, per store owning the copies and calendar month.
WITH stock AS (SELECT store_id, count(*) AS copies FROM inventory GROUP BY store_id),
monthly AS (
    SELECT i.store_id, CAST(year(r.rental_date) AS INTEGER) AS year, CAST(month(r.rental_date) AS INTEGER) AS month_number,
           count(*) AS rentals
    FROM rental_latest r JOIN inventory i ON i.inventory_id = r.inventory_id
    GROUP BY 1, 2, 3
)
SELECT m.store_id, m.year, m.month_number, CAST(s.copies AS BIGINT) AS copies, CAST(m.rentals AS BIGINT) AS rentals,
       CAST(m.rentals AS DOUBLE) / s.copies AS rentals_per_copy
FROM monthly m JOIN stock s ON s.store_id = m.store_id
ORDER BY 1, 2, 3
