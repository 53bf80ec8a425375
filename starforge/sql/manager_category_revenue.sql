-- Revenue per category of staff member 1's rentals, if a store manager, beside the draft total.
WITH staff_rentals AS (
    SELECT r.rental_id, fc.category_id
    FROM rental_latest r JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id JOIN film_category fc ON fc.film_id = f.film_id
    WHERE r.staff_id = 1 AND EXISTS (SELECT 1 FROM store s WHERE s.manager_staff_id = 1)
),
staff_payments AS (SELECT * FROM payment_once WHERE staff_id = 1)
SELECT sr.category_id,
       CAST((SELECT sum(p.amount) FROM staff_payments p
             WHERE p.rental_id IN (SELECT rental_id FROM staff_rentals x WHERE x.category_id = sr.category_id))
            AS DECIMAL(18,2)) AS revenue,
       CAST((SELECT sum(amount) FROM staff_payments) * count(*) AS DECIMAL(38,2)) AS draft_sum
FROM staff_rentals sr
GROUP BY sr.category_id
