-- Rentals with no payment.
SELECT r.rental_id, r.rental_date, r.customer_id, r.staff_id, r.return_date IS NOT NULL AS returned
FROM rental_latest r
WHERE NOT EXISTS (SELECT 1 FROM payment p WHERE p.rental_id = r.rental_id)
