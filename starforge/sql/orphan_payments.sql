-- Payments with no rental or an unknown rental.
SELECT p.payment_id, p.rental_id, p.customer_id, p.staff_id, p.amount, p.payment_date,
       CASE WHEN p.rental_id IS NULL THEN 'no_rental' ELSE 'unknown_rental' END AS reason
FROM payment_once p
WHERE p.rental_id IS NULL OR p.rental_id NOT IN (SELECT rental_id FROM rental)
