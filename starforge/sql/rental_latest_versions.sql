-- The latest version of each rental.
SELECT rental_id, rental_date, inventory_id, customer_id, staff_id, return_date, last_update FROM rental_latest
