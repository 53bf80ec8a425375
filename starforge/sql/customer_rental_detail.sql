-- Each rental with its customer's details and the rented film id.
SELECT c.customer_name, c.email, c.address, c.city, c.country, r.rental_id, i.film_id
FROM rental_latest r JOIN dim_customer c ON c.customer_id = r.customer_id
JOIN inventory i ON i.inventory_id = r.inventory_id
