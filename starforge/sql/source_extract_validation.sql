-- Rule counts above zero over the raw extracts: nulls in required columns, repeated rows,
-- keys with several versions and references that find no row.
SELECT * FROM (
SELECT 'country' AS table_name, 'country_id' AS column_name, 'null' AS rule, CAST(count(*) - count(country_id) AS BIGINT) AS n_rows FROM country
UNION ALL SELECT 'country' AS table_name, 'country' AS column_name, 'null' AS rule, CAST(count(*) - count(country) AS BIGINT) AS n_rows FROM country
UNION ALL SELECT 'city' AS table_name, 'city_id' AS column_name, 'null' AS rule, CAST(count(*) - count(city_id) AS BIGINT) AS n_rows FROM city
UNION ALL SELECT 'city' AS table_name, 'city' AS column_name, 'null' AS rule, CAST(count(*) - count(city) AS BIGINT) AS n_rows FROM city
UNION ALL SELECT 'city' AS table_name, 'country_id' AS column_name, 'null' AS rule, CAST(count(*) - count(country_id) AS BIGINT) AS n_rows FROM city
UNION ALL SELECT 'category' AS table_name, 'category_id' AS column_name, 'null' AS rule, CAST(count(*) - count(category_id) AS BIGINT) AS n_rows FROM category
UNION ALL SELECT 'category' AS table_name, 'name' AS column_name, 'null' AS rule, CAST(count(*) - count(name) AS BIGINT) AS n_rows FROM category
UNION ALL SELECT 'address' AS table_name, 'address_id' AS column_name, 'null' AS rule, CAST(count(*) - count(address_id) AS BIGINT) AS n_rows FROM address
UNION ALL SELECT 'address' AS table_name, 'city_id' AS column_name, 'null' AS rule, CAST(count(*) - count(city_id) AS BIGINT) AS n_rows FROM address
UNION ALL SELECT 'store' AS table_name, 'store_id' AS column_name, 'null' AS rule, CAST(count(*) - count(store_id) AS BIGINT) AS n_rows FROM store
UNION ALL SELECT 'store' AS table_name, 'manager_staff_id' AS column_name, 'null' AS rule, CAST(count(*) - count(manager_staff_id) AS BIGINT) AS n_rows FROM store
UNION ALL SELECT 'store' AS table_name, 'address_id' AS column_name, 'null' AS rule, CAST(count(*) - count(address_id) AS BIGINT) AS n_rows FROM store
UNION ALL SELECT 'staff' AS table_name, 'staff_id' AS column_name, 'null' AS rule, CAST(count(*) - count(staff_id) AS BIGINT) AS n_rows FROM staff
UNION ALL SELECT 'staff' AS table_name, 'first_name' AS column_name, 'null' AS rule, CAST(count(*) - count(first_name) AS BIGINT) AS n_rows FROM staff
UNION ALL SELECT 'staff' AS table_name, 'last_name' AS column_name, 'null' AS rule, CAST(count(*) - count(last_name) AS BIGINT) AS n_rows FROM staff
UNION ALL SELECT 'staff' AS table_name, 'address_id' AS column_name, 'null' AS rule, CAST(count(*) - count(address_id) AS BIGINT) AS n_rows FROM staff
UNION ALL SELECT 'staff' AS table_name, 'store_id' AS column_name, 'null' AS rule, CAST(count(*) - count(store_id) AS BIGINT) AS n_rows FROM staff
UNION ALL SELECT 'renter' AS table_name, 'customer_id' AS column_name, 'null' AS rule, CAST(count(*) - count(customer_id) AS BIGINT) AS n_rows FROM renter
UNION ALL SELECT 'renter' AS table_name, 'store_id' AS column_name, 'null' AS rule, CAST(count(*) - count(store_id) AS BIGINT) AS n_rows FROM renter
UNION ALL SELECT 'renter' AS table_name, 'address_id' AS column_name, 'null' AS rule, CAST(count(*) - count(address_id) AS BIGINT) AS n_rows FROM renter
UNION ALL SELECT 'film' AS table_name, 'film_id' AS column_name, 'null' AS rule, CAST(count(*) - count(film_id) AS BIGINT) AS n_rows FROM film
UNION ALL SELECT 'film' AS table_name, 'title' AS column_name, 'null' AS rule, CAST(count(*) - count(title) AS BIGINT) AS n_rows FROM film
UNION ALL SELECT 'film' AS table_name, 'rental_rate' AS column_name, 'null' AS rule, CAST(count(*) - count(rental_rate) AS BIGINT) AS n_rows FROM film
UNION ALL SELECT 'film' AS table_name, 'rental_duration' AS column_name, 'null' AS rule, CAST(count(*) - count(rental_duration) AS BIGINT) AS n_rows FROM film
UNION ALL SELECT 'film' AS table_name, 'replacement_cost' AS column_name, 'null' AS rule, CAST(count(*) - count(replacement_cost) AS BIGINT) AS n_rows FROM film
UNION ALL SELECT 'film_category' AS table_name, 'film_id' AS column_name, 'null' AS rule, CAST(count(*) - count(film_id) AS BIGINT) AS n_rows FROM film_category
UNION ALL SELECT 'film_category' AS table_name, 'category_id' AS column_name, 'null' AS rule, CAST(count(*) - count(category_id) AS BIGINT) AS n_rows FROM film_category
UNION ALL SELECT 'inventory' AS table_name, 'inventory_id' AS column_name, 'null' AS rule, CAST(count(*) - count(inventory_id) AS BIGINT) AS n_rows FROM inventory
UNION ALL SELECT 'inventory' AS table_name, 'film_id' AS column_name, 'null' AS rule, CAST(count(*) - count(film_id) AS BIGINT) AS n_rows FROM inventory
UNION ALL SELECT 'inventory' AS table_name, 'store_id' AS column_name, 'null' AS rule, CAST(count(*) - count(store_id) AS BIGINT) AS n_rows FROM inventory
UNION ALL SELECT 'rental' AS table_name, 'rental_id' AS column_name, 'null' AS rule, CAST(count(*) - count(rental_id) AS BIGINT) AS n_rows FROM rental
UNION ALL SELECT 'rental' AS table_name, 'rental_date' AS column_name, 'null' AS rule, CAST(count(*) - count(rental_date) AS BIGINT) AS n_rows FROM rental
UNION ALL SELECT 'rental' AS table_name, 'inventory_id' AS column_name, 'null' AS rule, CAST(count(*) - count(inventory_id) AS BIGINT) AS n_rows FROM rental
UNION ALL SELECT 'rental' AS table_name, 'customer_id' AS column_name, 'null' AS rule, CAST(count(*) - count(customer_id) AS BIGINT) AS n_rows FROM rental
UNION ALL SELECT 'rental' AS table_name, 'staff_id' AS column_name, 'null' AS rule, CAST(count(*) - count(staff_id) AS BIGINT) AS n_rows FROM rental
UNION ALL SELECT 'payment' AS table_name, 'payment_id' AS column_name, 'null' AS rule, CAST(count(*) - count(payment_id) AS BIGINT) AS n_rows FROM payment
UNION ALL SELECT 'payment' AS table_name, 'customer_id' AS column_name, 'null' AS rule, CAST(count(*) - count(customer_id) AS BIGINT) AS n_rows FROM payment
UNION ALL SELECT 'payment' AS table_name, 'staff_id' AS column_name, 'null' AS rule, CAST(count(*) - count(staff_id) AS BIGINT) AS n_rows FROM payment
UNION ALL SELECT 'payment' AS table_name, 'amount' AS column_name, 'null' AS rule, CAST(count(*) - count(amount) AS BIGINT) AS n_rows FROM payment
UNION ALL SELECT 'payment' AS table_name, 'payment_date' AS column_name, 'null' AS rule, CAST(count(*) - count(payment_date) AS BIGINT) AS n_rows FROM payment
UNION ALL SELECT 'country', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country)) FROM country
UNION ALL SELECT 'city', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city)) FROM city
UNION ALL SELECT 'category', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM category)) FROM category
UNION ALL SELECT 'address', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM address)) FROM address
UNION ALL SELECT 'store', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM store)) FROM store
UNION ALL SELECT 'staff', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM staff)) FROM staff
UNION ALL SELECT 'renter', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM renter)) FROM renter
UNION ALL SELECT 'film', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film)) FROM film
UNION ALL SELECT 'film_category', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category)) FROM film_category
UNION ALL SELECT 'inventory', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory)) FROM inventory
UNION ALL SELECT 'rental', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM rental)) FROM rental
UNION ALL SELECT 'payment', NULL, 'repeat', count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payment)) FROM payment
UNION ALL SELECT 'rental', 'rental_id', 'versions', count(*) FROM (SELECT rental_id FROM (SELECT DISTINCT * FROM rental) GROUP BY rental_id HAVING count(*) > 1)
UNION ALL SELECT 'payment', 'payment_id', 'versions', count(*) FROM (SELECT payment_id FROM (SELECT DISTINCT * FROM payment) GROUP BY payment_id HAVING count(*) > 1)
UNION ALL SELECT 'rental', 'inventory_id', 'orphan', count(*) FROM rental WHERE inventory_id IS NOT NULL AND inventory_id NOT IN (SELECT inventory_id FROM inventory WHERE inventory_id IS NOT NULL)
UNION ALL SELECT 'rental', 'customer_id', 'orphan', count(*) FROM rental WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'rental', 'staff_id', 'orphan', count(*) FROM rental WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL SELECT 'payment', 'rental_id', 'orphan', count(*) FROM payment WHERE rental_id IS NOT NULL AND rental_id NOT IN (SELECT rental_id FROM rental WHERE rental_id IS NOT NULL)
UNION ALL SELECT 'payment', 'customer_id', 'orphan', count(*) FROM payment WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM renter WHERE customer_id IS NOT NULL)
UNION ALL SELECT 'payment', 'staff_id', 'orphan', count(*) FROM payment WHERE staff_id IS NOT NULL AND staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL SELECT 'inventory', 'film_id', 'orphan', count(*) FROM inventory WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
UNION ALL SELECT 'inventory', 'store_id', 'orphan', count(*) FROM inventory WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
UNION ALL SELECT 'film_category', 'film_id', 'orphan', count(*) FROM film_category WHERE film_id IS NOT NULL AND film_id NOT IN (SELECT film_id FROM film WHERE film_id IS NOT NULL)
UNION ALL SELECT 'film_category', 'category_id', 'orphan', count(*) FROM film_category WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM category WHERE category_id IS NOT NULL)
UNION ALL SELECT 'renter', 'store_id', 'orphan', count(*) FROM renter WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
UNION ALL SELECT 'renter', 'address_id', 'orphan', count(*) FROM renter WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION ALL SELECT 'store', 'address_id', 'orphan', count(*) FROM store WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION ALL SELECT 'store', 'manager_staff_id', 'orphan', count(*) FROM store WHERE manager_staff_id IS NOT NULL AND manager_staff_id NOT IN (SELECT staff_id FROM staff WHERE staff_id IS NOT NULL)
UNION ALL SELECT 'staff', 'store_id', 'orphan', count(*) FROM staff WHERE store_id IS NOT NULL AND store_id NOT IN (SELECT store_id FROM store WHERE store_id IS NOT NULL)
UNION ALL SELECT 'staff', 'address_id', 'orphan', count(*) FROM staff WHERE address_id IS NOT NULL AND address_id NOT IN (SELECT address_id FROM address WHERE address_id IS NOT NULL)
UNION ALL SELECT 'address', 'city_id', 'orphan', count(*) FROM address WHERE city_id IS NOT NULL AND city_id NOT IN (SELECT city_id FROM city WHERE city_id IS NOT NULL)
UNION ALL SELECT 'city', 'country_id', 'orphan', count(*) FROM city WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM country WHERE country_id IS NOT NULL)
) AS findings WHERE n_rows > 0
