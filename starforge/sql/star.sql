-- The star computed directly from the operational tables, written for DuckDB.
-- Dimension keys are numbered in natural-key order (nulls first), as the
-- Spark load numbers them.  Each report file appends its SELECT to these CTEs.
WITH rental_latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn
        FROM rental
    ) WHERE rn = 1
),
payment_once AS (
    SELECT payment_id, any_value(rental_id) AS rental_id, any_value(amount) AS amount,
           any_value(staff_id) AS staff_id, any_value(customer_id) AS customer_id,
           any_value(payment_date) AS payment_date
    FROM payment GROUP BY payment_id
),
dim_time AS (
    SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key,
           d AS full_date,
           CAST(year(d) AS INTEGER) AS year,
           'Q' || CAST(quarter(d) AS VARCHAR) AS quarter,
           monthname(d) AS month,
           CAST(month(d) AS INTEGER) AS month_number,
           CAST(weekofyear(d) AS INTEGER) AS week_of_year,
           dayname(d) AS day_of_week,
           isodow(d) IN (6, 7) AS is_weekend,
           FALSE AS is_holiday
    FROM (SELECT DISTINCT CAST(rental_date AS DATE) AS d FROM rental WHERE rental_date IS NOT NULL)
),
dim_category AS (
    SELECT CAST(row_number() OVER (ORDER BY name) AS BIGINT) AS category_key, name AS category_name
    FROM (SELECT DISTINCT name FROM category)
),
dim_film AS (
    SELECT CAST(row_number() OVER (ORDER BY title NULLS FIRST, release_year NULLS FIRST,
                                   rental_rate NULLS FIRST, length NULLS FIRST) AS BIGINT) AS film_key,
           title AS film_title, release_year, rental_rate, length
    FROM (SELECT DISTINCT title, release_year, rental_rate, length FROM film)
),
located AS (
    SELECT a.address_id, a.address, ci.city, co.country
    FROM address a JOIN city ci ON ci.city_id = a.city_id JOIN country co ON co.country_id = ci.country_id
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY r.customer_id) AS BIGINT) AS customer_key,
           r.customer_id, r.first_name || ' ' || r.last_name AS customer_name,
           r.email, l.address, l.city, l.country
    FROM renter r JOIN located l ON l.address_id = r.address_id
    WHERE r.store_id IN (SELECT store_id FROM store)
),
dim_store AS (
    SELECT CAST(row_number() OVER (ORDER BY s.store_id) AS BIGINT) AS store_key,
           s.store_id, l.address AS address_name, l.city AS city_name, l.country AS country_name,
           m.first_name || ' ' || m.last_name AS manager_name
    FROM store s JOIN located l ON l.address_id = s.address_id
    JOIN staff m ON m.staff_id = s.manager_staff_id
),
combos AS (
    SELECT CAST(r.rental_date AS DATE) AS full_date, dc.category_key, df.film_key,
           r.customer_id, r.staff_id, p.amount
    FROM rental_latest r
    JOIN payment_once p ON p.rental_id = r.rental_id
    JOIN inventory i ON i.inventory_id = r.inventory_id
    JOIN film f ON f.film_id = i.film_id
    JOIN film_category fc ON fc.film_id = f.film_id
    JOIN category c ON c.category_id = fc.category_id
    JOIN dim_category dc ON dc.category_name = c.name
    JOIN dim_film df ON df.film_title = f.title
),
fact_film AS (
    SELECT full_date, category_key, film_key,
           CAST(count(*) AS BIGINT) AS total_rental, CAST(sum(amount) AS DECIMAL(18,2)) AS total_revenue
    FROM combos GROUP BY full_date, category_key, film_key
),
fact_customer AS (
    SELECT c.full_date, c.category_key, c.film_key, cu.customer_key,
           CAST(count(*) AS BIGINT) AS total_rental, CAST(sum(c.amount) AS DECIMAL(18,2)) AS total_revenue
    FROM combos c JOIN dim_customer cu ON cu.customer_id = c.customer_id
    GROUP BY c.full_date, c.category_key, c.film_key, cu.customer_key
),
fact_staff AS (
    SELECT c.full_date, c.category_key, c.film_key, cu.customer_key, ds.store_key, c.staff_id,
           CAST(count(*) AS BIGINT) AS total_rental, CAST(sum(c.amount) AS DECIMAL(18,2)) AS total_revenue
    FROM combos c JOIN dim_customer cu ON cu.customer_id = c.customer_id
    JOIN staff s ON s.staff_id = c.staff_id
    JOIN dim_store ds ON ds.store_id = s.store_id
    GROUP BY c.full_date, c.category_key, c.film_key, cu.customer_key, ds.store_key, c.staff_id
),
fact AS (
    SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, category_key, film_key,
           customer_key, store_key,
           CAST(sum(total_rental) AS BIGINT) AS total_rental,
           CAST(sum(total_revenue) AS DECIMAL(18,2)) AS total_revenue
    FROM fact_staff GROUP BY full_date, category_key, film_key, customer_key, store_key
)
