-- Every integrity finding in one result, tagged by check.
SELECT 'unique' AS "check", table_name, column_name, value AS detail, n_rows FROM (
SELECT 'dim_time' AS table_name, 'date_key' AS column_name, CAST(date_key AS VARCHAR) AS value,
       CAST(count(*) AS BIGINT) AS n_rows FROM dim_time GROUP BY date_key HAVING count(*) > 1
UNION ALL SELECT 'dim_category', 'category_key', CAST(category_key AS VARCHAR), count(*) FROM dim_category
    GROUP BY category_key HAVING count(*) > 1
UNION ALL SELECT 'dim_category', 'category_name', category_name, count(*) FROM dim_category
    WHERE category_name IS NOT NULL GROUP BY category_name HAVING count(*) > 1
UNION ALL SELECT 'dim_film', 'film_key', CAST(film_key AS VARCHAR), count(*) FROM dim_film
    GROUP BY film_key HAVING count(*) > 1
UNION ALL SELECT 'dim_film', 'film_title', film_title, count(*) FROM dim_film
    WHERE film_title IS NOT NULL GROUP BY film_title HAVING count(*) > 1
UNION ALL SELECT 'dim_customer', 'customer_key', CAST(customer_key AS VARCHAR), count(*) FROM dim_customer
    GROUP BY customer_key HAVING count(*) > 1
UNION ALL SELECT 'dim_store', 'store_key', CAST(store_key AS VARCHAR), count(*) FROM dim_store
    GROUP BY store_key HAVING count(*) > 1
) AS u
UNION ALL
SELECT 'not_null', table_name, column_name, CAST(NULL AS VARCHAR), n_rows FROM (
SELECT 'dim_time' AS table_name, 'date_key' AS column_name, CAST(count(*) - count(date_key) AS BIGINT) AS n_rows FROM dim_time
UNION ALL SELECT 'dim_category', 'category_key', count(*) - count(category_key) FROM dim_category
UNION ALL SELECT 'dim_category', 'category_name', count(*) - count(category_name) FROM dim_category
UNION ALL SELECT 'dim_film', 'film_key', count(*) - count(film_key) FROM dim_film
UNION ALL SELECT 'dim_film', 'film_title', count(*) - count(film_title) FROM dim_film
UNION ALL SELECT 'dim_customer', 'customer_key', count(*) - count(customer_key) FROM dim_customer
UNION ALL SELECT 'dim_store', 'store_key', count(*) - count(store_key) FROM dim_store
UNION ALL SELECT 'fact_revenue', 'fact_id', 0 FROM (SELECT 1) AS one
) AS n
UNION ALL
SELECT 'foreign_key', 'fact_revenue', column_name, CAST(NULL AS VARCHAR), n_rows FROM (
SELECT 'date_key' AS column_name, 'dim_time' AS dimension,
       CAST(count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_time)) AS BIGINT) AS n_rows FROM fact
UNION ALL SELECT 'category_key', 'dim_category',
       count(*) FILTER (WHERE category_key NOT IN (SELECT category_key FROM dim_category)) FROM fact
UNION ALL SELECT 'film_key', 'dim_film', count(*) FILTER (WHERE film_key NOT IN (SELECT film_key FROM dim_film)) FROM fact
UNION ALL SELECT 'customer_key', 'dim_customer',
       count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact
UNION ALL SELECT 'store_key', 'dim_store', count(*) FILTER (WHERE store_key NOT IN (SELECT store_key FROM dim_store)) FROM fact
) AS f
UNION ALL
SELECT 'domain', table_name, column_name, rule, n_rows FROM (
SELECT 'dim_time' AS table_name, 'quarter' AS column_name, 'too_long' AS rule,
       CAST(count(*) FILTER (WHERE length(quarter) > 5) AS BIGINT) AS n_rows FROM dim_time
UNION ALL SELECT 'dim_time', 'month', 'too_long', count(*) FILTER (WHERE length(month) > 15) FROM dim_time
UNION ALL SELECT 'dim_time', 'day_of_week', 'too_long', count(*) FILTER (WHERE length(day_of_week) > 15) FROM dim_time
UNION ALL SELECT 'dim_category', 'category_name', 'too_long', count(*) FILTER (WHERE length(category_name) > 50) FROM dim_category
UNION ALL SELECT 'dim_film', 'film_title', 'too_long', count(*) FILTER (WHERE length(film_title) > 255) FROM dim_film
UNION ALL SELECT 'dim_film', 'rental_rate', 'too_large',
       count(*) FILTER (WHERE rental_rate < -99.99 OR rental_rate > 99.99) FROM dim_film
UNION ALL SELECT 'dim_customer', 'customer_name', 'too_long', count(*) FILTER (WHERE length(customer_name) > 255) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'email', 'too_long', count(*) FILTER (WHERE length(email) > 255) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'address', 'too_long', count(*) FILTER (WHERE length(address) > 255) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'city', 'too_long', count(*) FILTER (WHERE length(city) > 100) FROM dim_customer
UNION ALL SELECT 'dim_customer', 'country', 'too_long', count(*) FILTER (WHERE length(country) > 100) FROM dim_customer
UNION ALL SELECT 'dim_store', 'address_name', 'too_long', count(*) FILTER (WHERE length(address_name) > 255) FROM dim_store
UNION ALL SELECT 'dim_store', 'city_name', 'too_long', count(*) FILTER (WHERE length(city_name) > 100) FROM dim_store
UNION ALL SELECT 'dim_store', 'country_name', 'too_long', count(*) FILTER (WHERE length(country_name) > 100) FROM dim_store
UNION ALL SELECT 'dim_store', 'manager_name', 'too_long', count(*) FILTER (WHERE length(manager_name) > 255) FROM dim_store
UNION ALL SELECT 'fact_revenue', 'total_revenue', 'too_large',
       count(*) FILTER (WHERE total_revenue < -99999999.99 OR total_revenue > 99999999.99) FROM fact
UNION ALL SELECT 'fact_revenue', 'total_rental', 'too_large',
       count(*) FILTER (WHERE total_rental > 2147483647 OR total_rental < -2147483648) FROM fact
) AS d
