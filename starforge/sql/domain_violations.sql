-- Values beyond the star's declared lengths (code points) and ranges.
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
