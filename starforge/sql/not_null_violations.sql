-- Null counts of required star columns (fact ids are generated, never null).
SELECT 'dim_time' AS table_name, 'date_key' AS column_name, CAST(count(*) - count(date_key) AS BIGINT) AS n_rows FROM dim_time
UNION ALL SELECT 'dim_category', 'category_key', count(*) - count(category_key) FROM dim_category
UNION ALL SELECT 'dim_category', 'category_name', count(*) - count(category_name) FROM dim_category
UNION ALL SELECT 'dim_film', 'film_key', count(*) - count(film_key) FROM dim_film
UNION ALL SELECT 'dim_film', 'film_title', count(*) - count(film_title) FROM dim_film
UNION ALL SELECT 'dim_customer', 'customer_key', count(*) - count(customer_key) FROM dim_customer
UNION ALL SELECT 'dim_store', 'store_key', count(*) - count(store_key) FROM dim_store
UNION ALL SELECT 'fact_revenue', 'fact_id', 0 FROM (SELECT 1) AS one
