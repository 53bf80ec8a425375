-- Fact keys naming no dimension row.
SELECT 'date_key' AS column_name, 'dim_time' AS dimension,
       CAST(count(*) FILTER (WHERE date_key NOT IN (SELECT date_key FROM dim_time)) AS BIGINT) AS n_rows FROM fact
UNION ALL SELECT 'category_key', 'dim_category',
       count(*) FILTER (WHERE category_key NOT IN (SELECT category_key FROM dim_category)) FROM fact
UNION ALL SELECT 'film_key', 'dim_film', count(*) FILTER (WHERE film_key NOT IN (SELECT film_key FROM dim_film)) FROM fact
UNION ALL SELECT 'customer_key', 'dim_customer',
       count(*) FILTER (WHERE customer_key NOT IN (SELECT customer_key FROM dim_customer)) FROM fact
UNION ALL SELECT 'store_key', 'dim_store', count(*) FILTER (WHERE store_key NOT IN (SELECT store_key FROM dim_store)) FROM fact
