-- Repeated non-null values in columns that must be unique (fact ids are distinct by construction).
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
