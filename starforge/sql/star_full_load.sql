-- Row counts of the six star tables after a full load.
SELECT 'dim_time' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM dim_time
UNION ALL SELECT 'dim_category', count(*) FROM dim_category
UNION ALL SELECT 'dim_film', count(*) FROM dim_film
UNION ALL SELECT 'dim_customer', count(*) FROM dim_customer
UNION ALL SELECT 'dim_store', count(*) FROM dim_store
UNION ALL SELECT 'fact_revenue', count(*) FROM fact
