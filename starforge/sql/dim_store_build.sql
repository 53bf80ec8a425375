-- The store dimension.
SELECT * FROM dim_store ORDER BY store_key
