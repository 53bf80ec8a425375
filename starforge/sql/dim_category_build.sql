-- The category dimension.
SELECT * FROM dim_category ORDER BY category_key
