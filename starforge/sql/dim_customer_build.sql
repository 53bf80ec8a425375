-- The customer dimension.
SELECT * FROM dim_customer ORDER BY customer_key
