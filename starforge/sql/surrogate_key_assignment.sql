-- Film entries numbered 1..n in natural-key order.
SELECT * FROM dim_film ORDER BY film_key
