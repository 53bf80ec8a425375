-- The film dimension.
SELECT * FROM dim_film ORDER BY film_key
