-- The calendar dimension.
SELECT * FROM dim_time ORDER BY date_key
