-- The staff dimension.
SELECT CAST(row_number() OVER (ORDER BY staff_id) AS BIGINT) AS staff_key, staff_id,
       first_name || ' ' || last_name AS staff_name, email, store_id
FROM staff ORDER BY staff_id
