-- Customers created before 2006 keep keys 1..n in id order; later ones continue above, in id order.
WITH located AS (
    SELECT a.address_id, a.address FROM address a JOIN city ci ON ci.city_id = a.city_id
    JOIN country co ON co.country_id = ci.country_id
),
qualifying AS (
    SELECT r.customer_id, r.create_date < TIMESTAMP '2006-01-01 00:00:00' AS is_old
    FROM renter r JOIN located l ON l.address_id = r.address_id
    WHERE r.store_id IN (SELECT store_id FROM store)
),
old AS (SELECT customer_id, CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key
        FROM qualifying WHERE is_old)
SELECT customer_id, customer_key, FALSE AS is_new FROM old
UNION ALL
SELECT customer_id, CAST((SELECT coalesce(max(customer_key), 0) FROM old)
                         + row_number() OVER (ORDER BY customer_id) AS BIGINT), TRUE
FROM qualifying WHERE NOT is_old
