-- The customers, without the personal data of inactive renters.
SELECT customer_id,
       CASE WHEN r.active THEN c.customer_name END AS customer_name, CASE WHEN r.active THEN c.email END AS email,
       CASE WHEN r.active THEN c.address END AS address, c.city, c.country, NOT r.active AS erased
FROM dim_customer c JOIN renter r USING (customer_id)
