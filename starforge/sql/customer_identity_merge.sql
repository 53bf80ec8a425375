-- Renters linked by names and an e-mail address or telephone number, followed to the smallest id of each person.
WITH RECURSIVE plain AS (
  SELECT r.customer_id,
         nullif(lower(strip_accents(trim(r.first_name))), '') AS first_name,
         nullif(lower(strip_accents(trim(r.last_name))), '') AS last_name,
         nullif(lower(strip_accents(trim(r.email))), '') AS email,
         nullif(lower(strip_accents(trim(a.phone))), '') AS phone
  FROM renter r LEFT JOIN address a USING (address_id)),
linked AS (
  SELECT a.customer_id AS a, b.customer_id AS b FROM plain a JOIN plain b
    ON a.first_name = b.first_name AND a.last_name = b.last_name AND (a.email = b.email OR a.phone = b.phone)),
reached AS (
  SELECT customer_id AS a, customer_id AS b FROM renter
  UNION SELECT r.a, l.b FROM reached r JOIN linked l ON l.a = r.b),
person AS (SELECT a AS customer_id, min(b) AS person_id FROM reached GROUP BY a),
spent AS (
  SELECT c.customer_id, sum(total_rental) AS rentals, sum(total_revenue) AS revenue
  FROM fact f JOIN dim_customer c USING (customer_key) GROUP BY c.customer_id)
SELECT customer_id, person_id,
       CAST(coalesce(sum(rentals) OVER (PARTITION BY person_id), 0) AS BIGINT) AS person_rentals,
       CAST(coalesce(sum(revenue) OVER (PARTITION BY person_id), 0) AS DECIMAL(18, 2)) AS person_revenue
FROM person LEFT JOIN spent USING (customer_id)
