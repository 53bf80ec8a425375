-- Money taken against money in the final fact.
SELECT
    (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM payment_once) AS payments_total,
    (SELECT CAST(sum(amount) AS DECIMAL(18,2)) FROM payment_once
      WHERE rental_id IN (SELECT rental_id FROM rental)) AS linked_total,
    (SELECT CAST(sum(total_revenue) AS DECIMAL(18,2)) FROM fact) AS fact_total,
    (SELECT CAST(sum(total_rental) AS BIGINT) FROM fact) AS fact_rentals,
    (SELECT CAST(count(DISTINCT rental_id) AS BIGINT) FROM payment
      WHERE rental_id IN (SELECT rental_id FROM rental)) AS paid_rentals,
    (SELECT CAST(count(*) AS BIGINT) FROM payment_once
      WHERE rental_id IS NULL OR rental_id NOT IN (SELECT rental_id FROM rental)) AS unlinked_payments
