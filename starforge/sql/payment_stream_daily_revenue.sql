-- Revenue and count of distinct payments per payment day and store (null when unknown).
SELECT CAST(p.payment_date AS DATE) AS payment_day, s.store_id, CAST(sum(p.amount) AS DECIMAL(18,2)) AS revenue,
       CAST(count(*) AS BIGINT) AS payments
FROM payment_once p LEFT JOIN staff s ON s.staff_id = p.staff_id
GROUP BY 1, 2
