-- Rentals per customer city and country.
SELECT c.country, c.city, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals
FROM fact f JOIN dim_customer c ON c.customer_key = f.customer_key
GROUP BY c.country, c.city
ORDER BY total_rentals DESC
