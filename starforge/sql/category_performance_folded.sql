-- Category performance with names grouped ignoring case and accents.
SELECT min(c.category_name) AS category_name, CAST(sum(f.total_rental) AS BIGINT) AS total_rentals,
       CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact f JOIN dim_category c ON c.category_key = f.category_key
GROUP BY strip_accents(lower(nfc_normalize(c.category_name)))
ORDER BY total_rentals DESC
