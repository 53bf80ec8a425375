-- The final fact with category names and film titles compared ignoring case and accents.
SELECT CAST(r.rental_date AS DATE) AS full_date, c.category_name, e.film_title, e.release_year, e.rental_rate, e.length,
       r.customer_id, s.store_id, count(*) AS total_rental, CAST(sum(p.amount) AS DECIMAL(18,2)) AS total_revenue
FROM rental_latest r
JOIN payment_once p ON p.rental_id = r.rental_id
JOIN dim_customer cu ON cu.customer_id = r.customer_id
JOIN staff s ON s.staff_id = r.staff_id
JOIN dim_store ds ON ds.store_id = s.store_id
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN film f ON f.film_id = i.film_id
JOIN film_category fc ON fc.film_id = f.film_id
JOIN (SELECT category_id, min(name) OVER (PARTITION BY strip_accents(lower(nfc_normalize(name)))) AS category_name
      FROM category) c ON c.category_id = fc.category_id
JOIN (SELECT DISTINCT min(title) OVER (PARTITION BY strip_accents(lower(nfc_normalize(title)))) AS film_title,
             release_year, rental_rate, length FROM film) e
  ON strip_accents(lower(nfc_normalize(e.film_title))) = strip_accents(lower(nfc_normalize(f.title)))
GROUP BY ALL
