-- The final fact with natural values.
SELECT t.full_date, c.category_name, d.film_title, d.release_year, d.rental_rate, d.length, cu.customer_id,
       s.store_id, f.total_rental, f.total_revenue
FROM fact f JOIN dim_time t ON t.date_key = f.date_key JOIN dim_category c ON c.category_key = f.category_key
JOIN dim_film d ON d.film_key = f.film_key JOIN dim_customer cu ON cu.customer_key = f.customer_key
JOIN dim_store s ON s.store_key = f.store_key
