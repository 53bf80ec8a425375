-- The staff-level fact with natural values.
SELECT f.full_date, c.category_name, d.film_title, d.release_year, d.rental_rate, d.length, cu.customer_id,
       s.store_id, f.staff_id, f.total_rental, f.total_revenue
FROM fact_staff f JOIN dim_category c ON c.category_key = f.category_key
JOIN dim_film d ON d.film_key = f.film_key JOIN dim_customer cu ON cu.customer_key = f.customer_key
JOIN dim_store s ON s.store_key = f.store_key
