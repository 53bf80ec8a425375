-- The date x category x film x customer fact with natural values.
SELECT f.full_date, c.category_name, d.film_title, d.release_year, d.rental_rate, d.length, cu.customer_id,
       f.total_rental, f.total_revenue
FROM fact_customer f JOIN dim_category c ON c.category_key = f.category_key
JOIN dim_film d ON d.film_key = f.film_key JOIN dim_customer cu ON cu.customer_key = f.customer_key
