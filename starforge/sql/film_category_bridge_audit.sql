-- Films by number of existing categories, with paid revenue and what it becomes at the film grain.
WITH per_title AS (SELECT film_title, count(*) AS n_entries FROM dim_film GROUP BY film_title),
cats AS (
    SELECT film_id, count(*) AS n_categories FROM film_category
    WHERE category_id IN (SELECT category_id FROM category) GROUP BY film_id
),
paid AS (
    SELECT i.film_id, sum(p.amount) AS paid
    FROM rental_latest r JOIN payment_once p ON p.rental_id = r.rental_id
    JOIN inventory i ON i.inventory_id = r.inventory_id
    GROUP BY i.film_id
),
films AS (
    SELECT f.film_id, coalesce(t.n_entries, 0) AS n_entries, coalesce(c.n_categories, 0) AS n_categories, p.paid
    FROM film f LEFT JOIN per_title t ON t.film_title = f.title
    LEFT JOIN cats c ON c.film_id = f.film_id LEFT JOIN paid p ON p.film_id = f.film_id
)
SELECT CASE WHEN n_categories = 0 THEN 'no_category' WHEN n_categories = 1 THEN 'one_category'
            ELSE 'several_categories' END AS category_shape,
       CAST(count(*) AS BIGINT) AS n_films,
       CAST(count(*) FILTER (WHERE n_entries > 1) AS BIGINT) AS shared_title_films,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(18,2)) AS paid_revenue,
       CAST(coalesce(sum(paid * n_categories * n_entries), 0) AS DECIMAL(18,2)) AS fact_revenue
FROM films GROUP BY 1 ORDER BY 1
