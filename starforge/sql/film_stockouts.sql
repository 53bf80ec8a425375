-- Times at which all copies of a film at a store were out, found between any two neighbouring changes.
WITH spans AS (
  SELECT inventory_id, rental_date AS start,
         least(coalesce(return_date, (SELECT min(n.rental_date) FROM rental_latest n
                                      WHERE n.inventory_id = r.inventory_id AND n.rental_date > r.rental_date),
                        (SELECT max(rental_date) FROM rental_latest)), (SELECT max(rental_date) FROM rental_latest)) AS finish
  FROM rental_latest r),
outs AS (SELECT s.*, i.store_id, i.film_id FROM spans s JOIN inventory i USING (inventory_id) WHERE finish > start),
moments AS (SELECT DISTINCT store_id, film_id, unnest([start, finish]) AS moment FROM outs),
gaps AS (SELECT *, lead(moment) OVER (PARTITION BY store_id, film_id ORDER BY moment) AS until FROM moments),
counted AS (
  SELECT g.store_id, g.film_id, g.moment, g.until, count(DISTINCT o.inventory_id) AS n_out
  FROM gaps g LEFT JOIN outs o ON o.store_id = g.store_id AND o.film_id = g.film_id AND o.start <= g.moment AND o.finish >= g.until
  GROUP BY ALL),
held AS (SELECT store_id, film_id, count(*) AS copies FROM inventory GROUP BY ALL),
sold_out AS (
  SELECT c.*, copies, n_out = copies AS is_out,
         coalesce(lag(n_out = copies) OVER (PARTITION BY store_id, film_id ORDER BY moment), false) AS was_out
  FROM counted c JOIN held USING (store_id, film_id))
SELECT store_id, film_id, any_value(f.title) AS film_title, any_value(copies) AS copies,
       count(*) FILTER (NOT was_out) AS stockouts, sum(epoch_us(until) - epoch_us(moment)) / 3600000000.0 AS hours_out
FROM sold_out LEFT JOIN film f USING (film_id) WHERE is_out AND until IS NOT NULL GROUP BY store_id, film_id
