-- Rentals and revenue per staff member of the staff-level fact.
SELECT f.staff_id, st.first_name || ' ' || st.last_name AS staff_name, st.store_id,
       CAST(sum(f.total_rental) AS BIGINT) AS total_rentals, CAST(sum(f.total_revenue) AS DECIMAL(18,2)) AS total_revenue
FROM fact_staff f JOIN staff st ON st.staff_id = f.staff_id
GROUP BY f.staff_id, staff_name, st.store_id
ORDER BY total_revenue DESC
