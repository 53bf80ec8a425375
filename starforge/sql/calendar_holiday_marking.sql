-- The calendar with the June holiday weeks of 2005 and 2006 marked.
SELECT date_key, full_date,
       (full_date BETWEEN DATE '2005-06-14' AND DATE '2005-06-20'
        OR full_date BETWEEN DATE '2006-06-14' AND DATE '2006-06-20') AS is_holiday
FROM dim_time
