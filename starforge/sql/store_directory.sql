-- Stores with address, country, city and manager name.
SELECT store_id, address_name, country_name, city_name, manager_name FROM dim_store ORDER BY store_id
