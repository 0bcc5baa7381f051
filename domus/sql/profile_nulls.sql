SELECT column_name, nulls::BIGINT AS nulls FROM (
    UNPIVOT (SELECT count(*) - count(listing_id) AS listing_id, count(*) - count(property_type) AS property_type,
        count(*) - count(country) AS country, count(*) - count(city) AS city, count(*) - count(neighborhood) AS neighborhood,
        count(*) - count(surface_m2) AS surface_m2, count(*) - count(num_rooms) AS num_rooms,
        count(*) - count(num_bathrooms) AS num_bathrooms, count(*) - count(floor) AS floor,
        count(*) - count(year_built) AS year_built, count(*) - count(price) AS price,
        count(*) - count(listing_date) AS listing_date, count(*) - count(condition) AS condition,
        count(*) - count(heating_type) AS heating_type, count(*) - count(parking) AS parking,
        count(*) - count(energy_rating) AS energy_rating, count(*) - count(_loaded_at) AS _loaded_at FROM listing_bronze)
    ON COLUMNS(*) INTO NAME column_name VALUE nulls)
