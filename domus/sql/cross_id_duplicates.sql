WITH {{_latest}}
SELECT list_sort(list(listing_id)) AS listing_ids, count(*)::BIGINT AS listings
FROM latest GROUP BY property_type, country, city, neighborhood, surface_m2, num_rooms, num_bathrooms, floor, year_built,
    price, listing_date, heating_type, parking, energy_rating
HAVING count(*) >= 2
