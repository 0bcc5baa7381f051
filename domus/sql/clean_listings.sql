WITH {{_clean}}
SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms, num_bathrooms, floor, year_built,
    price, listing_date, heating_type, parking, energy_rating, bronze_loaded_at FROM clean
