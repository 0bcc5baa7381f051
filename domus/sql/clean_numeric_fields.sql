WITH {{_clean}}
SELECT listing_id, surface_m2, num_rooms, num_bathrooms, floor, year_built, price, listing_date FROM clean
