SELECT * FROM listing_bronze
ORDER BY listing_id ASC NULLS LAST, property_type ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST,
    neighborhood ASC NULLS LAST, surface_m2 ASC NULLS LAST, num_rooms ASC NULLS LAST, num_bathrooms ASC NULLS LAST,
    floor ASC NULLS LAST, year_built ASC NULLS LAST, price ASC NULLS LAST, listing_date ASC NULLS LAST,
    condition ASC NULLS LAST, heating_type ASC NULLS LAST, parking ASC NULLS LAST, energy_rating ASC NULLS LAST,
    _loaded_at ASC NULLS LAST
LIMIT 5
