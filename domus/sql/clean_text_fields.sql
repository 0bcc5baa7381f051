WITH {{_clean}}
SELECT property_type, country, city, neighborhood, heating_type, parking, energy_rating FROM clean
