{{_latest}},
filled AS (
    SELECT l.listing_id,
        COALESCE(l.property_type, m_property_type) AS property_type, COALESCE(l.country, m_country) AS country,
        COALESCE(l.city, m_city) AS city, COALESCE(l.neighborhood, m_neighborhood) AS neighborhood,
        COALESCE(l.surface_m2, m_surface_m2) AS surface_m2, COALESCE(l.num_rooms::DOUBLE, m_num_rooms) AS num_rooms,
        COALESCE(l.num_bathrooms::DOUBLE, m_num_bathrooms) AS num_bathrooms, COALESCE(l.floor::DOUBLE, m_floor) AS floor,
        COALESCE(l.year_built::DOUBLE, m_year_built) AS year_built, COALESCE(l.price, m_price) AS price,
        COALESCE(l.listing_date, m_listing_date) AS listing_date, COALESCE(l.heating_type, m_heating_type) AS heating_type,
        COALESCE(l.parking, m_parking) AS parking, COALESCE(l.energy_rating, m_energy_rating) AS energy_rating,
        COALESCE(l.bronze_loaded_at, TIMESTAMP '2026-07-10 00:00:00') AS bronze_loaded_at,
        l.condition_clean AS condition
    FROM latest l, medians, modes
),
silver AS (
    SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms, num_bathrooms, floor,
        year_built, price, listing_date, heating_type, parking, energy_rating,
        CASE WHEN surface_m2 <> 0 THEN CAST(round(CAST(CAST(price / surface_m2 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END
            AS price_per_m2,
        2026 - year_built AS property_age,
        bronze_loaded_at, condition
    FROM filled
)
