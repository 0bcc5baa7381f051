WITH {{_clean}},
long AS (
    UNPIVOT (SELECT raw_loaded_at AS loaded_at,
        (listing_id IS NULL)::INT AS listing_id, (property_type IS NULL)::INT AS property_type, (country IS NULL)::INT AS country,
        (city IS NULL)::INT AS city, (neighborhood IS NULL)::INT AS neighborhood, (surface_m2 IS NULL)::INT AS surface_m2,
        (num_rooms IS NULL)::INT AS num_rooms, (num_bathrooms IS NULL)::INT AS num_bathrooms, (floor IS NULL)::INT AS floor,
        (year_built IS NULL)::INT AS year_built, (price IS NULL)::INT AS price, (listing_date IS NULL)::INT AS listing_date,
        (heating_type IS NULL)::INT AS heating_type, (parking IS NULL)::INT AS parking, (energy_rating IS NULL)::INT AS energy_rating
        FROM clean)
    ON COLUMNS(* EXCLUDE (loaded_at)) INTO NAME column_name VALUE miss
)
SELECT loaded_at, column_name, count(*)::BIGINT AS row_count, sum(miss)::BIGINT AS missing, sum(miss) / count(*) AS missing_share
FROM long GROUP BY 1, 2
