WITH {{_silver}}
SELECT 'silver' AS table_name, 'listing_id' AS column_name, 'unique' AS check_name,
    (SELECT count(*) FROM (SELECT listing_id FROM silver WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT AS failures
UNION ALL
SELECT 'silver', c, 'not_null', n::BIGINT FROM (
    UNPIVOT (SELECT count(*) FILTER (WHERE listing_id IS NULL) AS listing_id,
        count(*) FILTER (WHERE property_type IS NULL) AS property_type, count(*) FILTER (WHERE country IS NULL) AS country,
        count(*) FILTER (WHERE city IS NULL) AS city, count(*) FILTER (WHERE neighborhood IS NULL) AS neighborhood,
        count(*) FILTER (WHERE surface_m2 IS NULL) AS surface_m2, count(*) FILTER (WHERE num_rooms IS NULL) AS num_rooms,
        count(*) FILTER (WHERE num_bathrooms IS NULL) AS num_bathrooms, count(*) FILTER (WHERE floor IS NULL) AS floor,
        count(*) FILTER (WHERE year_built IS NULL) AS year_built, count(*) FILTER (WHERE price IS NULL) AS price,
        count(*) FILTER (WHERE listing_date IS NULL) AS listing_date, count(*) FILTER (WHERE heating_type IS NULL) AS heating_type,
        count(*) FILTER (WHERE parking IS NULL) AS parking, count(*) FILTER (WHERE energy_rating IS NULL) AS energy_rating,
        count(*) FILTER (WHERE price_per_m2 IS NULL) AS price_per_m2, count(*) FILTER (WHERE property_age IS NULL) AS property_age,
        count(*) FILTER (WHERE bronze_loaded_at IS NULL) AS bronze_loaded_at FROM silver)
    ON COLUMNS(*) INTO NAME c VALUE n)
