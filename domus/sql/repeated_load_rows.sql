WITH per_row AS (
    SELECT listing_id, property_type, country, city, neighborhood, surface_m2, num_rooms, num_bathrooms, floor,
        year_built, price, listing_date, condition, heating_type, parking, energy_rating, _loaded_at, count(*) AS n
    FROM listing_bronze GROUP BY ALL
),
flagged AS (
    SELECT _loaded_at, n, _loaded_at > min(_loaded_at) OVER (PARTITION BY listing_id, property_type, country, city,
        neighborhood, surface_m2, num_rooms, num_bathrooms, floor, year_built, price, listing_date, condition,
        heating_type, parking, energy_rating) AS resent
    FROM per_row
)
SELECT _loaded_at AS loaded_at, sum(n)::BIGINT AS row_count, count(*)::BIGINT AS distinct_rows,
    (sum(n) - count(*))::BIGINT AS copies, COALESCE(sum(n) FILTER (WHERE resent), 0)::BIGINT AS resent_rows
FROM flagged GROUP BY 1
