WITH {{_clean}},
seen AS (SELECT DISTINCT listing_id, bronze_loaded_at FROM clean WHERE listing_id IS NOT NULL AND bronze_loaded_at IS NOT NULL),
flagged AS (SELECT *, bronze_loaded_at = min(bronze_loaded_at) OVER (PARTITION BY listing_id) AS is_new FROM seen)
SELECT bronze_loaded_at AS loaded_at, count(*) FILTER (WHERE is_new)::BIGINT AS new_listings,
    count(*) FILTER (WHERE NOT is_new)::BIGINT AS known_listings
FROM flagged GROUP BY 1
