WITH {{_clean}},
loads AS (
    SELECT last_load, lead(last_load) OVER (ORDER BY last_load) AS next_load
    FROM (SELECT DISTINCT bronze_loaded_at AS last_load FROM clean WHERE bronze_loaded_at IS NOT NULL)
),
listings AS (
    SELECT listing_id, min(bronze_loaded_at) AS first_load, max(bronze_loaded_at) AS last_load
    FROM clean WHERE listing_id IS NOT NULL AND bronze_loaded_at IS NOT NULL GROUP BY listing_id
),
notices AS (
    SELECT CASE WHEN regexp_full_match(trim(listing_id, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                THEN TRY_CAST(TRY_CAST(trim(listing_id, ' ') AS DECIMAL(38,0)) AS BIGINT) END AS listing_id,
        removed_at, COALESCE(lower(trim(reason, ' ')) = 'sold', FALSE) AS sold
    FROM listing_removals
),
later AS (SELECT n.* FROM notices n JOIN listings l ON n.listing_id = l.listing_id AND n.removed_at > l.last_load),
removed AS (
    SELECT listing_id, removed_at, bool_or(sold) AS sold FROM later
    WHERE (listing_id, removed_at) IN (SELECT (listing_id, min(removed_at)) FROM later GROUP BY listing_id)
    GROUP BY listing_id, removed_at
)
SELECT l.listing_id, l.first_load, l.last_load, o.next_load, r.removed_at, r.sold,
    date_diff('day', l.first_load::DATE, COALESCE(r.removed_at, o.next_load)::DATE)::BIGINT AS days_on_market
FROM listings l JOIN loads o ON l.last_load = o.last_load LEFT JOIN removed r ON l.listing_id = r.listing_id
