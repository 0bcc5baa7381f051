WITH market AS MATERIALIZED ({{listing_days_on_market}}),
{{_latest}},
listings AS (
    SELECT country, first_load::DATE AS start, COALESCE(removed_at, next_load)::DATE AS stop FROM market LEFT JOIN latest USING (listing_id)
),
days AS (SELECT unnest(generate_series(min(first_load)::DATE, max(last_load)::DATE, INTERVAL 1 DAY))::DATE AS day FROM market)
SELECT day, c.country, count(*) FILTER (start <= day AND (stop > day OR stop IS NULL)) AS on_offer,
    count(*) FILTER (start = day) AS added, count(*) FILTER (stop = day) AS removed
FROM days, (SELECT DISTINCT country FROM listings) c JOIN listings l ON l.country IS NOT DISTINCT FROM c.country
GROUP BY day, c.country
