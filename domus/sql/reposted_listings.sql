WITH RECURSIVE market AS MATERIALIZED ({{listing_days_on_market}}),
{{_latest}},
shown AS MATERIALIZED (
    SELECT m.*, dense_rank() OVER (ORDER BY country, city, property_type, surface_m2, year_built) AS property
    FROM market m JOIN latest USING (listing_id)
    WHERE country IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND surface_m2 IS NOT NULL AND year_built IS NOT NULL
),
links AS MATERIALIZED (
    SELECT a.listing_id AS one, b.listing_id AS other FROM shown a JOIN shown b USING (property)
    WHERE CASE WHEN a.first_load <= b.first_load THEN date_diff('day', a.last_load::DATE, b.first_load::DATE)
               ELSE date_diff('day', b.last_load::DATE, a.first_load::DATE) END <= 90
),
reached AS (SELECT one, other FROM links UNION SELECT r.one, l.other FROM reached r JOIN links l ON r.other = l.one),
chains AS (SELECT other AS listing_id, min(one) AS chain FROM reached GROUP BY other),
members AS (SELECT * FROM chains JOIN shown USING (listing_id)),
starts AS (
    SELECT chain, first_load, (SELECT max(e.last_load) FROM members e WHERE e.chain = m.chain AND e.first_load < m.first_load) AS before
    FROM members m GROUP BY chain, first_load
)
SELECT list(listing_id ORDER BY first_load, listing_id) AS listing_ids,
    (SELECT count(*) FROM starts s WHERE s.chain = m.chain AND s.first_load > s.before)::BIGINT AS reposts, min(first_load) AS first_load,
    CASE WHEN count(*) = count(COALESCE(removed_at, next_load))
         THEN date_diff('day', min(first_load)::DATE, max(COALESCE(removed_at, next_load))::DATE) END::BIGINT AS days_on_market
FROM members m GROUP BY chain HAVING reposts > 0
