WITH {{_clean}},
pairs AS (SELECT c.listing_id AS id, b.listing_id AS text FROM clean c POSITIONAL JOIN listing_bronze b)
SELECT id AS listing_id, list_sort(list_distinct(list(text))) AS texts, count(*)::BIGINT AS row_count
FROM pairs WHERE id IS NOT NULL GROUP BY id HAVING count(DISTINCT text) >= 2
