WITH {{_clean}},
loads AS (
    SELECT raw_loaded_at AS loaded_at, count(*) AS row_count, lag(raw_loaded_at) OVER (ORDER BY raw_loaded_at) AS previous_load
    FROM clean GROUP BY raw_loaded_at
),
numbers AS (
    SELECT raw_loaded_at AS loaded_at, unnest(['surface_m2', 'num_rooms', 'num_bathrooms', 'floor', 'year_built', 'price']) AS column_name,
        unnest([surface_m2, num_rooms::DOUBLE, num_bathrooms::DOUBLE, floor::DOUBLE, year_built::DOUBLE, price]) AS value
    FROM clean
),
compared AS (
    SELECT l.loaded_at, n.column_name, n.value, 1.0::DOUBLE / l.row_count AS share FROM loads l JOIN numbers n USING (loaded_at)
    UNION ALL
    SELECT l.loaded_at, n.column_name, n.value, -1.0::DOUBLE / p.row_count
    FROM loads l JOIN loads p ON l.previous_load = p.loaded_at JOIN numbers n ON n.loaded_at = p.loaded_at
),
gaps AS (
    SELECT loaded_at, column_name, abs(sum(share) OVER (PARTITION BY loaded_at, column_name ORDER BY value)) AS gap
    FROM compared WHERE value IS NOT NULL
)
SELECT l.loaded_at, c.column_name, l.previous_load, COALESCE(max(g.gap), 0) AS gap
FROM loads l CROSS JOIN (SELECT DISTINCT column_name FROM numbers) c
LEFT JOIN gaps g ON g.loaded_at = l.loaded_at AND g.column_name = c.column_name
WHERE l.previous_load IS NOT NULL
GROUP BY l.loaded_at, c.column_name, l.previous_load
