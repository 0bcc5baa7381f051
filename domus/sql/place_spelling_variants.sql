WITH {{_latest}},
names AS (
    SELECT column_name, spelling, count(*)::BIGINT AS listings
    FROM (SELECT 'country' AS column_name, country AS spelling FROM latest UNION ALL SELECT 'city', city FROM latest)
    WHERE spelling IS NOT NULL GROUP BY column_name, spelling
),
ranked_names AS (
    SELECT *, count(*) OVER w AS n, first_value(spelling) OVER (w ORDER BY listings DESC, spelling) AS preferred
    FROM names WINDOW w AS (PARTITION BY column_name, regexp_replace(lower(spelling), ' +', ' ', 'g'))
)
SELECT column_name, spelling, preferred, listings FROM ranked_names WHERE n > 1
