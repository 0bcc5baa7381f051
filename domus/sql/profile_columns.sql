WITH long AS (
    UNPIVOT listing_bronze ON COLUMNS(*) INTO NAME column_name VALUE value
),
typed AS (
    SELECT column_name, count(*) AS non_null,
        count(*) FILTER (WHERE NOT regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) AS txt,
        count(*) FILTER (WHERE regexp_full_match(trim(value, ' '), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                           AND NOT regexp_full_match(trim(value, ' '), '[+-]?[0-9]+')) AS dbl
    FROM long GROUP BY 1
),
cols AS (SELECT column_name, column_index AS position FROM duckdb_columns() WHERE table_name = 'listing_bronze')
SELECT c.column_name, c.position::BIGINT AS position, COALESCE(t.non_null, 0)::BIGINT AS non_null,
    CASE WHEN COALESCE(t.non_null, 0) = 0 THEN 'double' WHEN t.txt > 0 THEN 'string' WHEN t.dbl > 0 THEN 'double'
         ELSE 'bigint' END AS inferred_type
FROM cols c LEFT JOIN typed t USING (column_name)
