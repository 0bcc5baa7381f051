WITH loaded AS (SELECT _loaded_at AS stamp, count(*) AS raw_rows FROM listing_bronze GROUP BY 1),
logged AS (SELECT stamp_text AS stamp, min(file_name) AS file_name FROM load_log WHERE state = 'success' GROUP BY 1)
SELECT COALESCE(l.stamp, g.stamp) AS stamp,
    CASE WHEN regexp_full_match(COALESCE(l.stamp, g.stamp), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(COALESCE(l.stamp, g.stamp), '%Y-%m-%d %H:%M:%S') END AS loaded_at,
    COALESCE(l.raw_rows, 0)::BIGINT AS raw_rows, g.file_name,
    CASE WHEN l.stamp IS NOT NULL AND g.stamp IS NOT NULL THEN 'ok' WHEN l.stamp IS NOT NULL THEN 'unlogged' ELSE 'empty' END AS status
FROM loaded l FULL JOIN logged g ON l.stamp = g.stamp
