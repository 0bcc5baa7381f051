WITH {{_raw_numbers}},
ranges AS (
    SELECT column_name, CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
        CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
    FROM raw_numbers WHERE column_name <> 'price' GROUP BY 1
),
binned AS (
    SELECT r.column_name, least(floor((r.value - g.lo) * 30 / (g.hi - g.lo)), 29)::BIGINT AS bin
    FROM raw_numbers r JOIN ranges g USING (column_name)
),
grid AS (SELECT column_name, lo, hi, b::BIGINT AS bin FROM ranges, range(0, 30) t(b))
SELECT g.column_name, g.bin, g.lo + g.bin * (g.hi - g.lo) / 30 AS bin_start, g.lo + (g.bin + 1) * (g.hi - g.lo) / 30 AS bin_end,
    (SELECT count(*) FROM binned b WHERE b.column_name = g.column_name AND b.bin = g.bin)::BIGINT AS row_count
FROM grid g
