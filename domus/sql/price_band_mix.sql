WITH {{_silver}}, {{_gold}},
bands AS (
    SELECT * FROM (VALUES (0.0::DOUBLE, 100000.0::DOUBLE), (100000, 250000), (250000, 500000), (500000, 1000000),
        (1000000, 'inf'::DOUBLE)) AS b(band_start, band_end)
)
SELECT country, band_start, count(*) FILTER (price >= band_start AND price < band_end)::BIGINT AS listings,
    CASE WHEN count(price) > 0
         THEN (count(*) FILTER (price >= band_start AND price < band_end))::DOUBLE / count(price) END AS share
FROM star, bands GROUP BY country, band_start
