WITH {{_silver}}, {{_gold}}
SELECT (floor(price / 100000) * 100000)::DOUBLE AS bin_start, count(*)::BIGINT AS listings
FROM star WHERE price IS NOT NULL GROUP BY 1
