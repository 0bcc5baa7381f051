WITH {{_silver}}, {{_gold}}
SELECT property_type, (floor(surface_m2 / 25) * 25)::DOUBLE AS bin_start, count(*)::BIGINT AS listings
FROM star WHERE surface_m2 IS NOT NULL GROUP BY 1, 2
