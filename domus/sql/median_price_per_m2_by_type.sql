WITH {{_silver}}, {{_gold}}
SELECT property_type, count(*)::BIGINT AS listings, quantile_cont(price_per_m2, 0.5)::DOUBLE AS median_price_per_m2
FROM star GROUP BY property_type
