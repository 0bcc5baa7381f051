WITH {{_silver}}, {{_gold}}
SELECT country, city, year, month, count(*)::BIGINT AS listings, quantile_cont(price_per_m2, 0.5)::DOUBLE AS median_price_per_m2
FROM star GROUP BY country, city, year, month
