WITH {{_silver}}, {{_gold}}
SELECT country, city, count(*)::BIGINT AS listings, avg(price) AS avg_price, avg(surface_m2) AS avg_surface_m2,
    avg(price_per_m2) AS avg_price_per_m2
FROM star GROUP BY country, city
