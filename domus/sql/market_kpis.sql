WITH {{_silver}}, {{_gold}}
SELECT count(*)::BIGINT AS listings, avg(price) AS avg_price, avg(surface_m2) AS avg_surface_m2 FROM star
