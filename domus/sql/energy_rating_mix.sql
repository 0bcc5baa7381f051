WITH {{_silver}}, {{_gold}}
SELECT energy_rating, count(*)::BIGINT AS listings, count(*) / (SELECT count(*) FROM star) AS share FROM star GROUP BY energy_rating
