WITH {{_silver}}, {{_gold}}
SELECT country, count(*)::BIGINT AS listings, count(*) / (SELECT count(*) FROM star) AS share FROM star GROUP BY country
