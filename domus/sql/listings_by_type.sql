WITH {{_silver}}, {{_gold}}
SELECT property_type, count(*)::BIGINT AS listings, count(*) / (SELECT count(*) FROM star) AS share FROM star GROUP BY property_type
