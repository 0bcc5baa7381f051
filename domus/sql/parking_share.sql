WITH {{_silver}}, {{_gold}}
SELECT count(*)::BIGINT AS listings, count(*) FILTER (WHERE parking)::BIGINT AS with_parking,
    count(parking)::BIGINT AS known,
    CASE WHEN count(parking) > 0 THEN count(*) FILTER (WHERE parking) / count(parking) END AS share
FROM star
