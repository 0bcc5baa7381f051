WITH {{_latest}},
long AS (
    SELECT 'property_type' AS column_name, property_type::VARCHAR AS value FROM latest UNION ALL
    SELECT 'country', country FROM latest UNION ALL
    SELECT 'city', city FROM latest UNION ALL
    SELECT 'neighborhood', neighborhood FROM latest UNION ALL
    SELECT 'heating_type', heating_type FROM latest UNION ALL
    SELECT 'parking', parking::VARCHAR FROM latest UNION ALL
    SELECT 'energy_rating', energy_rating FROM latest UNION ALL
    SELECT 'listing_date', strftime(listing_date, '%Y-%m-%d') FROM latest
),
counted AS (SELECT column_name, value, count(*) AS listings FROM long WHERE value IS NOT NULL GROUP BY 1, 2),
freq_ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY column_name ORDER BY listings DESC, value ASC) AS freq_rank FROM counted)
SELECT column_name, freq_rank::BIGINT AS freq_rank, value, listings::BIGINT AS listings FROM freq_ranked WHERE freq_rank <= 5
