WITH {{_silver}}, {{_gold}}
SELECT 'dim_location' AS table_name, count(*)::BIGINT AS row_count FROM dim_location UNION ALL
SELECT 'dim_property', count(*) FROM dim_property UNION ALL
SELECT 'dim_date', count(*) FROM dim_date UNION ALL
SELECT 'fact_listings', count(*) FROM fact_listings
