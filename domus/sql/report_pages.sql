WITH {{_silver}}, {{_gold}},
kept AS (
    SELECT r.selection_id, r.page, s.*, floor(s.price / 100000)::BIGINT * 100000 AS price_bin,
        floor(s.surface_m2 / 25)::BIGINT * 25 AS surface_bin
    FROM report_selections r
    JOIN star s ON (r.countries IS NULL OR list_contains(r.countries, s.country))
        AND (r.price_min IS NULL OR s.price >= r.price_min)
        AND (r.price_max IS NULL OR s.price <= r.price_max)
        AND (r.property_types IS NULL OR list_contains(r.property_types, s.property_type))
        AND (r.conditions IS NULL OR list_contains(r.conditions, s.condition))
),
headline AS (
    SELECT r.selection_id, r.page, count(k.listing_id) AS listings, avg(price) AS avg_price, avg(surface_m2) AS avg_surface_m2,
        count(*) FILTER (parking) AS with_parking, count(parking) AS known
    FROM report_selections r LEFT JOIN kept k USING (selection_id) GROUP BY r.selection_id, r.page
),
figures AS (
    SELECT selection_id, 'market_kpis' AS figure, []::VARCHAR[] AS members,
        MAP {'listings': listings::DOUBLE, 'avg_price': avg_price, 'avg_surface_m2': avg_surface_m2} AS measures
    FROM headline WHERE page = 'overview'
    UNION ALL
    SELECT selection_id, 'parking_share', [], MAP {'listings': listings::DOUBLE, 'with_parking': with_parking::DOUBLE,
        'known': known::DOUBLE, 'share': CASE WHEN known > 0 THEN with_parking / known END}
    FROM headline WHERE page = 'properties'
    UNION ALL
    SELECT selection_id, 'listings_by_country', [country::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'share': count(*) / sum(count(*)) OVER (PARTITION BY selection_id)}
    FROM kept WHERE page = 'overview' GROUP BY selection_id, country
    UNION ALL
    SELECT selection_id, 'listings_by_type', [property_type::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'share': count(*) / sum(count(*)) OVER (PARTITION BY selection_id)}
    FROM kept WHERE page = 'overview' GROUP BY selection_id, property_type
    UNION ALL
    SELECT selection_id, 'avg_price_by_country', [country::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'avg_price': avg(price)}
    FROM kept WHERE page = 'prices' GROUP BY selection_id, country
    UNION ALL
    SELECT selection_id, 'avg_price_by_city', [country::VARCHAR, city::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'avg_price': avg(price)}
    FROM kept WHERE page = 'prices' GROUP BY selection_id, country, city
    UNION ALL
    SELECT selection_id, 'median_price_per_m2_by_type', [property_type::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'median_price_per_m2': quantile_cont(price_per_m2, 0.5)}
    FROM kept WHERE page = 'prices' GROUP BY selection_id, property_type
    UNION ALL
    SELECT selection_id, 'price_distribution', [price_bin::VARCHAR],
        MAP {'listings': count(*)::DOUBLE}
    FROM kept WHERE page = 'prices' GROUP BY selection_id, price_bin
    UNION ALL
    SELECT selection_id, 'price_trend', [year::VARCHAR, quarter::VARCHAR, month::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'avg_price': avg(price)}
    FROM kept WHERE page = 'prices' GROUP BY selection_id, year, quarter, month
    UNION ALL
    SELECT selection_id, 'surface_distribution_by_type', [property_type::VARCHAR, surface_bin::VARCHAR],
        MAP {'listings': count(*)::DOUBLE}
    FROM kept WHERE page = 'properties' GROUP BY selection_id, property_type, surface_bin
    UNION ALL
    SELECT selection_id, 'energy_rating_mix', [energy_rating::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'share': count(*) / sum(count(*)) OVER (PARTITION BY selection_id)}
    FROM kept WHERE page = 'properties' GROUP BY selection_id, energy_rating
    UNION ALL
    SELECT selection_id, 'avg_age_by_country', [country::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'avg_age': avg(property_age)}
    FROM kept WHERE page = 'properties' GROUP BY selection_id, country
    UNION ALL
    SELECT selection_id, 'city_summary', [country::VARCHAR, city::VARCHAR],
        MAP {'listings': count(*)::DOUBLE, 'avg_price': avg(price), 'avg_surface_m2': avg(surface_m2), 'avg_price_per_m2': avg(price_per_m2)}
    FROM kept WHERE page = 'properties' GROUP BY selection_id, country, city
)
SELECT selection_id, figure, members, unnest(map_keys(measures)) AS measure, unnest(map_values(measures)) AS value FROM figures
