{{_clean}},
ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY listing_id ORDER BY bronze_loaded_at DESC NULLS FIRST,
        property_type ASC NULLS LAST, country ASC NULLS LAST, city ASC NULLS LAST, neighborhood ASC NULLS LAST,
        surface_m2 ASC NULLS LAST, num_rooms ASC NULLS LAST, num_bathrooms ASC NULLS LAST, floor ASC NULLS LAST,
        year_built ASC NULLS LAST, price ASC NULLS LAST, listing_date ASC NULLS LAST, heating_type ASC NULLS LAST,
        parking ASC NULLS LAST, energy_rating ASC NULLS LAST, condition_clean ASC NULLS LAST) AS rn
    FROM clean WHERE listing_id IS NOT NULL
),
latest AS (SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1),
medians AS (
    SELECT median(surface_m2)::DOUBLE AS m_surface_m2, median(num_rooms)::DOUBLE AS m_num_rooms,
           median(num_bathrooms)::DOUBLE AS m_num_bathrooms, median(floor)::DOUBLE AS m_floor,
           median(year_built)::DOUBLE AS m_year_built, median(price)::DOUBLE AS m_price
    FROM latest
),
modes AS (
    SELECT
        (SELECT property_type FROM latest WHERE property_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_property_type,
        (SELECT country FROM latest WHERE country IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_country,
        (SELECT city FROM latest WHERE city IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_city,
        (SELECT neighborhood FROM latest WHERE neighborhood IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_neighborhood,
        (SELECT heating_type FROM latest WHERE heating_type IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_heating_type,
        (SELECT parking FROM latest WHERE parking IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_parking,
        (SELECT energy_rating FROM latest WHERE energy_rating IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_energy_rating,
        (SELECT listing_date FROM latest WHERE listing_date IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS m_listing_date
)
