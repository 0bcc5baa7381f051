WITH {{_latest}},
priced AS (
    SELECT listing_id, country, city, property_type,
        CAST(round(CAST(CAST(price / surface_m2 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS price_per_m2
    FROM latest
    WHERE country IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND price IS NOT NULL AND surface_m2 IS NOT NULL
),
quartiles AS (
    SELECT country, city, property_type, quantile_cont(price_per_m2, 0.25)::DOUBLE AS p25,
        quantile_cont(price_per_m2, 0.75)::DOUBLE AS p75
    FROM priced GROUP BY country, city, property_type
)
SELECT listing_id, country, city, property_type, price_per_m2, p25, p75
FROM priced JOIN quartiles USING (country, city, property_type)
WHERE price_per_m2 < p25 - 1.5 * (p75 - p25) - 0.001 OR price_per_m2 > p75 + 1.5 * (p75 - p25) + 0.001
