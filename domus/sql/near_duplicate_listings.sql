WITH {{_latest}},
priced AS (
    SELECT * FROM latest WHERE country IS NOT NULL AND city IS NOT NULL AND property_type IS NOT NULL AND year_built IS NOT NULL
        AND surface_m2 IS NOT NULL AND price IS NOT NULL
)
SELECT a.listing_id, b.listing_id AS other_id, a.price, b.price AS other_price
FROM priced a JOIN priced b USING (country, city, property_type, year_built)
WHERE a.listing_id < b.listing_id AND abs(round(a.surface_m2) - round(b.surface_m2)) <= 2
    AND 50 * abs(a.price - b.price) <= least(a.price, b.price)
