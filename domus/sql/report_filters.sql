WITH {{_silver}}, {{_gold}}
SELECT r.selection_id, count(s.listing_id)::BIGINT AS listings, avg(s.price) AS avg_price,
    avg(s.surface_m2) AS avg_surface_m2
FROM report_selections r
LEFT JOIN star s ON (r.countries IS NULL OR list_contains(r.countries, s.country))
    AND (r.price_min IS NULL OR s.price >= r.price_min)
    AND (r.price_max IS NULL OR s.price <= r.price_max)
    AND (r.property_types IS NULL OR list_contains(r.property_types, s.property_type))
    AND (r.conditions IS NULL OR list_contains(r.conditions, s.condition))
GROUP BY r.selection_id
