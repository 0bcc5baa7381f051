WITH market AS MATERIALIZED ({{listing_days_on_market}}),
{{_latest}},
lasted AS (
    SELECT property_type, days_on_market IS NOT NULL AS over,
        COALESCE(days_on_market, date_diff('day', first_load::DATE, (SELECT max(last_load) FROM market)::DATE)) AS days
    FROM market LEFT JOIN latest USING (listing_id)
),
ends AS (SELECT property_type, days, count(*) AS ended FROM lasted WHERE over GROUP BY property_type, days),
risks AS (
    SELECT e.*, (SELECT count(*) FROM lasted l WHERE l.property_type IS NOT DISTINCT FROM e.property_type AND l.days >= e.days) AS at_risk
    FROM ends e
)
SELECT r.property_type, r.days, r.at_risk, r.ended, product(1 - p.ended / p.at_risk) AS still_offered
FROM risks r JOIN risks p ON r.property_type IS NOT DISTINCT FROM p.property_type AND p.days <= r.days
GROUP BY r.property_type, r.days, r.at_risk, r.ended
