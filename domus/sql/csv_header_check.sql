WITH heads AS (
    SELECT file_name, string_split(regexp_replace(line, '^\x{FEFF}', ''), ',') AS names FROM feed_lines WHERE line_no = 1
),
expected AS (
    SELECT ['listing_id', 'property_type', 'country', 'city', 'neighborhood', 'surface_m2', 'num_rooms', 'num_bathrooms',
        'floor', 'year_built', 'price', 'listing_date', 'condition', 'heating_type', 'parking', 'energy_rating'] AS want
),
diffs AS (
    SELECT file_name, names, want,
        list_sort(list_distinct(list_filter(want, lambda x: NOT list_contains(names, x)))) AS missing,
        list_sort(list_distinct(list_filter(names, lambda x: NOT list_contains(want, x)))) AS extra
    FROM heads, expected
)
SELECT file_name, len(missing) = 0 AND len(extra) = 0 AS header_ok,
    len(missing) = 0 AND len(extra) = 0 AND names <> want AS reordered, missing, extra
FROM diffs
