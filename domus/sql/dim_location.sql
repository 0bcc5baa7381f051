WITH {{_silver}}, {{_gold}}
SELECT * FROM dim_location
