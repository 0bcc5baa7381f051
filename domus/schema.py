"""Column lists and schemas of the raw, cleaned, silver and gold tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 16 columns of a listing CSV file, in file order.
CSV_COLUMNS = [
    "listing_id", "property_type", "country", "city", "neighborhood", "surface_m2",
    "num_rooms", "num_bathrooms", "floor", "year_built", "price", "listing_date",
    "condition", "heating_type", "parking", "energy_rating",
]
LOAD_STAMP = "_loaded_at"
RAW_COLUMNS = CSV_COLUMNS + [LOAD_STAMP]
RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS])
CSV_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in CSV_COLUMNS])

# Attribute columns of a cleaned listing, in table order (everything but id and stamp).
ATTRIBUTES = [
    "property_type", "country", "city", "neighborhood", "surface_m2", "num_rooms",
    "num_bathrooms", "floor", "year_built", "price", "listing_date", "heating_type",
    "parking", "energy_rating",
]
CLEAN_COLUMNS = ["listing_id"] + ATTRIBUTES + ["bronze_loaded_at"]
# Cleaned value columns, listing_id through energy_rating.
CLEAN_VALUE_COLUMNS = ["listing_id"] + ATTRIBUTES

NUMERIC_FIELDS = ["listing_id", "surface_m2", "num_rooms", "num_bathrooms", "floor",
                  "year_built", "price", "listing_date"]
TEXT_FIELDS = ["property_type", "country", "city", "neighborhood", "heating_type",
               "parking", "energy_rating"]

# Columns filled with the median, and with the mode, when silver is built.
MEDIAN_COLUMNS = ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built", "price"]
MODE_COLUMNS = ["property_type", "country", "city", "neighborhood", "heating_type",
                "parking", "energy_rating", "listing_date"]

SILVER_COLUMNS = ["listing_id"] + ATTRIBUTES + ["price_per_m2", "property_age", "bronze_loaded_at"]

# Raw columns profiled as numbers, and as categories.
PROFILE_NUMERIC = ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built", "price"]
PROFILE_HISTOGRAM = ["surface_m2", "num_rooms", "num_bathrooms", "floor", "year_built"]
PROFILE_CATEGORICAL = ["energy_rating", "parking", "heating_type", "condition",
                       "property_type", "country"]

LOCATION_COLUMNS = ["country", "city", "neighborhood"]
PROPERTY_COLUMNS = ["property_type", "heating_type", "energy_rating", "parking"]
DATE_COLUMNS = ["full_date"]
MEASURES = ["price", "surface_m2", "price_per_m2", "num_rooms", "num_bathrooms", "floor",
            "property_age"]
FACT_COLUMNS = ["listing_sk", "listing_id", "location_sk", "property_sk", "date_sk"] + MEASURES

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("load_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("attempt", T.IntegerType(), True),
    T.StructField("started_at", T.TimestampNTZType(), True),
    T.StructField("finished_at", T.TimestampNTZType(), True),
    T.StructField("state", T.StringType(), True),
    T.StructField("stamp_text", T.StringType(), True),
    T.StructField("message", T.StringType(), True),
])

CHECK_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("check_name", T.StringType(), False),
    T.StructField("failures", T.LongType(), False),
])
