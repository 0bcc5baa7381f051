"""The cleaning rules of listing attributes, one Column expression per raw column.

Each rule maps one raw text column to its cleaned, typed value. A bad value
becomes NULL; the row itself is never dropped here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from domus.functions.dates import parse_date
from domus.functions.numbers import (in_range, strip_to_digits_and_points, to_double,
                                     to_rounded_long)
from domus.functions.text import blank_to_null, title_case, trim_spaces

# Property types written in short form, and what they stand for.
PROPERTY_TYPE_SYNONYMS = {"apt": "apartment"}

# Neighborhood spellings, lower-cased and trimmed, and their cleaned name.
NEIGHBORHOOD_SYNONYMS = {
    "suburb": "Suburbs",
    "suburbs": "Suburbs",
    "city center": "City Center",
    "city centre": "City Center",
    "center": "City Center",
    "centre": "City Center",
}

# Parking answers, lower-cased and trimmed.
PARKING_TRUE = ["yes", "y", "true", "1"]
PARKING_FALSE = ["no", "n", "false", "0"]

# Accepted ranges; anything outside becomes NULL.
SURFACE_RANGE = (15.0, 1000.0)
PRICE_RANGE = (5000.0, 5000000.0)
FIRST_YEAR = 1800
DEFAULT_AS_OF_YEAR = 2026


def _mapped(key: Column, mapping: dict, fallback: Column) -> Column:
    expr = None
    for raw, clean in mapping.items():
        expr = F.when(key == raw, F.lit(clean)) if expr is None else expr.when(key == raw, F.lit(clean))
    return fallback if expr is None else expr.otherwise(fallback)


def clean_listing_id(c: Column) -> Column:
    return to_rounded_long(c)


def clean_count(c: Column) -> Column:
    """Rooms, bathrooms and floor: rounded integers, negatives kept."""
    return to_rounded_long(c)


def clean_surface(c: Column) -> Column:
    return in_range(to_double(c), *SURFACE_RANGE)


def clean_year_built(c: Column, as_of_year: int = DEFAULT_AS_OF_YEAR) -> Column:
    return in_range(to_rounded_long(c), FIRST_YEAR, as_of_year)


def clean_price(c: Column) -> Column:
    """Keep digits and points only, then the number if within the price range.

    Signs, commas and currency text are deleted, not interpreted: '-240000'
    gives 240000 and '15000,50' gives 1500050; '1.200.000' is not a number.
    """
    return in_range(to_double(strip_to_digits_and_points(c)), *PRICE_RANGE)


def clean_listing_date(c: Column) -> Column:
    return parse_date(c)


def clean_property_type(c: Column) -> Column:
    key = F.lower(trim_spaces(c))
    return _mapped(key, PROPERTY_TYPE_SYNONYMS, F.when(key != "", key))


def clean_place(c: Column) -> Column:
    """Country and city: trimmed, case kept."""
    return blank_to_null(c)


def clean_neighborhood(c: Column) -> Column:
    t = trim_spaces(c)
    key = F.lower(t)
    return _mapped(key, NEIGHBORHOOD_SYNONYMS, F.when(t != "", title_case(t)))


def clean_heating_type(c: Column) -> Column:
    t = trim_spaces(c)
    return F.when(t != "", title_case(t))


def clean_parking(c: Column) -> Column:
    key = F.lower(trim_spaces(c))
    return F.when(key.isin(PARKING_TRUE), F.lit(True)).when(key.isin(PARKING_FALSE), F.lit(False))


def clean_energy_rating(c: Column) -> Column:
    t = F.upper(trim_spaces(c))
    return F.when(t != "", t)


def clean_condition(c: Column) -> Column:
    """Condition of repair: trimmed, lower-cased, blank as NULL."""
    t = F.lower(trim_spaces(c))
    return F.when(t != "", t)


def numeric_rules(as_of_year: int = DEFAULT_AS_OF_YEAR) -> dict:
    """Column name -> rule for the id, counts, surface, year, price and date."""
    return {
        "listing_id": clean_listing_id,
        "surface_m2": clean_surface,
        "num_rooms": clean_count,
        "num_bathrooms": clean_count,
        "floor": clean_count,
        "year_built": lambda c: clean_year_built(c, as_of_year),
        "price": clean_price,
        "listing_date": clean_listing_date,
    }


TEXT_RULES = {
    "property_type": clean_property_type,
    "country": clean_place,
    "city": clean_place,
    "neighborhood": clean_neighborhood,
    "heating_type": clean_heating_type,
    "parking": clean_parking,
    "energy_rating": clean_energy_rating,
}
