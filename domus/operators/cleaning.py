"""Raw rows to typed columns: marker nulling and per-column cleaning.

All rules are JVM expressions in one projection, so a whole raw row is cleaned
inside a single whole-stage-codegen span with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.functions.dates import parse_stamp
from domus.functions.markers import null_if_missing
from domus.functions.rules import DEFAULT_AS_OF_YEAR, TEXT_RULES, clean_condition, numeric_rules
from domus.schema import ATTRIBUTES, CLEAN_COLUMNS, LOAD_STAMP, NUMERIC_FIELDS, RAW_COLUMNS, TEXT_FIELDS


def missing_to_null(raw: DataFrame, columns=RAW_COLUMNS) -> DataFrame:
    """Empty text and missing-value markers become NULL in every listed column."""
    return raw.select(*[null_if_missing(F.col(c)).alias(c) if c in columns else F.col(c)
                        for c in raw.columns])


def clean_numeric_fields(raw: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, keep=()) -> DataFrame:
    rules = numeric_rules(as_of_year)
    return raw.select(*[rules[c](F.col(c)).alias(c) for c in NUMERIC_FIELDS], *keep)


def clean_text_fields(raw: DataFrame, keep=()) -> DataFrame:
    return raw.select(*[TEXT_RULES[c](F.col(c)).alias(c) for c in TEXT_FIELDS], *keep)


def cleaned_exprs(as_of_year: int = DEFAULT_AS_OF_YEAR) -> dict:
    """Cleaned value column name -> its expression over raw columns, in table order."""
    rules = {**numeric_rules(as_of_year), **TEXT_RULES}
    return {c: rules[c](F.col(c)) for c in ["listing_id"] + ATTRIBUTES}


def cleaned_columns(as_of_year: int = DEFAULT_AS_OF_YEAR, keep_condition: bool = False) -> list:
    """The cleaned listing columns as expressions over raw columns, in table order."""
    cols = [e.alias(c) for c, e in cleaned_exprs(as_of_year).items()]
    cols.append(parse_stamp(F.col(LOAD_STAMP)).alias("bronze_loaded_at"))
    if keep_condition:
        cols.append(clean_condition(F.col("condition")).alias("condition"))
    return cols


def clean_listings(raw: DataFrame, as_of_year: int = DEFAULT_AS_OF_YEAR, keep=(),
                   keep_condition: bool = False) -> DataFrame:
    """Every raw row cleaned into typed columns; condition is dropped unless asked for.

    `keep` passes extra raw columns through unchanged, after the cleaned ones.
    """
    return raw.select(*cleaned_columns(as_of_year, keep_condition), *keep)


__all__ = ["missing_to_null", "clean_numeric_fields", "clean_text_fields", "clean_listings",
           "cleaned_columns", "cleaned_exprs", "CLEAN_COLUMNS"]
