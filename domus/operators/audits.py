"""Audits of loads and cleaning: what arrived, what was rejected, what was filled.

These answer data-quality questions about the raw layer and the cleaning
rules. Repeated keys are pre-aggregated before any per-key window or
collection, so a key that holds a large share of rows reaches one task as a
handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions.dates import parse_stamp
from domus.functions.rules import clean_listing_id
from domus.functions.text import is_blank, row_digest
from domus.operators.cleaning import cleaned_columns, cleaned_exprs
from domus.operators.quantiles import exact_quantiles
from domus.operators.silver import price_per_m2
from domus.schema import (ATTRIBUTES, CLEAN_VALUE_COLUMNS, CSV_COLUMNS, LOAD_STAMP, MEDIAN_COLUMNS,
                          MODE_COLUMNS, TEXT_FIELDS)

def _rows():
    return F.count(F.lit(1))


def load_reconciliation(raw: DataFrame, load_log: DataFrame) -> DataFrame:
    """Rows per load stamp against successful log entries: ok, unlogged or empty."""
    loaded = raw.groupBy(F.col(LOAD_STAMP).alias("stamp")).agg(_rows().alias("raw_rows"))
    logged = (load_log.where(F.col("state") == "success")
              .groupBy(F.col("stamp_text").alias("stamp")).agg(F.min("file_name").alias("file_name"),
                                                                F.lit(True).alias("_logged")))
    both = loaded.join(logged, "stamp", "full")
    status = (F.when(F.col("raw_rows").isNotNull() & F.col("_logged").isNotNull(), "ok")
              .when(F.col("raw_rows").isNotNull(), "unlogged").otherwise("empty"))
    return both.select("stamp", parse_stamp(F.col("stamp")).alias("loaded_at"),
                       F.coalesce("raw_rows", F.lit(0)).cast("long").alias("raw_rows"), "file_name",
                       status.alias("status"))


def repeated_load_rows(raw: DataFrame) -> DataFrame:
    """Per load: rows, distinct rows, copies within the load and rows resent from an earlier load.

    Rows are compared by digest, so their text is not moved.
    """
    high, low = row_digest(CSV_COLUMNS)
    per_row = raw.groupBy(high.alias("high"), low.alias("low"), LOAD_STAMP).agg(_rows().alias("n"))
    first = F.min(LOAD_STAMP).over(Window.partitionBy("high", "low"))
    flagged = per_row.select(LOAD_STAMP, "n", (F.col(LOAD_STAMP) > first).alias("resent"))
    return flagged.groupBy(F.col(LOAD_STAMP).alias("loaded_at")).agg(
        F.sum("n").cast("long").alias("row_count"), _rows().alias("distinct_rows"),
        (F.sum("n") - _rows()).cast("long").alias("copies"),
        F.coalesce(F.sum(F.when(F.col("resent"), F.col("n"))), F.lit(0)).cast("long").alias("resent_rows"))


def id_text_collisions(raw: DataFrame) -> DataFrame:
    """Cleaned ids written in two or more raw ways, with the sorted raw texts."""
    per_text = (raw.select(clean_listing_id(F.col("listing_id")).alias("id"), F.col("listing_id").alias("text"))
                .where(F.col("id").isNotNull()).groupBy("id", "text").agg(_rows().alias("n")))
    return (per_text.groupBy("id").agg(F.sort_array(F.collect_list("text")).alias("texts"),
                                       F.sum("n").cast("long").alias("row_count"))
            .where(F.size("texts") >= 2).select(F.col("id").alias("listing_id"), "texts", "row_count"))


def rejected_values(raw: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Per cleaned column: raw values present, and how many of them cleaning turned into NULL."""
    cols = cleaned_exprs(as_of_year)
    aggs = []
    for c in CLEAN_VALUE_COLUMNS:
        present = ~is_blank(F.col(c))
        aggs += [F.count_if(present).alias(f"p_{c}"), F.count_if(present & cols[c].isNull()).alias(f"r_{c}")]
    wide = raw.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"p_{c}").cast("long").alias("present"),
                 F.col(f"r_{c}").cast("long").alias("rejected")) for c in CLEAN_VALUE_COLUMNS])))


def value_mapping_audit(raw: DataFrame) -> DataFrame:
    """(column, raw value, cleaned value, rows) for each categorical column."""
    exprs = cleaned_exprs()
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"),
                               exprs[c].cast("string").alias("clean_value")) for c in TEXT_FIELDS])
    return raw.select(F.inline(pairs)).groupBy("column_name", "raw_value", "clean_value").agg(
        _rows().alias("row_count"))


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """Raw rows whose id cleans to NULL, unchanged."""
    return raw.where(clean_listing_id(F.col("listing_id")).isNull())


def imputation_audit(latest: DataFrame, fills: dict) -> DataFrame:
    """Per filled column: kept rows with a gap, and the value that fills it, as text."""
    columns = MEDIAN_COLUMNS + MODE_COLUMNS
    counts = latest.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])

    def as_text(c):
        v = fills.get(c)
        if v is None:
            return F.lit(None).cast("string")
        if c in MEDIAN_COLUMNS:
            return F.lit(float(v)).cast("string")
        return F.lit(v).cast(latest.schema[c].dataType).cast("string")

    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("filled_rows"),
                 as_text(c).alias("fill_value")) for c in columns])))


def city_country_conflicts(latest: DataFrame) -> DataFrame:
    """Cleaned cities found under two or more cleaned countries."""
    pairs = (latest.where(F.col("country").isNotNull() & F.col("city").isNotNull())
             .groupBy("city", "country").agg(_rows().alias("n")))
    return (pairs.groupBy("city").agg(F.sort_array(F.collect_list("country")).alias("countries"),
                                      F.sum("n").cast("long").alias("listings"))
            .where(F.size("countries") >= 2))


def cross_id_duplicates(latest: DataFrame) -> DataFrame:
    """Groups of two or more listing ids whose current attributes are all equal (NULL equal to NULL)."""
    return (latest.groupBy(*ATTRIBUTES).agg(F.sort_array(F.collect_list("listing_id")).alias("listing_ids"),
                                            _rows().alias("listings"))
            .where(F.col("listings") >= 2).select("listing_ids", "listings"))


def null_rates_by_load(raw: DataFrame, as_of_year: int = 2026) -> DataFrame:
    """Share of missing cleaned values per raw column in each load."""
    cleaned = raw.select(F.col(LOAD_STAMP).alias("loaded_at"), *cleaned_columns(as_of_year)[:15])
    aggs = [_rows().alias("row_count")] + [F.count_if(F.col(c).isNull()).alias(c) for c in CLEAN_VALUE_COLUMNS]
    wide = cleaned.groupBy("loaded_at").agg(*aggs)
    long = wide.select("loaded_at", "row_count", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("missing")) for c in CLEAN_VALUE_COLUMNS])))
    return long.select("loaded_at", "column_name", "row_count", "missing",
                       (F.col("missing") / F.col("row_count")).alias("missing_share"))


def place_spelling_variants(latest: DataFrame) -> DataFrame:
    """Countries and cities written in several ways that differ in case or spacing only, with the most frequent way."""
    places = latest.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("spelling")) for c in ["country", "city"]])))
    counted = (places.where(F.col("spelling").isNotNull()).groupBy("column_name", "spelling").agg(_rows().alias("listings"))
               .withColumn("_same", F.regexp_replace(F.lower("spelling"), " +", " ")))
    variants = Window.partitionBy("column_name", "_same")
    best = F.min(F.struct((-F.col("listings")).alias("n"), "spelling")).over(variants)["spelling"]
    return (counted.select("column_name", "spelling", best.alias("preferred"), "listings", F.count("spelling").over(variants).alias("_n"))
            .where("_n > 1").drop("_n"))


def price_outliers(latest: DataFrame, reach: float = 1.5, tolerance: float = 0.001) -> DataFrame:
    """Listings whose price per m2 lies over `reach` quartile distances outside their city's and type's middle half.

    Only given prices and surfaces count, never filled ones. `latest` is read twice.
    """
    group = ["country", "city", "property_type"]
    priced = latest.dropna(subset=[*group, "price", "surface_m2"]).select("listing_id", *group, price_per_m2().alias("price_per_m2"))
    quartiles = exact_quantiles(priced, "price_per_m2", [0.25, 0.75], group).groupBy(*group).agg(
        F.max(F.when(F.col("quantile") == 0.25, F.col("value"))).alias("p25"),
        F.max(F.when(F.col("quantile") == 0.75, F.col("value"))).alias("p75"))
    margin = reach * (F.col("p75") - F.col("p25")) + tolerance
    return priced.join(quartiles, group).where(
        (F.col("price_per_m2") < F.col("p25") - margin) | (F.col("price_per_m2") > F.col("p75") + margin)).select(
        "listing_id", *group, "price_per_m2", "p25", "p75")
