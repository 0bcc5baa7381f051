"""Runnable jobs: each reads the input tables of one folder and returns its result.

Every job takes (spark, source_dir), where source_dir holds the Parquet input
tables by name. Read-only jobs return lazy DataFrames; jobs that maintain
tables write them to a fresh warehouse under the session's shared checkpoint
folder and return what they wrote, read back from storage.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators import (approx, audits, checks, cube, history, market, matching, price_model, profiling, reports, rules,
                             spelling, stats)
from domus.operators.cleaning import clean_listings, clean_numeric_fields, clean_text_fields, missing_to_null
from domus.operators.silver import DEFAULT_AS_OF, fill_statistics, latest_listings, silver_frame
from domus.operators.star import dimension_members
from domus.plans import refresh, upkeep
from domus.plans.loading import LoadLog, RawTable, bronze_load as load_feed, bronze_load_resume as resume_feed
from domus.plans.warehouse import Warehouse
from domus.schema import LOAD_STAMP, MEDIAN_COLUMNS
from domus.session import materialize
from domus.sources import feed as feed_source
from domus.sources.tables import (FEED_TABLE, LOAD_LOG_TABLE, RAW_TABLE, REMOVALS_TABLE, SELECTIONS_TABLE, read_raw, read_table,
                                  table_path)

FEED_STAMP = "2026-07-09 12:00:00"
JULY = "2026-07-01 00:00:00"


def _raw(spark, src):
    return read_raw(spark, src)


def _latest(spark, src, checkpoint=True):
    latest = latest_listings(_raw(spark, src))
    return materialize(latest, "latest") if checkpoint else latest


def _star(spark, src):
    return refresh.star_frame(_raw(spark, src))


# Raw layer and cleaning

def csv_scan(spark: SparkSession, src: str) -> DataFrame:
    return feed_source.csv_scan(read_table(spark, src, FEED_TABLE))


def csv_header_check(spark: SparkSession, src: str) -> DataFrame:
    return feed_source.header_check(read_table(spark, src, FEED_TABLE))


def missing_to_null_job(spark: SparkSession, src: str) -> DataFrame:
    return missing_to_null(_raw(spark, src))


def clean_numeric_fields_job(spark: SparkSession, src: str) -> DataFrame:
    return clean_numeric_fields(_raw(spark, src))


def clean_text_fields_job(spark: SparkSession, src: str) -> DataFrame:
    return clean_text_fields(_raw(spark, src))


def clean_listings_job(spark: SparkSession, src: str) -> DataFrame:
    return clean_listings(_raw(spark, src))


def latest_per_listing_job(spark: SparkSession, src: str) -> DataFrame:
    return latest_listings(_raw(spark, src))


def column_medians(spark: SparkSession, src: str) -> DataFrame:
    return stats.column_medians(_latest(spark, src))


def column_modes(spark: SparkSession, src: str) -> DataFrame:
    return stats.column_modes(_latest(spark, src))


def top_by_frequency(spark: SparkSession, src: str) -> DataFrame:
    return stats.top_by_frequency(_latest(spark, src, checkpoint=False))


def preview(spark: SparkSession, src: str) -> DataFrame:
    return profiling.preview(_raw(spark, src))


def bronze_view(spark: SparkSession, src: str, name: str = "bronze") -> DataFrame:
    """Register the raw table as a view read from storage at query time, and read it."""
    path = table_path(src, RAW_TABLE).replace("`", "``")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS SELECT * FROM parquet.`{path}`")
    return spark.table(name)


# Audits

def load_reconciliation(spark: SparkSession, src: str) -> DataFrame:
    return audits.load_reconciliation(_raw(spark, src), read_table(spark, src, LOAD_LOG_TABLE))


def repeated_load_rows(spark: SparkSession, src: str) -> DataFrame:
    return audits.repeated_load_rows(_raw(spark, src))


def id_text_collisions(spark: SparkSession, src: str) -> DataFrame:
    return audits.id_text_collisions(_raw(spark, src))


def rejected_values(spark: SparkSession, src: str) -> DataFrame:
    return audits.rejected_values(_raw(spark, src))


def value_mapping_audit(spark: SparkSession, src: str) -> DataFrame:
    return audits.value_mapping_audit(_raw(spark, src))


def quarantine_rows(spark: SparkSession, src: str) -> DataFrame:
    """Write the raw rows without a valid id to their own table and return them."""
    wh = Warehouse.fresh(spark, "quarantine")
    return wh.write(audits.quarantine_rows(_raw(spark, src)), "quarantine", "listing_ids")


def imputation_audit(spark: SparkSession, src: str) -> DataFrame:
    latest = _latest(spark, src)
    return audits.imputation_audit(latest, fill_statistics(latest))


def city_country_conflicts(spark: SparkSession, src: str) -> DataFrame:
    return audits.city_country_conflicts(_latest(spark, src, checkpoint=False))


def cross_id_duplicates(spark: SparkSession, src: str) -> DataFrame:
    return audits.cross_id_duplicates(_latest(spark, src, checkpoint=False))


def place_spelling_variants(spark: SparkSession, src: str) -> DataFrame:
    return audits.place_spelling_variants(_latest(spark, src, checkpoint=False))


def price_outliers(spark: SparkSession, src: str) -> DataFrame:
    return audits.price_outliers(_latest(spark, src))


def misspelt_values(spark: SparkSession, src: str) -> DataFrame:
    return spelling.misspelt_values(_latest(spark, src, checkpoint=False))


def near_duplicate_listings(spark: SparkSession, src: str) -> DataFrame:
    return matching.near_duplicates(_latest(spark, src))


def data_rules(spark: SparkSession, src: str) -> DataFrame:
    return rules.find_rules(_latest(spark, src, checkpoint=False))


def null_rates_by_load(spark: SparkSession, src: str) -> DataFrame:
    return audits.null_rates_by_load(_raw(spark, src))


# History

def listing_versions(spark: SparkSession, src: str) -> DataFrame:
    """Write the type-2 history table and return it."""
    wh = Warehouse.fresh(spark, "history")
    return wh.write(history.listing_versions(clean_listings(_raw(spark, src))), "silver", "listing_versions")


def listing_price_history(spark: SparkSession, src: str) -> DataFrame:
    return history.listing_price_history(clean_listings(_raw(spark, src)))


def price_change_events(spark: SparkSession, src: str) -> DataFrame:
    return history.price_change_events(history.listing_price_history(clean_listings(_raw(spark, src))))


def new_listings_per_load(spark: SparkSession, src: str) -> DataFrame:
    return history.new_listings_per_load(clean_listings(_raw(spark, src)))


def listing_days_on_market(spark: SparkSession, src: str) -> DataFrame:
    return history.days_on_market(clean_listings(_raw(spark, src)), read_table(spark, src, REMOVALS_TABLE))


def reposted_listings(spark: SparkSession, src: str) -> DataFrame:
    return matching.repost_chains(listing_days_on_market(spark, src), _latest(spark, src, checkpoint=False))


def _market(spark, src):
    return materialize(listing_days_on_market(spark, src), "days-on-market")


def time_on_market_curve(spark: SparkSession, src: str) -> DataFrame:
    return market.time_on_market_curve(_market(spark, src), _latest(spark, src, checkpoint=False))


def market_inventory(spark: SparkSession, src: str) -> DataFrame:
    return market.market_inventory(_market(spark, src), _latest(spark, src))


def price_index(spark: SparkSession, src: str) -> DataFrame:
    return market.price_index(history.picked_per_stamp(clean_listings(_raw(spark, src)), require=["price"]))


def load_drift(spark: SparkSession, src: str) -> DataFrame:
    """The cleaned numbers are stored first, as loads and values are counted apart."""
    numbers = clean_listings(_raw(spark, src), keep=[F.col(LOAD_STAMP).alias("loaded_at")]).select("loaded_at", *MEDIAN_COLUMNS)
    return market.load_drift(materialize(numbers, "load-numbers"), MEDIAN_COLUMNS)


def silver_changes(spark: SparkSession, src: str) -> DataFrame:
    return history.silver_changes(_raw(spark, src), JULY)


def refresh_backfill(spark: SparkSession, src: str) -> DataFrame:
    return history.refresh_backfill(_raw(spark, src))


# Loads

def _raw_table(spark, src, wh):
    return RawTable(spark, wh.path("raw", RAW_TABLE), [table_path(src, RAW_TABLE)])


def bronze_load(spark: SparkSession, src: str) -> DataFrame:
    """Append the landed files to the raw table; returns the appended rows."""
    wh = Warehouse.fresh(spark, "load")
    raw = _raw_table(spark, src, wh)
    raw.create_if_absent()
    return load_feed(read_table(spark, src, FEED_TABLE), raw, wh.path("quarantine", "feed_lines"), FEED_STAMP)


def bronze_load_resume(spark: SparkSession, src: str) -> DataFrame:
    """Load the landed files that have no successful attempt yet; returns the appended rows."""
    wh = Warehouse.fresh(spark, "resume")
    raw = _raw_table(spark, src, wh)
    log = LoadLog(spark, wh.path("raw", LOAD_LOG_TABLE), read_table(spark, src, LOAD_LOG_TABLE))
    return resume_feed(spark, read_table(spark, src, FEED_TABLE), raw, log, wh.path("quarantine", "feed_lines"),
                       FEED_STAMP)


def clean_current_merge(spark: SparkSession, src: str) -> DataFrame:
    from domus.plans.merge import merge_current
    wh = Warehouse.fresh(spark, "merge")
    target = wh.write(latest_listings(_raw(spark, src)), "silver", "current_listings")
    rows, _ = feed_source.parse_feed(read_table(spark, src, FEED_TABLE), FEED_STAMP)
    return merge_current(spark, target, clean_listings(rows), wh.path("silver", "current_listings_merged"))


# Silver and gold

def silver_build(spark: SparkSession, src: str) -> DataFrame:
    return refresh.silver_build_job(spark, src)


def silver_update(spark: SparkSession, src: str) -> DataFrame:
    """Load the landed files and bring stored silver up to date from them alone."""
    wh = Warehouse.fresh(spark, "upkeep")
    upkeep.start_silver(_raw(spark, src), wh)
    raw = _raw_table(spark, src, wh)
    return upkeep.update_silver(load_feed(read_table(spark, src, FEED_TABLE), raw, wh.path("quarantine", "feed_lines"), FEED_STAMP), wh)


def silver_checks(spark: SparkSession, src: str) -> DataFrame:
    silver = silver_frame(_raw(spark, src))
    rows = checks.gate(checks.silver_checks(silver))
    return spark.createDataFrame(rows, checks.CHECK_SCHEMA)


def dim_location(spark: SparkSession, src: str) -> DataFrame:
    return refresh.dimension_table(spark, src, "dim_location")


def dim_property(spark: SparkSession, src: str) -> DataFrame:
    return refresh.dimension_table(spark, src, "dim_property")


def dim_date(spark: SparkSession, src: str) -> DataFrame:
    return refresh.dimension_table(spark, src, "dim_date")


def fact_listings(spark: SparkSession, src: str) -> DataFrame:
    return refresh.gold_build_tables(spark, src)["fact_listings"]


def gold_build(spark: SparkSession, src: str) -> DataFrame:
    gold = refresh.gold_build_tables(spark, src)
    counts = [gold[t].agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for t in refresh.GOLD_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stable_dimension_keys(spark: SparkSession, src: str) -> DataFrame:
    """Load the landed files and extend gold with them; returns every member's lasting key, and whether it is new or gone."""
    wh = Warehouse.fresh(spark, "lasting-keys")
    raw = _raw_table(spark, src, wh)
    refresh.extend_gold(refresh.build_silver(_raw(spark, src), wh), wh)
    load_feed(read_table(spark, src, FEED_TABLE), raw, wh.path("quarantine", "feed_lines"), FEED_STAMP)
    return dimension_members(refresh.extend_gold(refresh.build_silver(raw.read(), wh), wh))


def gold_checks(spark: SparkSession, src: str) -> DataFrame:
    gold = refresh.gold_build_tables(spark, src)
    rows = checks.gate(checks.gold_checks(gold))
    return spark.createDataFrame(rows, checks.CHECK_SCHEMA)


def listing_star(spark: SparkSession, src: str) -> DataFrame:
    return refresh.star_from_gold(refresh.gold_build_tables(spark, src))


def medallion_refresh(spark: SparkSession, src: str) -> DataFrame:
    from domus.plans.medallion import run_refresh
    wh = Warehouse.fresh(spark, "refresh")
    raw = _raw_table(spark, src, wh)
    return run_refresh(spark, read_table(spark, src, FEED_TABLE), raw, wh, FEED_STAMP, DEFAULT_AS_OF)


# Profiling

def profile_shape(spark, src):
    return profiling.profile_shape(_raw(spark, src))


def profile_columns(spark, src):
    return profiling.profile_columns(_raw(spark, src))


def profile_nulls(spark, src):
    return profiling.profile_nulls(_raw(spark, src))


def profile_describe(spark, src):
    return profiling.profile_describe(_raw(spark, src))


def profile_histogram(spark, src):
    return profiling.profile_histogram(_raw(spark, src))


def profile_frequencies(spark, src):
    return profiling.profile_frequencies(_raw(spark, src))


def profile_skewness(spark, src):
    return profiling.profile_skewness(_raw(spark, src))


def profile_duplicates(spark, src):
    return profiling.profile_duplicates(_raw(spark, src))


# Reports over the star

def market_kpis(spark, src):
    return reports.market_kpis(_star(spark, src))


def listings_by_country(spark, src):
    return reports.listings_by_country(_star(spark, src))


def listings_by_type(spark, src):
    return reports.listings_by_type(_star(spark, src))


def avg_price_by_country(spark, src):
    return reports.avg_price_by_country(_star(spark, src))


def avg_price_by_city(spark, src):
    return reports.avg_price_by_city(_star(spark, src))


def median_price_per_m2_by_type(spark, src):
    return reports.median_price_per_m2_by_type(_star(spark, src))


def price_distribution(spark, src):
    return reports.price_distribution(_star(spark, src))


def price_trend(spark, src):
    return reports.price_trend(_star(spark, src))


def price_trend_by_country(spark, src):
    return reports.price_trend_by_country(_star(spark, src))


def price_trend_by_city(spark, src):
    return reports.price_trend_by_city(_star(spark, src))


def price_band_mix(spark, src):
    return reports.price_band_mix(_star(spark, src))


def surface_distribution_by_type(spark, src):
    return reports.surface_distribution_by_type(_star(spark, src))


def energy_rating_mix(spark, src):
    return reports.energy_rating_mix(_star(spark, src))


def avg_age_by_country(spark, src):
    return reports.avg_age_by_country(_star(spark, src))


def parking_share(spark, src):
    return reports.parking_share(_star(spark, src))


def city_summary(spark, src):
    return reports.city_summary(_star(spark, src))


def report_cube(spark, src):
    """Write the figures of all levels over the stored gold tables, and return them."""
    wh = Warehouse.fresh(spark, "cube")
    refresh.build_gold(refresh.build_silver(_raw(spark, src), wh), wh)
    return wh.write(cube.report_cube(refresh.published_star(wh)), "gold", "report_cube")


def report_filters(spark, src):
    return reports.report_filters(refresh.star_frame(_raw(spark, src), keep_condition=True), read_table(spark, src, SELECTIONS_TABLE))


def report_pages(spark, src):
    """The pages of all saved selections; the star is stored first, as every figure reads it."""
    star = materialize(refresh.star_frame(_raw(spark, src), keep_condition=True), "star")
    return reports.report_pages(star, read_table(spark, src, SELECTIONS_TABLE))


# Approximate statistics

def approx_column_medians(spark, src):
    return approx.approx_column_medians(latest_listings(_raw(spark, src)))


def approx_distinct_listings_by_country(spark, src):
    return approx.approx_distinct_listings_by_country(clean_listings(_raw(spark, src)))


def approx_price_deciles_by_type(spark, src):
    return approx.approx_price_deciles_by_type(silver_frame(_raw(spark, src)))


# Model-based price imputation

def price_imputation_model(spark, src):
    """Estimated price of every listing without one, beside the global median that silver uses."""
    latest = _latest(spark, src)
    return price_model.missing_price_estimates(latest, DEFAULT_AS_OF, fill_statistics(latest)["price"])


def price_model_accuracy(spark, src):
    """Held-out error of the price model against the global-median fill."""
    return price_model.held_out_errors(_latest(spark, src), DEFAULT_AS_OF)
