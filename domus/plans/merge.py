"""Upserting cleaned rows into the table of current listings, keyed by listing_id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators.latest import latest_per_listing
from domus.schema import CLEAN_COLUMNS


def merge_current(spark: SparkSession, current: DataFrame, source: DataFrame, out_path: str) -> DataFrame:
    """Merge source rows into the current table and write the result to `out_path`.

    Listings absent from the source pass through untouched; listings in the
    source are re-decided by the latest-row rule over their current and source
    rows, so newer rows update and unknown ids insert; nothing is deleted.
    Merging the same source again yields the same table. Only touched listings
    are shuffled through the window; the rest are an anti-join away.
    """
    src = source.where(F.col("listing_id").isNotNull()).select(*CLEAN_COLUMNS)
    keys = src.select("listing_id").distinct()
    untouched = current.join(keys, "listing_id", "left_anti").select(*CLEAN_COLUMNS)
    touched = current.join(keys, "listing_id", "left_semi").select(*CLEAN_COLUMNS)
    decided = latest_per_listing(touched.unionByName(src))
    untouched.unionByName(decided).write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)
