"""Reading the warehouse's input tables by name from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from domus.schema import RAW_COLUMNS

RAW_TABLE = "listing_bronze"
FEED_TABLE = "feed_lines"
LOAD_LOG_TABLE = "load_log"
SELECTIONS_TABLE = "report_selections"
REMOVALS_TABLE = "listing_removals"


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The raw listing table with its 17 text columns in table order."""
    return read_table(spark, root, RAW_TABLE).select(*RAW_COLUMNS)
