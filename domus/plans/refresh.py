"""Building silver and gold from the raw table, and the star that reports read."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from domus.operators.checks import silver_checks
from domus.operators.silver import DEFAULT_AS_OF, silver_frame
from domus.operators.star import DIMENSIONS, dimension, extend_dimension, fact_of, gold_frames, listing_star, star_of_silver
from domus.plans.warehouse import Warehouse
from domus.session import temporary_tables
from domus.sources.tables import read_raw

SILVER_TABLE = "listings"
GOLD_TABLES = [*DIMENSIONS, "fact_listings"]


def build_silver(raw: DataFrame, warehouse: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Overwrite the silver table from raw rows, and store what its checks find beside it.

    A failed check stops nothing here: a column without any value stays NULL and
    its rows are kept. Who needs a clean table reads the stored checks.
    """
    with temporary_tables():
        silver = warehouse.write(silver_frame(raw, as_of), "silver", SILVER_TABLE)
    warehouse.write(silver_checks(silver), "checks", "silver")
    return silver


def build_gold(silver: DataFrame, warehouse: Warehouse) -> dict:
    """Replace the four gold tables together from one silver."""
    with temporary_tables():
        return warehouse.publish("gold", gold_frames(silver))


def extend_gold(silver: DataFrame, warehouse: Warehouse) -> dict:
    """Replace gold from a newer silver while every member of the published dimensions keeps its key.

    The first call numbers all members; facts and reports stored after it stay
    valid whatever is loaded later. Each dimension says in `status` whether the
    newest silver has a member (`kept`, `new`) or not (`retired`).
    """
    with temporary_tables():
        if not warehouse.is_published("gold"):
            dimensions = {name: dimension(silver, name).withColumn("status", F.lit("new")) for name in DIMENSIONS}
        else:
            stored = warehouse.read_published("gold", list(DIMENSIONS))
            dimensions = {name: extend_dimension(stored[name].drop("status"), silver, name) for name in DIMENSIONS}
        return warehouse.publish("gold", {**dimensions, "fact_listings": fact_of(silver)})


def star_from_gold(gold: dict) -> DataFrame:
    return listing_star(gold["fact_listings"], gold["dim_location"], gold["dim_property"], gold["dim_date"])


def published_star(warehouse: Warehouse) -> DataFrame:
    """The star over the gold tables that a warehouse has published, for reports that rebuild nothing."""
    return star_from_gold(warehouse.read_published("gold", GOLD_TABLES))


def star_frame(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, keep_condition: bool = False) -> DataFrame:
    """The star over raw rows, for reports without a warehouse; on request with the condition of each listing's kept raw row."""
    return star_of_silver(silver_frame(raw, as_of, keep_condition=keep_condition))


def silver_build_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver over the raw table of `source_dir`, written to a fresh warehouse and checked."""
    return build_silver(read_raw(spark, source_dir), Warehouse.fresh(spark, "silver"))


def dimension_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One dimension over a fresh silver, written on its own."""
    wh = Warehouse.fresh(spark, "dimension")
    with temporary_tables():
        return wh.write(dimension(build_silver(read_raw(spark, source_dir), wh), name), "gold", name)


def gold_build_tables(spark: SparkSession, source_dir: str) -> dict:
    wh = Warehouse.fresh(spark, "gold")
    return build_gold(build_silver(read_raw(spark, source_dir), wh), wh)
