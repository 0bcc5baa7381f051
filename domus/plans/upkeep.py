"""Silver that follows each load without going back to the raw history.

Two tables are published together with silver and hold all that the next load
needs: the latest cleaned row of each listing with its gaps open, and how often
each value occurs in it. A load only touches the listings it names. Their new
and replaced values are added to and taken from the counts, from which the
medians and modes follow. Silver itself is written whole, since a new median
fills gaps everywhere.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.operators.latest import latest_per_listing
from domus.operators.silver import DEFAULT_AS_OF, impute, latest_listings
from domus.operators.stats import medians_and_modes, value_counts
from domus.plans.warehouse import Warehouse
from domus.session import materialize, temporary_tables

LAYER = "current"
LATEST, COUNTS, SILVER = "latest_listings", "value_counts", "listings"


def _publish(latest: DataFrame, counts, warehouse: Warehouse, as_of: dt.datetime) -> DataFrame:
    return warehouse.publish(LAYER, {
        LATEST: latest, COUNTS: counts,
        SILVER: lambda written: impute(written[LATEST], medians_and_modes(written[COUNTS]), as_of)})[SILVER]


def start_silver(raw: DataFrame, warehouse: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver over all raw rows, published with what later loads need."""
    with temporary_tables():
        return _publish(latest_listings(raw, as_of), lambda written: value_counts(written[LATEST]), warehouse, as_of)


def update_silver(loaded: DataFrame, warehouse: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver after a load of raw rows: the same as over the old and new rows together.

    Loading the same rows again changes nothing, and neither do rows without a
    valid id. `as_of` bounds the years built that are believed; when its year
    changes, start anew, as stored rows keep the bound of their own load.
    """
    stored = warehouse.read_published(LAYER, [LATEST, COUNTS])
    with temporary_tables():
        new = materialize(latest_listings(loaded, as_of), "load")
        before = stored[LATEST].join(new, "listing_id", "left_semi")
        after = materialize(latest_per_listing(before.unionByName(new)), "decided")
        changes = value_counts(after).unionByName(value_counts(before).withColumn("n", -F.col("n")))
        counts = stored[COUNTS].unionByName(changes).groupBy("column_name", "number", "text").agg(F.sum("n").alias("n")).where("n > 0")
        untouched = stored[LATEST].join(new, "listing_id", "left_anti")
        return _publish(untouched.unionByName(after), counts, warehouse, as_of)
