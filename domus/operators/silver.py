"""Silver: the typed, deduplicated and imputed listing table.

Steps in order: clean every raw row, drop rows without an id, keep the latest
row per listing, compute medians and modes over the kept rows, fill gaps,
derive price per m2 and property age. The statistics are one small row, so
they are computed once and folded into the plan as literals instead of being
joined to every row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.operators.cleaning import clean_listings
from domus.operators.latest import latest_per_listing
from domus.operators.stats import medians_and_modes, value_counts
from domus.schema import SILVER_COLUMNS
from domus.session import materialize

DEFAULT_AS_OF = dt.datetime(2026, 7, 10, 0, 0, 0)


def fill_statistics(latest: DataFrame) -> dict:
    """Medians and modes of the kept rows, as one dict of column -> value as it fills gaps (None if no value)."""
    return medians_and_modes(materialize(value_counts(latest), "value-counts"))


def price_per_m2() -> Column:
    """The price per square metre to the cent; NULL without a surface."""
    return F.round(F.try_divide(F.col("price"), F.when(F.col("surface_m2") != 0, F.col("surface_m2"))), 2)


def impute(latest: DataFrame, fills: dict, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fill NULLs from `fills` and derive the measures; a column without a fill stays NULL.

    A kept `condition` column is passed through after the silver columns, unfilled.
    """
    extra = [c for c in ["condition"] if c in latest.columns]
    def filled(c, cast=None):
        col = F.col(c).cast(cast) if cast else F.col(c)
        v = fills.get(c)
        return col if v is None else F.coalesce(col, F.lit(v).cast(cast or latest.schema[c].dataType))

    cols = {"listing_id": F.col("listing_id")}
    for c in ["property_type", "country", "city", "neighborhood"]:
        cols[c] = filled(c)
    cols["surface_m2"] = filled("surface_m2", "double")
    for c in ["num_rooms", "num_bathrooms", "floor", "year_built"]:
        cols[c] = filled(c, "double")
    cols["price"] = filled("price", "double")
    for c in ["listing_date", "heating_type", "parking", "energy_rating"]:
        cols[c] = filled(c)
    staged = latest.select(*[v.alias(k) for k, v in cols.items()], "bronze_loaded_at", *extra)
    return staged.select(
        *[c for c in SILVER_COLUMNS if c not in ("price_per_m2", "property_age", "bronze_loaded_at")],
        price_per_m2().alias("price_per_m2"),
        (F.lit(float(as_of.year)) - F.col("year_built")).alias("property_age"),
        F.coalesce(F.col("bronze_loaded_at"), F.lit(as_of).cast("timestamp_ntz")).alias("bronze_loaded_at"),
        *extra,
    )


def latest_listings(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, keep_condition: bool = False) -> DataFrame:
    """The latest cleaned row of each listing.

    Rows are cleaned where they are read, as typed values take far less room in
    the one shuffle than the raw text.
    """
    return latest_per_listing(clean_listings(raw, as_of.year, keep_condition=keep_condition))


def silver_frame(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF, checkpoint: bool = True,
                 keep_condition: bool = False) -> DataFrame:
    """Silver over a raw DataFrame.

    The latest rows feed both the statistics and the fill, so they are
    written once to the shared checkpoint folder and read back: the raw scan
    and the shuffle by listing_id run once and the lineage is cut for
    executor loss.
    `keep_condition` appends the cleaned condition of the kept raw row.
    """
    latest = latest_listings(raw, as_of, keep_condition)
    if checkpoint:
        latest = materialize(latest, "latest")
    return impute(latest, fill_statistics(latest), as_of)
