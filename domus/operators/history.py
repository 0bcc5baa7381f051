"""Listing history across loads: versions, price periods, first appearances, replays.

Every history starts from one row per (listing, load stamp), picked by the
same tie rule as the latest row. That pre-reduction happens before any
per-listing window, so a listing re-sent in every load reaches its window as
one row per load.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.functions.dates import parse_stamp
from domus.functions.rules import clean_listing_id
from domus.operators.cleaning import clean_listings
from domus.operators.latest import rank_key, recency_order, tie_order
from domus.operators.quantiles import interval_counts, interval_quantile
from domus.operators.silver import DEFAULT_AS_OF, silver_frame
from domus.schema import ATTRIBUTES, LOAD_STAMP, SILVER_COLUMNS
from domus.session import materialize

STAMP = "bronze_loaded_at"


def picked_per_stamp(clean: DataFrame, require=()) -> DataFrame:
    """Per (listing_id, stamp), the row the tie rule picks among that stamp's rows."""
    rows = clean.where(F.col("listing_id").isNotNull() & F.col(STAMP).isNotNull())
    for c in require:
        rows = rows.where(F.col(c).isNotNull())
    w = Window.partitionBy("listing_id", STAMP).orderBy(*tie_order())
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def runs(picked: DataFrame, columns) -> DataFrame:
    """Collapse consecutive stamps with equal `columns` (NULL equal to NULL) into periods.

    Returns the first row of each period with valid_from, valid_to (the next
    period's start, NULL for the last) and is_current.
    """
    by_listing = Window.partitionBy("listing_id").orderBy(STAMP)
    same = None
    for c in columns:
        eq = F.col(c).eqNullSafe(F.lag(c).over(by_listing))
        same = eq if same is None else same & eq
    flagged = picked.withColumn("_first", F.lag(STAMP).over(by_listing).isNull()).withColumn("_same", same)
    starts = flagged.where(F.col("_first") | ~F.col("_same")).drop("_first", "_same")
    return (starts.withColumn("valid_to", F.lead(STAMP).over(by_listing))
            .withColumn("valid_from", F.col(STAMP))
            .withColumn("is_current", F.col("valid_to").isNull()))


def listing_versions(clean: DataFrame) -> DataFrame:
    """Type-2 history: one row per version of a listing's 14 cleaned attributes."""
    periods = runs(picked_per_stamp(clean), ATTRIBUTES)
    return periods.select("listing_id", "valid_from", "valid_to", "is_current", *ATTRIBUTES)


def listing_price_history(clean: DataFrame) -> DataFrame:
    """Validity periods of each listing's cleaned asking price."""
    picked = picked_per_stamp(clean, require=["price"])
    return runs(picked, ["price"]).select("listing_id", "valid_from", "valid_to", "price")


def price_change_events(history: DataFrame) -> DataFrame:
    """Listings with two or more price periods: first and last price, changes, relative change."""
    return (history.groupBy("listing_id").agg(
        F.min_by("price", "valid_from").alias("first_price"), F.max_by("price", "valid_from").alias("last_price"),
        (F.count(F.lit(1)) - 1).cast("long").alias("changes"))
        .where(F.col("changes") >= 1)
        .withColumn("pct_change", (F.col("last_price") - F.col("first_price")) / F.col("first_price")))


def new_listings_per_load(clean: DataFrame) -> DataFrame:
    """Per stamp: listings seen for the first time, and listings already known."""
    seen = (clean.where(F.col("listing_id").isNotNull() & F.col(STAMP).isNotNull())
            .select("listing_id", STAMP).distinct())
    first = F.min(STAMP).over(Window.partitionBy("listing_id"))
    flagged = seen.withColumn("_new", F.col(STAMP) == first)
    return flagged.groupBy(F.col(STAMP).alias("loaded_at")).agg(
        F.count_if("_new").alias("new_listings"), F.count_if(~F.col("_new")).alias("known_listings"))


def silver_changes(raw: DataFrame, cutoff: str = "2026-07-01 00:00:00",
                   as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Listings that a refresh adds, removes or changes, comparing silver before and after `cutoff`."""
    before = silver_frame(raw.where(F.col(LOAD_STAMP) < cutoff), as_of)
    after = silver_frame(raw, as_of)
    compared = [c for c in SILVER_COLUMNS if c not in ("listing_id", "bronze_loaded_at")]
    b = before.select("listing_id", *[F.col(c).alias(f"b_{c}") for c in compared], F.lit(True).alias("_b"))
    a = after.select("listing_id", *[F.col(c).alias(f"a_{c}") for c in compared], F.lit(True).alias("_a"))
    j = b.join(a, "listing_id", "full")
    same = None
    for c in compared:
        eq = F.col(f"b_{c}").eqNullSafe(F.col(f"a_{c}"))
        same = eq if same is None else same & eq
    change = (F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
              .when(~same, "changed"))
    return j.select("listing_id", change.alias("change")).where(F.col("change").isNotNull())


def refresh_backfill(raw: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Silver size and median price as they stood after each load, replayed in one pass.

    Each listing's winning row can only change at its own stamps, so the
    winner at each of them is a running minimum of the rank key, valid until
    the listing's next stamp. Periods are never expanded per load: listings
    per load are a running sum of +n/-n events, and the median of every load
    comes from an exact bucket search over the periods active at it, so the
    work grows with listings plus loads x buckets, not listings x loads.
    """
    text = "_text_stamp"
    clean = clean_listings(raw, as_of.year, keep=[F.col(LOAD_STAMP).alias(text)]).where(
        F.col("listing_id").isNotNull())
    per_stamp_w = Window.partitionBy("listing_id", text).orderBy(*recency_order())
    per_stamp = (clean.withColumn("_rn", F.row_number().over(per_stamp_w)).where("_rn = 1")
                 .select("listing_id", text, F.struct(rank_key().alias("k"), F.col("price").alias("p")).alias("r")))
    by_listing = Window.partitionBy("listing_id").orderBy(text)
    running = per_stamp.select(
        "listing_id", text,
        F.min("r").over(by_listing.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("best"),
        F.lead(text).over(by_listing).alias("_next"))
    # Periods feed both the counts and the several passes of the exact median,
    # so they are written once rather than re-derived from the raw scan.
    periods = materialize(
        running.groupBy(text, "_next", F.col("best.p").alias("price")).agg(F.count(F.lit(1)).alias("n")),
        "backfill-periods")

    stamps = raw.select(F.col(LOAD_STAMP).alias("stamp")).distinct()
    # One row per load stamp: bounded by the number of loads, numbered in one task.
    index = materialize(stamps.withColumn("k", F.row_number().over(Window.orderBy("stamp"))), "load-index")
    n_loads = index.count()
    start = index.select(F.col("stamp").alias(text), F.col("k").alias("k0"))
    stop = index.select(F.col("stamp").alias("_next"), F.col("k").alias("k1"))
    spans = (periods.join(start, text).join(stop, "_next", "left")
             .select("k0", F.coalesce(F.col("k1") - 1, F.lit(n_loads)).alias("k1"), F.col("price").alias("value"), "n"))
    listings = interval_counts(spans, n_loads).select("k", F.col("total").alias("listings"))
    medians = interval_quantile(spans, n_loads, 0.5).select(
        "k", F.col("value").alias("median_price"))
    return (index.join(listings, "k", "left").join(medians, "k", "left")
            .select(parse_stamp(F.col("stamp")).alias("loaded_at"),
                    F.coalesce("listings", F.lit(0)).cast("long").alias("listings"), "median_price"))


def days_on_market(clean: DataFrame, removals: DataFrame) -> DataFrame:
    """Days from each listing's first load to its removal or, without a notice, to the load after its last.

    Only notices after the last load count: after an earlier one the listing
    was offered again. A listing that the newest load still carries, and that
    has no notice, has no days yet.
    """
    loaded = clean.where(F.col(STAMP).isNotNull())
    # One row for each load, put in order in one task.
    loads = loaded.select(F.col(STAMP).alias("last_load")).distinct().withColumn(
        "next_load", F.lead("last_load").over(Window.orderBy("last_load")))
    listings = loaded.where(F.col("listing_id").isNotNull()).groupBy("listing_id").agg(
        F.min(STAMP).alias("first_load"), F.max(STAMP).alias("last_load"))
    notices = removals.select(
        clean_listing_id(F.col("listing_id")).alias("listing_id"), F.col("removed_at").cast("timestamp_ntz").alias("removed_at"),
        F.coalesce(F.lower(F.trim("reason")) == "sold", F.lit(False)).alias("sold"))
    # The least of (time, not sold) is the earliest notice, as a sale if any notice of that time is one.
    removed = (notices.join(listings.select("listing_id", "last_load"), "listing_id").where("removed_at > last_load")
               .groupBy("listing_id").agg(F.min(F.struct("removed_at", (~F.col("sold")).alias("unsold"))).alias("notice")))
    return listings.join(loads, "last_load").join(removed, "listing_id", "left").select(
        "listing_id", "first_load", "last_load", "next_load", F.col("notice.removed_at").alias("removed_at"),
        (~F.col("notice.unsold")).alias("sold"),
        F.datediff(F.coalesce("notice.removed_at", "next_load"), "first_load").cast("long").alias("days_on_market"))
