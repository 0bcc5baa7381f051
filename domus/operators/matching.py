"""Listings that show one property: nearly equal offers, and properties taken off and posted again."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Listings of one place, type and year are near if surfaces differ by this many m2 and prices by this percentage of the lower at most.
SURFACE_REACH, PRICE_PERCENT = 2, 2
#: Listings of one grid cell that a task compares with others; a fuller cell is dealt over more tasks.
CELL_ROWS = 1000


def near_duplicates(latest: DataFrame) -> DataFrame:
    """Pairs of listings under different ids that are nearly equal in surface and price.

    Listings fall into cells of one surface and a price range just over the
    allowed difference, so near ones lie in cells at most `SURFACE_REACH` and
    one apart. Each listing meets its own cell and those on one side of it, and
    so each pair once. Cells with many listings are split by id, and what
    they meet is copied to each part. No pair is lost at a cell's border or in a
    crowded one. Listings without place, type, year, surface or price have no pairs.
    """
    same = ["country", "city", "property_type", "year_built"]
    width = math.log(1 + PRICE_PERCENT / 100) * 1.001
    listings = latest.dropna(subset=[*same, "surface_m2", "price"]).select(
        "listing_id", *same, "price", F.round("surface_m2").cast("long").alias("surface"), F.floor(F.log("price") / width).alias("band"))
    cell = [*same, "surface", "band"]
    crowded = listings.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / CELL_ROWS).alias("parts")).where("parts > 1")
    split = listings.join(crowded, cell, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    held = split.withColumn("part", F.pmod(F.xxhash64("listing_id"), F.col("parts")))

    # The cells on one side: greater surfaces in reach, and the next band of the same surface; (0, 0) is the own cell.
    steps = [(0, 0), (0, 1), *[(s, b) for s in range(1, SURFACE_REACH + 1) for b in (-1, 0, 1)]]
    step = F.explode(F.array(*[F.struct(F.lit(s).alias("s"), F.lit(b).alias("b")) for s, b in steps])).alias("step")
    visits = listings.select("listing_id", *same, "price", "surface", "band", step).select(
        F.col("listing_id").alias("other_id"), F.col("price").alias("other_price"), *same,
        (F.col("surface") + F.col("step.s")).alias("surface"), (F.col("band") + F.col("step.b")).alias("band"),
        ((F.col("step.s") == 0) & (F.col("step.b") == 0)).alias("at_home"))
    visits = visits.join(crowded, cell, "left").withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))).drop("parts")
    lower, higher = F.least("price", "other_price"), F.greatest("price", "other_price")
    pairs = held.join(visits, [*cell, "part"]).where(
        (100 * (higher - lower) <= PRICE_PERCENT * lower) & (~F.col("at_home") | (F.col("listing_id") < F.col("other_id"))))
    swapped = F.col("listing_id") > F.col("other_id")
    return pairs.select(
        F.least("listing_id", "other_id").alias("listing_id"), F.greatest("listing_id", "other_id").alias("other_id"),
        F.when(swapped, F.col("other_price")).otherwise(F.col("price")).alias("price"),
        F.when(swapped, F.col("price")).otherwise(F.col("other_price")).alias("other_price"))


def repost_chains(market: DataFrame, latest: DataFrame, gap_days: int = 90) -> DataFrame:
    """Properties posted again under a new id, with their true time on the market.

    `market` is the result of `days_on_market`. Listings of equal place, type,
    surface and year built are one chain while each starts before or at most
    `gap_days` after the end of those before it. A start is a repost if all
    earlier listings of the chain had ended. Only chains with a repost are
    returned; their days are NULL while any listing is still offered.

    Listings that start with the same load are brought together first, so a
    property never has more rows to put in order than there are loads.
    """
    same = ["country", "city", "property_type", "surface_m2", "year_built"]
    end = F.coalesce("removed_at", "next_load")
    starts = market.join(latest.dropna(subset=same).select("listing_id", *same), "listing_id").groupBy(*same, "first_load").agg(
        F.max("last_load").alias("last_load"), F.max(end).alias("end"), F.bool_or(end.isNull()).alias("offered"),
        F.sort_array(F.collect_list("listing_id")).alias("ids"))
    by_start = Window.partitionBy(*same).orderBy("first_load")
    reached = F.max("last_load").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    linked = starts.withColumn("reached", reached).withColumn(
        "begins", F.coalesce(F.datediff("first_load", "reached") > gap_days, F.lit(True)))
    chained = linked.withColumn("chain", F.count_if("begins").over(by_start))
    return chained.groupBy(*same, "chain").agg(
        F.flatten(F.transform(F.sort_array(F.collect_list(F.struct("first_load", "ids"))), lambda s: s["ids"])).alias("listing_ids"),
        F.count_if(~F.col("begins") & (F.col("first_load") > F.col("reached"))).alias("reposts"),
        F.min("first_load").alias("first_load"), F.max("end").alias("end"), F.bool_or("offered").alias("offered")).where("reposts > 0").select(
        "listing_ids", "reposts", "first_load", F.when(~F.col("offered"), F.datediff("end", "first_load")).cast("long").alias("days_on_market"))
