"""The market over time: supply, how long listings last, and prices of like for like."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STAMP = "bronze_loaded_at"
_MONDAY = dt.date(1970, 1, 5)


def time_on_market_curve(market: DataFrame, latest: DataFrame) -> DataFrame:
    """Share of each property type's listings still offered after a number of days (Kaplan-Meier).

    `market` is the stored result of `days_on_market`. Listings still on offer
    count as watched up to the newest load. One row for each number of days
    after which a listing of the type ended.
    """
    newest = market.agg(F.max("last_load")).first()[0]
    watched = F.datediff(F.lit(newest).cast("timestamp_ntz"), "first_load").cast("long")
    lasted = market.join(latest.select("listing_id", "property_type"), "listing_id", "left").groupBy(
        "property_type", F.coalesce("days_on_market", watched).alias("days")).agg(
        F.count(F.lit(1)).alias("listings"), F.count("days_on_market").alias("ended"))
    # One row per day count, so a type's window stays small.
    by_days = Window.partitionBy("property_type").orderBy("days")
    at_risk = lasted.withColumn("at_risk", F.sum("listings").over(by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    return at_risk.where("ended > 0").select(
        "property_type", "days", "at_risk", "ended",
        F.product(1 - F.col("ended") / F.col("at_risk")).over(by_days).alias("still_offered"))


def market_inventory(market: DataFrame, latest: DataFrame) -> DataFrame:
    """Listings on offer in each country at the end of every day, with those added and taken off on it.

    `market` is the stored result of `days_on_market`; days run from the first to the newest load.
    """
    listings = market.join(latest.select("listing_id", "country"), "listing_id", "left").select(
        "country", F.to_date("first_load").alias("start"), F.to_date(F.coalesce("removed_at", "next_load")).alias("stop"))
    first, last = market.agg(F.min(F.to_date("first_load")), F.max(F.to_date("last_load"))).first()
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    quiet = listings.select("country").distinct().select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day"), "country", zero.alias("added"), zero.alias("removed"))
    moves = listings.select("country", F.inline(F.array(
        F.struct(F.col("start").alias("day"), one.alias("added"), zero.alias("removed")),
        F.struct(F.col("stop").alias("day"), zero.alias("added"), one.alias("removed"))))).where(F.col("day") <= F.lit(last))
    daily = quiet.unionByName(moves).groupBy("day", "country").agg(F.sum("added").alias("added"), F.sum("removed").alias("removed"))
    upto = Window.partitionBy("country").orderBy("day")
    return daily.select("day", "country", F.sum(F.col("added") - F.col("removed")).over(upto).alias("on_offer"), "added", "removed")


def _fitted_levels(pairs: list, weeks: list[int]) -> dict[int, float]:
    """Week -> logarithm of its index (0 in the first week), for the weeks that pairs connect to the first one."""
    linked, grew = {weeks[0]}, True
    while grew:
        more = {w for a, b, *_ in pairs if (a in linked) != (b in linked) for w in (a, b)} - linked
        linked, grew = linked | more, bool(more)
    at = {week: i for i, week in enumerate(sorted(linked))}
    system, right = np.zeros((len(at), len(at))), np.zeros(len(at))
    for earlier, later, n, change in pairs:
        if earlier in at:
            a, b = at[earlier], at[later]
            system[[a, b], [a, b]] += n
            system[[a, b], [b, a]] -= n
            right[[a, b]] += -change, change
    levels = np.zeros(len(at))
    levels[1:] = np.linalg.solve(system[1:, 1:], right[1:])
    return {week: float(levels[i]) for week, i in at.items()}


def price_index(picked: DataFrame) -> DataFrame:
    """Weekly price index from listings seen in several weeks; the first week has 100.

    `picked` holds one price for each listing and load. Each listing compares
    the weeks it has prices in, one with the next. The index fits all these
    changes of the logarithm with the least squared error, so another mix of
    listings is no price change. Spark adds the changes up for each pair of weeks;
    the driver solves one equation for each calendar week, whatever the data's
    size. Weeks that no listing connects to the first one have no index.
    """
    spark = picked.sparkSession
    week = F.floor(F.datediff(F.to_date(STAMP), F.lit(_MONDAY)) / 7).cast("long")
    weekly = picked.groupBy("listing_id", week.alias("week")).agg(F.max_by("price", STAMP).alias("price"))
    by_week = Window.partitionBy("listing_id").orderBy("week")
    steps = weekly.select("week", F.lag("week").over(by_week).alias("before"), F.log(F.col("price") / F.lag("price").over(by_week)).alias("change"))
    sums = steps.groupBy("before", "week").agg(F.count(F.lit(1)).alias("n"), F.sum("change").alias("change")).collect()
    counts: dict[int, int] = {}
    for row in sums:
        counts[row["week"]] = counts.get(row["week"], 0) + row["n"]
    levels = _fitted_levels([tuple(row) for row in sums if row["before"] is not None], sorted(counts)) if counts else {}
    rows = [(_MONDAY + dt.timedelta(7 * w), n, 100 * float(np.exp(levels[w])) if w in levels else None) for w, n in sorted(counts.items())]
    return spark.createDataFrame(rows, "week_start date, listings long, price_index double")


def load_drift(clean: DataFrame, columns: list[str]) -> DataFrame:
    """Largest gap between the cumulative shares of a column's values in each load and in the one before it.

    `clean` has the text stamp of each row as `loaded_at`. Missing values lower
    all shares, so a feed that stops filling a column shows too. Values are
    put in order within short ranges, to which the sums of the lower ranges
    are added; no task orders a whole load.
    """
    counts = clean.select("loaded_at", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns]))).groupBy(
        "loaded_at", "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # One row per load, put in order in one task.
    order = Window.orderBy("loaded_at")
    loads = clean.groupBy("loaded_at").agg(F.count(F.lit(1)).alias("row_count")).select(
        "loaded_at", "row_count", F.lag("loaded_at").over(order).alias("previous_load"), F.lead("loaded_at").over(order).alias("next_load"))
    # Each load's shares count for itself, and against the next one.
    share = F.col("n") / F.col("row_count")
    shares = counts.where(F.col("value").isNotNull()).join(loads, "loaded_at").select("column_name", "value", F.inline(F.array(
        F.struct(F.when(F.col("previous_load").isNotNull(), F.col("loaded_at")).alias("loaded_at"), share.alias("share")),
        F.struct(F.col("next_load").alias("loaded_at"), (-share).alias("share"))))).where(F.col("loaded_at").isNotNull())
    group = ["loaded_at", "column_name"]
    # asinh grows with its value, like a logarithm that takes all numbers.
    steps = shares.groupBy(*group, F.floor(F.asinh("value") * 50).alias("stretch"), "value").agg(F.sum("share").alias("share"))
    upto = Window.partitionBy(*group).orderBy("stretch")
    lower = steps.groupBy(*group, "stretch").agg(F.sum("share").alias("own")).select(*group, "stretch", (F.sum("own").over(upto) - F.col("own")).alias("lower"))
    within = Window.partitionBy(*group, "stretch").orderBy("value")
    gaps = steps.withColumn("upto", F.sum("share").over(within)).join(lower, [*group, "stretch"]).groupBy(*group).agg(
        F.max(F.abs(F.col("lower") + F.col("upto"))).alias("gap"))
    compared = loads.where(F.col("previous_load").isNotNull()).select(
        "loaded_at", F.explode(F.array(*[F.lit(c) for c in columns])).alias("column_name"), "previous_load")
    return compared.join(gaps, group, "left").select(*group, "previous_load", F.coalesce("gap", F.lit(0.0)).alias("gap"))
