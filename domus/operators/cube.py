"""Report figures at every level in one table, so that pages only look rows up.

The star is first brought down to one row per finest group and price range;
all levels are sums of these. Medians come from the same rows: prices per m2 are
counted in ranges that grow by one percent each, so a median is never further
off than that, and counts of ranges add up where medians don't.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = ["country", "city", "neighborhood"]
PLACE_LEVELS = {"all": 0, "country": 1, "city": 2, "neighborhood": 3}
#: Each range of prices per m2 ends this much above its start.
RANGE_GROWTH = 1.01


def report_cube(star: DataFrame) -> DataFrame:
    """Listings, means and the median price per m2 by place, type and year, at all 16 levels of detail.

    `place_level`, `by_type` and `by_year` say what a row is split by; other
    columns are NULL, which is also a value of its own where it occurs.
    """
    keys = [*PLACES, "property_type", "year"]
    per_m2 = F.col("price_per_m2")
    range_no = F.when(per_m2 > 0, F.floor(F.log(per_m2) / math.log(RANGE_GROWTH))).alias("range_no")
    sums = ["listings", "priced", "prices", "sized", "sizes"]
    finest = star.groupBy(*keys, range_no).agg(
        F.count(F.lit(1)).alias("listings"), F.count("price").alias("priced"), F.sum("price").alias("prices"),
        F.count("surface_m2").alias("sized"), F.sum("surface_m2").alias("sizes"))

    levels = F.array(*[F.struct(F.lit(name).alias("place_level"), F.lit(by_type).alias("by_type"), F.lit(by_year).alias("by_year"))
                       for name in PLACE_LEVELS for by_type in (False, True) for by_year in (False, True)])
    shown = {c: F.col("place_level").isin([name for name, depth in PLACE_LEVELS.items() if depth > i]) for i, c in enumerate(PLACES)}
    shown |= {"property_type": F.col("by_type"), "year": F.col("by_year")}
    level = ["place_level", "by_type", "by_year", *keys]
    ranges = finest.select("*", F.inline(levels)).withColumns({c: F.when(there, F.col(c)) for c, there in shown.items()}).groupBy(
        *level, "range_no").agg(*[F.sum(c).alias(c) for c in sums])

    # A group has at most one row per range, so its window is small however many listings it has.
    group = Window.partitionBy(*level)
    known = F.col("range_no").isNotNull()
    upto = F.sum(F.when(known, F.col("listings"))).over(group.orderBy(F.col("range_no").asc_nulls_first()))
    counted = ranges.withColumns({"upto": upto, "total": F.sum(F.when(known, F.col("listings"))).over(group)})
    value = F.pow(F.lit(RANGE_GROWTH), F.col("range_no") + 0.5)

    def holds(rank):
        return known & (rank < F.col("upto")) & (rank >= F.col("upto") - F.col("listings"))

    lower, upper = F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)
    return counted.groupBy(*level).agg(
        F.sum("listings").alias("listings"), F.try_divide(F.sum("prices"), F.sum("priced")).alias("avg_price"),
        F.try_divide(F.sum("sizes"), F.sum("sized")).alias("avg_surface_m2"),
        ((F.max(F.when(holds(lower), value)) + F.max(F.when(holds(upper), value))) / 2).alias("median_price_per_m2"))
