"""Values that are probably typing errors of a more frequent one.

Comparing all values with all others would grow with their square. Instead, each
value is filed under what is left of it with up to two letters deleted: two
values one or two edits apart always share such a remainder. The number of
remainders grows with the square of the length, so long values are filed under
their thirds instead: two edits leave one third as it was, moved by two places
at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COLUMNS = ["country", "city", "neighborhood", "property_type", "heating_type"]
#: Two edits count as near from this length of both values on; below it only one.
TWO_EDITS_FROM = 8
#: Values longer than this are filed under their thirds.
LONG = 40


def _without_one(text: Column) -> Column:
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _remainders(text: Column) -> Column:
    """The value, and what is left without one letter, or two where two edits count."""
    once = _without_one(text)
    twice = F.when(F.length(text) >= TWO_EDITS_FROM, F.flatten(F.transform(once, _without_one))).otherwise(F.array().cast("array<string>"))
    return F.array_distinct(F.concat(F.array(text), once, twice))


def _thirds(text: Column, length: Column, moves: range) -> Column:
    """Thirds that a value of `length` letters would have, read from `text` at places moved by each of `moves`."""
    size = F.floor(length / 3).cast("int")
    return F.array(*[F.concat_ws(":", length, F.lit(third), F.substring(text, size * third + 1 + move, size)) for third in range(3) for move in moves])


def misspelt_values(latest: DataFrame, columns=COLUMNS) -> DataFrame:
    """Values with a more frequent value close by, and the one that is probably meant.

    Case and repeated spaces don't count. Values are close if one edit (a letter
    added, dropped or replaced) turns one into the other, or two where both are
    long enough. Meant is the closest more frequent value, then the most frequent.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.regexp_replace(F.lower(c), " +", " ").alias("value")) for c in columns])
    counted = latest.select(F.inline(entries)).where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("listings"))
    text, length = F.col("value"), F.length("value")
    none = F.array().cast("array<string>")
    short = F.when(length <= LONG + 2, _remainders(text)).otherwise(none)
    filed = F.when(length > LONG, _thirds(text, length, range(1))).otherwise(none)
    sought = F.when(length > LONG, F.concat(*[_thirds(text, length + more, range(-2, 3)) for more in range(-2, 3)])).otherwise(none)
    index = counted.select("column_name", F.explode(F.concat(short, filed)).alias("key"), F.col("value").alias("meant"), F.col("listings").alias("others"))
    probes = counted.select("column_name", F.explode(F.array_distinct(F.concat(short, sought))).alias("key"), "value", "listings")
    near = probes.join(index, ["column_name", "key"]).where(F.col("others") > F.col("listings")).drop("key").distinct()
    allowed = F.when(F.least(F.length("value"), F.length("meant")) >= TWO_EDITS_FROM, 2).otherwise(1)
    close = near.withColumn("distance", F.levenshtein("value", "meant", 2).cast("long")).where(F.col("distance").between(1, allowed))
    best = F.min(F.struct("distance", (-F.col("others")).alias("order"), "meant"))
    return close.groupBy("column_name", "value", "listings").agg(best.alias("best")).select(
        "column_name", "value", "listings", "best.meant", "best.distance")
