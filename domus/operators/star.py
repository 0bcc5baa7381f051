"""Gold: a star schema of three dimensions and one listing fact.

Surrogate keys are dense 1..N in a global sort order. A global row_number()
runs in a single task, so rows are sorted by range partition instead, and each
row's place in its partition is added to the rows of the partitions before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.schema import DATE_COLUMNS, FACT_COLUMNS, LOCATION_COLUMNS, MEASURES, PROPERTY_COLUMNS
from domus.session import materialize

# monotonically_increasing_id() holds the partition above this many bits and the place in it below.
PLACE_BITS = 33


def dense_keys(df: DataFrame, key: str, order: list) -> DataFrame:
    """Add `key` = 1..N following `order`.

    The sorted rows are written once to the shared checkpoint folder, as both
    the rows per partition and the result read them.
    """
    placed = materialize(
        df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()),
        "numbered").withColumn("_part", F.shiftright("_place", PLACE_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so small enough to number in one task and to broadcast.
    offsets = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows")).select(
        "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return placed.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.col("_offset") + place + 1).cast("long")).drop("_part", "_place", "_offset")


class Dimension(NamedTuple):
    """How a dimension follows from silver.

    Its key, the attributes that name a member, those that must be there, the
    order of keys, and columns that follow from the attributes.
    """

    key: str
    attributes: list[str]
    required: list[str]
    order: list[str]
    derived: Callable[[], list[Column]] = list

    def members(self, silver: DataFrame) -> DataFrame:
        """Each combination of the attributes that occurs, once; NULL is a value of its own."""
        return silver.withColumnRenamed("listing_date", "full_date").select(*self.attributes).dropna(subset=self.required).distinct()

    def number(self, members: DataFrame) -> DataFrame:
        keyed = dense_keys(members, self.key, [F.col(c).asc_nulls_last() for c in self.order])
        return keyed.select(self.key, *self.attributes, *self.derived())


def calendar() -> list[Column]:
    """Calendar parts of `full_date`."""
    return [F.year("full_date").cast("long").alias("year"), F.quarter("full_date").cast("long").alias("quarter"),
            F.month("full_date").cast("long").alias("month"), F.date_format("full_date", "MMM").alias("month_name")]


DIMENSIONS = {
    "dim_location": Dimension("location_sk", LOCATION_COLUMNS, ["country", "city"], LOCATION_COLUMNS),
    "dim_property": Dimension("property_sk", PROPERTY_COLUMNS, ["property_type"], ["property_type", "energy_rating", "heating_type", "parking"]),
    "dim_date": Dimension("date_sk", DATE_COLUMNS, DATE_COLUMNS, DATE_COLUMNS, calendar),
}


def dimension(silver: DataFrame, name: str) -> DataFrame:
    """A dimension numbered anew: its members in order, with keys from 1."""
    return DIMENSIONS[name].number(DIMENSIONS[name].members(silver))


def extend_dimension(stored: DataFrame, silver: DataFrame, name: str) -> DataFrame:
    """The stored dimension with the members that silver adds, and the `status` of each member.

    Stored members keep their keys, also those that silver no longer has
    (`retired`; the others are `kept`). Members that are `new` are numbered on
    from the highest key, in the dimension's order. No key is changed or used again.
    """
    spec = DIMENSIONS[name]
    members = materialize(spec.members(silver), "members")

    def same(other: DataFrame) -> Column:
        return reduce(and_, [stored[c].eqNullSafe(other[c]) for c in spec.attributes])

    highest = stored.agg(F.max(spec.key)).first()[0] or 0
    new = spec.number(members.join(stored, same(members), "left_anti")).withColumn(spec.key, F.col(spec.key) + highest)
    occurring = members.withColumn("_occurs", F.lit(True))
    known = stored.join(occurring, same(occurring), "left").select(*[stored[c] for c in stored.columns], F.when(F.col("_occurs"), "kept").otherwise("retired").alias("status"))
    return known.unionByName(new.withColumn("status", F.lit("new")))


def fact_listings(silver: DataFrame, locations: DataFrame, properties: DataFrame, dates: DataFrame) -> DataFrame:
    """One row per silver row: dense listing_sk by listing_id, three foreign keys, seven measures.

    Unmatched rows keep a NULL key. A NULL neighborhood matches a NULL
    neighborhood; NULL never matches in the property lookup.
    """
    loc = locations.select("location_sk", *[F.col(c).alias(f"_l_{c}") for c in LOCATION_COLUMNS])
    prop = properties.select("property_sk", *[F.col(c).alias(f"_p_{c}") for c in PROPERTY_COLUMNS])
    # The date dimension has one row per distinct listing date; its size is not
    # bounded by the parser, so adaptive execution picks the join from its runtime size.
    date = dates.select("date_sk", F.col("full_date").alias("_d_full_date"))
    joined = (
        silver.join(loc, (F.col("country") == F.col("_l_country")) & (F.col("city") == F.col("_l_city"))
                    & F.col("neighborhood").eqNullSafe(F.col("_l_neighborhood")), "left")
        .join(prop, [F.col(c) == F.col(f"_p_{c}") for c in PROPERTY_COLUMNS], "left")
        .join(date, F.col("listing_date") == F.col("_d_full_date"), "left")
    )
    columns = [*FACT_COLUMNS, *[c for c in ["condition"] if c in silver.columns]]
    # Keys stand in for the text by now, so little is sorted and stored to number the rows.
    return dense_keys(joined.select(*columns[1:]), "listing_sk", [F.col("listing_id").asc()]).select(*columns)


def listing_star(fact: DataFrame, locations: DataFrame, properties: DataFrame, dates: DataFrame) -> DataFrame:
    """Every fact row with its dimension attributes; NULL or unmatched keys give NULL attributes."""
    star = (fact.join(locations, "location_sk", "left")
            .join(properties, "property_sk", "left")
            .join(dates, "date_sk", "left"))
    return star.select(
        "listing_id", *LOCATION_COLUMNS, "property_type", "heating_type", "energy_rating", "parking",
        "full_date", "year", "quarter", "month", "month_name", *MEASURES,
        *[c for c in ["condition"] if c in fact.columns],
    )


def star_of_silver(silver: DataFrame) -> DataFrame:
    """The rows of `listing_star` straight from silver, for reports: they read no key, so none is made or joined.

    As through the keys, a place is known only with country and city, and a
    property only with all its four attributes.
    """
    def known(columns: list[str], needed: list[str]) -> list[Column]:
        there = reduce(and_, [F.col(c).isNotNull() for c in needed])
        return [F.when(there, F.col(c)).alias(c) for c in columns]

    return silver.withColumnRenamed("listing_date", "full_date").select(
        "listing_id", *known(LOCATION_COLUMNS, DIMENSIONS["dim_location"].required), *known(PROPERTY_COLUMNS, PROPERTY_COLUMNS),
        "full_date", *calendar(), *MEASURES, *[c for c in ["condition"] if c in silver.columns])


def dimension_members(gold: dict) -> DataFrame:
    """All members of extended dimensions in one table: their attributes as text, key and status."""
    parts = [gold[name].select(F.lit(name).alias("table_name"), F.array(*[F.col(c).cast("string") for c in spec.attributes]).alias("member"),
                               F.col(spec.key).alias("sk"), "status") for name, spec in DIMENSIONS.items()]
    return reduce(DataFrame.unionByName, parts)


def fact_of(silver: DataFrame) -> Callable[[dict], DataFrame]:
    """The fact as a function of the written dimensions."""
    return lambda gold: fact_listings(silver, *[gold[name] for name in DIMENSIONS])


def gold_frames(silver: DataFrame) -> dict:
    """The four gold tables as DataFrames built from the same silver."""
    dimensions = {name: dimension(silver, name) for name in DIMENSIONS}
    return {**dimensions, "fact_listings": fact_listings(silver, *dimensions.values())}
