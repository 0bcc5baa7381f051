"""Report queries over the star: headline figures, breakdowns, histograms and trends.

Every query is one grouped aggregation with map-side partial aggregation.
Shares divide by the total row count, taken from the grouped result with a
window over it, which is one row per group and never the raw rows. The columns
in `within` split the star first, so that one pass fills the same report for
many sets of listings.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.operators.quantiles import exact_quantiles

#: Lower ends of the price bands; the last band is open.
PRICE_BANDS = (0.0, 100000.0, 250000.0, 500000.0, 1000000.0)


def _rows():
    return F.count(F.lit(1))


def market_kpis(star: DataFrame, within=()) -> DataFrame:
    return star.groupBy(*within).agg(_rows().alias("listings"), F.avg("price").alias("avg_price"),
                                     F.avg("surface_m2").alias("avg_surface_m2"))


def breakdown(star: DataFrame, column: str, within=()) -> DataFrame:
    """(column, listings, share) with NULL as its own group."""
    counted = star.groupBy(*within, column).agg(_rows().alias("listings"))
    total = F.sum("listings").over(Window.partitionBy(*within))
    return counted.select(*within, column, "listings", (F.col("listings") / total).alias("share"))


def listings_by_country(star: DataFrame, within=()) -> DataFrame:
    return breakdown(star, "country", within)


def listings_by_type(star: DataFrame, within=()) -> DataFrame:
    return breakdown(star, "property_type", within)


def energy_rating_mix(star: DataFrame, within=()) -> DataFrame:
    return breakdown(star, "energy_rating", within)


def avg_price_by_country(star: DataFrame, within=()) -> DataFrame:
    return star.groupBy(*within, "country").agg(_rows().alias("listings"), F.avg("price").alias("avg_price"))


def avg_price_by_city(star: DataFrame, within=()) -> DataFrame:
    return star.groupBy(*within, "country", "city").agg(_rows().alias("listings"), F.avg("price").alias("avg_price"))


def avg_age_by_country(star: DataFrame, within=()) -> DataFrame:
    return star.groupBy(*within, "country").agg(_rows().alias("listings"), F.avg("property_age").alias("avg_age"))


def city_summary(star: DataFrame, within=()) -> DataFrame:
    return star.groupBy(*within, "country", "city").agg(
        _rows().alias("listings"), F.avg("price").alias("avg_price"), F.avg("surface_m2").alias("avg_surface_m2"),
        F.avg("price_per_m2").alias("avg_price_per_m2"))


def median_price_per_m2_by_type(star: DataFrame, within=()) -> DataFrame:
    return _with_median(star, "price_per_m2", [*within, "property_type"])


def _with_median(star: DataFrame, column: str, keys: list[str]) -> DataFrame:
    """(keys..., listings, median_<column>), with NULL keys as values of their own."""
    counts = star.groupBy(*keys).agg(_rows().alias("listings"))
    medians = exact_quantiles(star, column, [0.5], keys)
    same = reduce(and_, [counts[k].eqNullSafe(medians[k]) for k in keys])
    return counts.join(medians, same, "left").select(
        *[counts[k] for k in keys], "listings", F.col("value").alias(f"median_{column}"))


def price_trend_by_city(star: DataFrame) -> DataFrame:
    """Monthly median price per m2 of each city; cities of one name in two countries stay apart."""
    return _with_median(star, "price_per_m2", ["country", "city", "year", "month"])


def price_band_mix(star: DataFrame, starts=PRICE_BANDS) -> DataFrame:
    """Listings and share of each country's priced listings per price band, empty bands included."""
    price = F.col("price")
    counts = [F.count_if((price >= low) & (price < high)).alias(f"n{i}")
              for i, (low, high) in enumerate(zip(starts, [*starts[1:], float("inf")]))]
    bands = F.array(*[F.struct(F.lit(low).alias("band_start"), F.col(f"n{i}").alias("listings"),
                               F.try_divide(f"n{i}", "priced").alias("share")) for i, low in enumerate(starts)])
    return star.groupBy("country").agg(F.count("price").alias("priced"), *counts).select("country", F.inline(bands))


def histogram(star: DataFrame, column: str, width: float, group_cols=()) -> DataFrame:
    """(group..., bin_start, listings) for non-empty bins of floor(x / width) * width."""
    return (star.where(F.col(column).isNotNull())
            .groupBy(*group_cols, (F.floor(F.col(column) / width) * width).cast("double").alias("bin_start"))
            .agg(_rows().alias("listings")))


def price_distribution(star: DataFrame, within=(), width: float = 100000.0) -> DataFrame:
    return histogram(star, "price", width, within)


def surface_distribution_by_type(star: DataFrame, within=(), width: float = 25.0) -> DataFrame:
    return histogram(star, "surface_m2", width, [*within, "property_type"])


def price_trend(star: DataFrame, within=()) -> DataFrame:
    return star.groupBy(*within, "year", "quarter", "month").agg(_rows().alias("listings"), F.avg("price").alias("avg_price"))


def price_trend_by_country(star: DataFrame) -> DataFrame:
    return star.groupBy("country", "year", "month").agg(_rows().alias("listings"), F.avg("price").alias("avg_price"))


def parking_share(star: DataFrame, within=()) -> DataFrame:
    with_parking = F.count_if(F.col("parking"))
    known = F.count("parking")
    return star.groupBy(*within).agg(_rows().alias("listings"), with_parking.alias("with_parking"), known.alias("known"),
                                     F.when(known > 0, with_parking / known).alias("share"))


def selection_filter(selection: dict):
    """A predicate over star rows for one saved selection.

    A NULL list or bound keeps everything; an empty list keeps nothing; a
    NULL attribute fails any non-NULL filter. Comparison is exact.
    """
    cond = F.lit(True)
    for column, key in [("country", "countries"), ("property_type", "property_types"), ("condition", "conditions")]:
        values = selection.get(key)
        if values is not None:
            cond = cond & (F.col(column).isin(list(values)) if values else F.lit(False))
    if selection.get("price_min") is not None:
        cond = cond & (F.col("price") >= F.lit(float(selection["price_min"])))
    if selection.get("price_max") is not None:
        cond = cond & (F.col("price") <= F.lit(float(selection["price_max"])))
    return cond


def report_filters(star: DataFrame, selections: DataFrame) -> DataFrame:
    """Headline figures of the star under each saved selection, in one pass.

    Each selection becomes one conditional aggregate, so the star is scanned
    once however many selections there are. The selections table is a small
    fixed list of saved filters read to the driver to build the predicates.
    """
    sel = [r.asDict() for r in selections.collect()]
    aggs = []
    for s in sel:
        keep = selection_filter(s)
        i = s["selection_id"]
        aggs += [F.count_if(keep).alias(f"n_{i}"),
                 F.avg(F.when(keep, F.col("price"))).alias(f"p_{i}"),
                 F.avg(F.when(keep, F.col("surface_m2"))).alias(f"s_{i}")]
    if not sel:
        return selections.select("selection_id", F.lit(0).cast("long").alias("listings"),
                                 F.lit(None).cast("double").alias("avg_price"),
                                 F.lit(None).cast("double").alias("avg_surface_m2"))
    wide = star.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(s["selection_id"]).cast("long").alias("selection_id"),
                              F.col(f"n_{s['selection_id']}").cast("long").alias("listings"),
                              F.col(f"p_{s['selection_id']}").alias("avg_price"),
                              F.col(f"s_{s['selection_id']}").alias("avg_surface_m2")) for s in sel])
    return wide.select(F.inline(rows))


#: The figures that each report page shows, with the key columns of each.
PAGES = {
    "overview": [(market_kpis, []), (listings_by_country, ["country"]), (listings_by_type, ["property_type"])],
    "prices": [
        (avg_price_by_country, ["country"]), (avg_price_by_city, ["country", "city"]),
        (median_price_per_m2_by_type, ["property_type"]), (price_distribution, ["bin_start"]),
        (price_trend, ["year", "quarter", "month"])],
    "properties": [
        (surface_distribution_by_type, ["property_type", "bin_start"]), (energy_rating_mix, ["energy_rating"]),
        (avg_age_by_country, ["country"]), (parking_share, []), (city_summary, ["country", "city"])],
}


def _long(figure: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """One row for each measure of a figure: (selection_id, figure, members, measure, value)."""
    types = dict(figure.dtypes)
    members = [F.col(k).cast("long").cast("string") if types[k] == "double" else F.col(k).cast("string") for k in keys]
    measures = [F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                for c in figure.columns if c not in ("selection_id", *keys)]
    return figure.select("selection_id", F.lit(name).alias("figure"), F.array(*members).cast("array<string>").alias("members"),
                         F.inline(F.array(*measures)))


def report_pages(star: DataFrame, selections: DataFrame) -> DataFrame:
    """Every figure of each saved selection's page, over the listings that the selection keeps.

    A listing counts once for each selection that keeps it, so each figure is
    filled for all selections of its page in one aggregation. The saved
    selections are a small fixed list, read to the driver for their predicates.
    Give a stored star: it is read once for each figure.
    """
    saved = [row.asDict() for row in selections.collect()]
    pages = []
    for page, figures in PAGES.items():
        own = [s for s in saved if s["page"] == page]
        if not own:
            continue
        keeping = F.array_compact(F.array(*[F.when(selection_filter(s), F.lit(s["selection_id"]).cast("long")) for s in own]))
        kept = star.select("*", F.explode(keeping).alias("selection_id"))
        for figure, keys in figures:
            filled = figure(kept, within=["selection_id"])
            if not keys:
                # Headline figures also stand where nothing is kept.
                counts = [c for c, kind in filled.dtypes if kind == "bigint" and c != "selection_id"]
                ids = selections.where(F.col("page") == page).select(F.col("selection_id").cast("long"))
                filled = ids.join(filled, "selection_id", "left").fillna(0, counts)
            pages.append(_long(filled, figure.__name__, keys))
    if not pages:
        return star.sparkSession.createDataFrame(
            [], "selection_id long, figure string, members array<string>, measure string, value double")
    return reduce(DataFrame.unionByName, pages)
