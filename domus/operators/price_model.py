"""Estimate missing asking prices with a regression model instead of one global median.

Silver fills a missing price with the median of all prices, which puts a
studio and a villa at the same value. This model learns the logarithm of the
price from the listing's other attributes (surface, rooms, bathrooms, floor,
age, parking, and the property type, country, city, heating and energy rating
as hashed categories) over every listing whose price is known, and predicts
the price of the listings where it is missing.

Everything is a Spark ML pipeline, so it runs in the JVM and scales with the
data: categories are hashed into a vector of fixed width, the numeric imputer
takes one aggregation pass, and the linear regression is fitted iteratively
with tree-aggregated gradients. No row, group or list of categories is
gathered on the driver; only the fitted coefficients are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, Imputer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.operators.stats import column_medians

CATEGORIES = ["property_type", "country", "city", "heating_type", "energy_rating"]
NUMBERS = ["log_surface", "num_rooms_in", "num_bathrooms_in", "floor_in", "age", "has_parking"]
LABEL = "log_price"
# L2 penalty on the standardised coefficients; keeps rare cities from fitting noise.
RIDGE = 0.01
# Width of the hashed category vector, however many cities there are.
CATEGORY_FEATURES = 1 << 14


def model_inputs(as_of_year: int) -> dict:
    """Derived model inputs: NULL categories become their own level, NULL numbers stay NULL for the imputer."""
    positive = lambda c: F.when(F.col(c) > 0, F.col(c).cast("double"))
    cols = {f"{c}_level": F.coalesce(F.col(c).cast("string"), F.lit("(missing)")) for c in CATEGORIES}
    cols["log_surface"] = F.log(positive("surface_m2"))
    for c in ["num_rooms", "num_bathrooms", "floor"]:
        cols[f"{c}_in"] = F.col(c).cast("double")
    cols["age"] = F.lit(float(as_of_year)) - F.col("year_built").cast("double")
    cols["has_parking"] = F.col("parking").cast("double")
    cols[LABEL] = F.log(positive("price"))
    return cols


def model_frame(latest: DataFrame, as_of_year: int) -> DataFrame:
    """The model's view of each cleaned listing: id, categories, surface, price and the derived inputs."""
    derived = model_inputs(as_of_year)
    return latest.select(
        "listing_id", *CATEGORIES,
        F.col("surface_m2").cast("double").alias("surface_m2"), F.col("price").cast("double").alias("price"),
        *[v.alias(k) for k, v in derived.items()],
    )


def price_pipeline() -> Pipeline:
    levels = [f"{c}_level" for c in CATEGORIES]
    filled = [f"{c}_f" for c in NUMBERS]
    return Pipeline(stages=[
        FeatureHasher(inputCols=levels, outputCol="categories", numFeatures=CATEGORY_FEATURES),
        Imputer(inputCols=NUMBERS, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=[*filled, "categories"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="log_estimate",
                         regParam=RIDGE, elasticNetParam=0.0, standardization=True, solver="l-bfgs"),
    ])


def fit_price_model(frame: DataFrame) -> PipelineModel:
    """Fit on the listings of `frame` (see `model_frame`) whose price is positive."""
    return price_pipeline().fit(frame.where(F.col(LABEL).isNotNull()))


def estimate(model: PipelineModel, frame: DataFrame) -> DataFrame:
    """`frame` with `estimated_price`, rounded to cents."""
    return model.transform(frame).withColumn("estimated_price", F.round(F.exp("log_estimate"), 2))


def missing_price_estimates(latest: DataFrame, as_of: dt.datetime, median_price) -> DataFrame:
    """One row per listing without a price: the model's estimate beside the global median fill.

    `latest` is one cleaned row per listing, before any imputation; it is read
    twice (fit, then predict), so the caller should pass a checkpointed frame.
    Where no listing has a price there is nothing to learn and estimates are NULL.
    """
    frame = model_frame(latest, as_of.year)
    missing = frame.where(F.col("price").isNull())
    if frame.where(F.col(LABEL).isNotNull()).isEmpty():
        estimated = missing.withColumn("estimated_price", F.lit(None).cast("double"))
    else:
        estimated = estimate(fit_price_model(frame), missing)
    return estimated.select(
        "listing_id", "property_type", "country", "city", "surface_m2", "estimated_price",
        F.lit(median_price).cast("double").alias("median_price"),
    )


def fill_price(latest: DataFrame, as_of: dt.datetime) -> DataFrame:
    """`latest` with each missing price replaced by the model's estimate, and a flag for the filled rows.

    The model scores every row in place, so filling needs no join back to the listings.
    """
    model = fit_price_model(model_frame(latest, as_of.year))
    derived = model_inputs(as_of.year)
    scored = estimate(model, latest.withColumns(derived))
    return scored.select(
        *[F.coalesce(F.col(c).cast("double"), F.col("estimated_price")).alias(c) if c == "price" else F.col(c)
          for c in latest.columns],
        (F.col("price").isNull() & F.col("estimated_price").isNotNull()).alias("price_estimated"),
    )


def held_out_errors(latest: DataFrame, as_of: dt.datetime, test_share: float = 0.2, seed: int = 7) -> DataFrame:
    """Held-out accuracy of the model against the global-median fill.

    Splits the listings with a known price by a hash of the id, fits on the
    rest, and reports for the held-out listings the median absolute
    percentage error of the model and of the training median.
    """
    frame = model_frame(latest, as_of.year).where(F.col(LABEL).isNotNull())
    bucket = F.abs(F.xxhash64(F.col("listing_id"), F.lit(seed))) % 1000
    held = bucket < int(test_share * 1000)
    train, test = frame.where(~held), frame.where(held)
    model = fit_price_model(train)
    median = column_medians(train, ["price"]).first()[0]
    err = lambda guess: F.abs(guess - F.col("price")) / F.col("price")
    errors = estimate(model, test).select(
        err(F.col("estimated_price")).alias("model_error"), err(F.lit(median)).alias("median_error"))
    return column_medians(errors, ["model_error", "median_error"]).select(
        F.lit(test.count()).cast("long").alias("held_out_listings"), "model_error", "median_error")
