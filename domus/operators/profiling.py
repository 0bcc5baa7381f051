"""Profiles of the raw table before cleaning: shape, types, NULLs, statistics, histograms.

Raw columns are text, so numeric profiles take the values whose trimmed text
is a plain number. Each profile is a few aggregations over one scan; columns
are unpivoted into rows so one grouped aggregate serves all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.functions.numbers import is_number, is_whole_number, to_double
from domus.functions.text import row_digest
from domus.operators.quantiles import exact_quantiles
from domus.operators.stretches import count_copies
from domus.schema import PROFILE_CATEGORICAL, PROFILE_HISTOGRAM, PROFILE_NUMERIC

HISTOGRAM_BINS = 30


def profile_shape(raw: DataFrame) -> DataFrame:
    return raw.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(raw.columns)).cast("long").alias("column_count"))


def profile_columns(raw: DataFrame) -> DataFrame:
    """Per column: position, non-NULL count and the narrowest type all its values fit."""
    aggs = []
    for i, c in enumerate(raw.columns):
        col = F.col(c)
        aggs += [F.count(col).alias(f"nn{i}"),
                 F.count_if(col.isNotNull() & ~is_number(col)).alias(f"txt{i}"),
                 F.count_if(col.isNotNull() & is_number(col) & ~is_whole_number(col)).alias(f"dbl{i}")]
    wide = raw.agg(*aggs)
    rows = []
    for i, c in enumerate(raw.columns):
        nn = F.col(f"nn{i}")
        kind = (F.when(nn == 0, "double").when(F.col(f"txt{i}") > 0, "string")
                .when(F.col(f"dbl{i}") > 0, "double").otherwise("bigint"))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).cast("long").alias("position"),
                             nn.cast("long").alias("non_null"), kind.alias("inferred_type")))
    return wide.select(F.inline(F.array(*rows)))


def profile_nulls(raw: DataFrame) -> DataFrame:
    wide = raw.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in raw.columns])
    return wide.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("nulls"))
                                          for c in raw.columns])))


def numeric_values(raw: DataFrame, columns) -> DataFrame:
    """(column_name, value) for every raw value that is a plain number."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), to_double(F.col(c)).alias("value")) for c in columns])
    return raw.select(F.inline(pairs)).where(F.col("value").isNotNull())


def profile_describe(raw: DataFrame, columns=PROFILE_NUMERIC) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    long = numeric_values(raw, columns)
    base = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("value_count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"), F.max("value").alias("max"))
    quart = (exact_quantiles(long, "value", [0.25, 0.5, 0.75], ["column_name"])
             .groupBy("column_name").pivot("q_index", [0, 1, 2]).agg(F.first("value")))
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(base, "column_name", "left").join(quart, "column_name", "left")
            .select("column_name", F.coalesce("value_count", F.lit(0)).cast("long").alias("value_count"), "mean",
                    F.when(F.col("value_count") >= 2, F.col("std")).alias("std"), "min",
                    F.col("0").alias("p25"), F.col("1").alias("p50"), F.col("2").alias("p75"), "max"))


def profile_histogram(raw: DataFrame, columns=PROFILE_HISTOGRAM, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Equal-width bins from min to max per column; empty bins are listed with 0."""
    long = numeric_values(raw, columns)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("mn"), F.max("value").alias("mx")).select(
        "column_name",
        F.when(F.col("mn") == F.col("mx"), F.col("mn") - 0.5).otherwise(F.col("mn")).alias("lo"),
        F.when(F.col("mn") == F.col("mx"), F.col("mx") + 0.5).otherwise(F.col("mx")).alias("hi"))
    # One row per profiled column: a bounded broadcast.
    binned = long.join(F.broadcast(ranges), "column_name").select(
        "column_name",
        F.least(F.floor((F.col("value") - F.col("lo")) * bins / (F.col("hi") - F.col("lo"))),
                F.lit(bins - 1)).cast("long").alias("bin"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    grid = ranges.select("column_name", "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    width = (F.col("hi") - F.col("lo")) / bins
    return (grid.withColumn("bin", F.col("bin").cast("long")).join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", (F.col("lo") + F.col("bin") * width).alias("bin_start"),
                    (F.col("lo") + (F.col("bin") + 1) * width).alias("bin_end"),
                    F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count")))


def profile_frequencies(raw: DataFrame, columns=PROFILE_CATEGORICAL) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    return (raw.select(F.inline(pairs)).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")))


def profile_skewness(raw: DataFrame, columns=PROFILE_HISTOGRAM) -> DataFrame:
    """Bias-corrected sample skewness: sqrt(n(n-1))/(n-2) times Spark's population skewness."""
    long = numeric_values(raw, columns)
    m = long.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"), F.skewness("value").alias("g1"),
                                        F.min("value").alias("mn"), F.max("value").alias("mx"))
    n = F.col("n").cast("double")
    adjusted = F.sqrt(n * (n - 1)) / (n - 2) * F.col("g1")
    skew = F.when(F.col("n") < 3, F.lit(None)).when(F.col("mn") == F.col("mx"), F.lit(0.0)).otherwise(adjusted)
    names = long.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return names.join(m, "column_name", "left").select("column_name", skew.cast("double").alias("skewness"))


def profile_duplicates(raw: DataFrame) -> DataFrame:
    """Rows identical in every column (NULL equal to NULL) that occur at least twice."""
    high, low = row_digest(raw.columns)
    rows = raw.select(high.alias("_high"), low.alias("_low"), F.lit(1).cast("long").alias("copies"), *raw.columns)
    fewer = rows.mapInArrow(count_copies(["_high", "_low"], "copies"), rows.schema)
    # The digest only deals the rows out: they are compared by their text.
    return fewer.drop("_low").repartition("_high").groupBy("_high", *raw.columns).agg(F.sum("copies").alias("copies")).where(
        "copies > 1").drop("_high")


def preview(raw: DataFrame, n: int = 5) -> DataFrame:
    """The n smallest rows by all columns in table order, NULL last: a top-k, not a full sort."""
    return raw.orderBy(*[F.col(c).asc_nulls_last() for c in raw.columns]).limit(n)
