"""Column statistics used to fill gaps: exact medians, modes and top values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.operators.quantiles import exact_quantiles
from domus.schema import MEDIAN_COLUMNS, MODE_COLUMNS


def unpivot_values(df: DataFrame, columns, as_type: str, keep=()) -> DataFrame:
    """One row per input row and listed column: (keep..., column_name, value)."""
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast(as_type).alias("value"))
                      for c in columns])
    return df.select(*keep, F.inline(pairs))


def column_medians_long(latest: DataFrame, columns=MEDIAN_COLUMNS) -> DataFrame:
    """(column_name, median) for every column that has a value."""
    long = unpivot_values(latest, columns, "double")
    return exact_quantiles(long, "value", [0.5], ["column_name"]).select("column_name", F.col("value").alias("median"))


def column_medians(latest: DataFrame, columns=MEDIAN_COLUMNS) -> DataFrame:
    """One row with the exact median of each column, NULL for a column without values."""
    med = column_medians_long(latest, columns)
    return med.groupBy().pivot("column_name", list(columns)).agg(F.first("median")).select(
        *[F.col(c).cast("double").alias(c) for c in columns])


def top_by_frequency(latest: DataFrame, columns=MODE_COLUMNS, k: int = 5) -> DataFrame:
    """The k most frequent values of each column, NULLs dropped.

    Values are compared as text, which orders strings by code point, 'false'
    before 'true' and yyyy-MM-dd dates by time. Counting is a partial
    aggregation; row_number() <= k plans as a partial WindowGroupLimit.
    Returns (column_name, freq_rank, value, listings).
    """
    counted = (unpivot_values(latest, columns, "string")
               .where(F.col("value").isNotNull())
               .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("listings")))
    w = Window.partitionBy("column_name").orderBy(F.col("listings").desc(), F.col("value").asc())
    return (counted.withColumn("freq_rank", F.row_number().over(w).cast("long"))
            .where(F.col("freq_rank") <= k)
            .select("column_name", "freq_rank", "value", "listings"))


def column_modes(latest: DataFrame, columns=MODE_COLUMNS) -> DataFrame:
    """One row with the most frequent value of each column; ties go to the smallest."""
    types = dict(latest.dtypes)
    top = top_by_frequency(latest, columns, k=1)
    wide = top.groupBy().pivot("column_name", list(columns)).agg(F.first("value"))
    return wide.select(*[F.col(c).cast(types[c]).alias(c) for c in columns])


def value_counts(rows: DataFrame) -> DataFrame:
    """How often each value occurs in each column that has gaps to fill: (column_name, number, text, n).

    Values of median columns stand in `number`, those of mode columns in `text`;
    NULLs are left out. Counts of two sets of rows add up, so a stored table of
    them follows the listings by adding new rows and subtracting replaced ones.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number"), F.lit(None).cast("string").alias("text"))
                        for c in MEDIAN_COLUMNS],
                      *[F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("double").alias("number"), F.col(c).cast("string").alias("text"))
                        for c in MODE_COLUMNS])
    return (rows.select(F.inline(entries)).where(F.col("number").isNotNull() | F.col("text").isNotNull())
            .groupBy("column_name", "number", "text").agg(F.count(F.lit(1)).alias("n")))


def medians_and_modes(counts: DataFrame) -> dict:
    """Column -> median or mode (as text) by `value_counts`, None for a column without values. Give stored counts: they are read twice."""
    medians = exact_quantiles(counts.where(F.col("number").isNotNull()), "number", [0.5], ["column_name"], weight_col="n")
    modes = counts.where(F.col("text").isNotNull()).groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("order"), "text"))["text"].alias("value"))
    found = {row["column_name"]: row["value"] for part in (medians, modes) for row in part.select("column_name", "value").collect()}
    return {c: found.get(c) for c in (*MEDIAN_COLUMNS, *MODE_COLUMNS)}
