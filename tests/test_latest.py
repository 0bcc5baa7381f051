import datetime as dt
import itertools

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from domus.operators.cleaning import clean_listings
from domus.operators.latest import drop_older, latest_per_listing, listing_order
from domus.schema import ATTRIBUTES, RAW_SCHEMA


def _raw(spark):
    """Few ids, loads and values, so that most rows are tied with others."""
    rows = []
    for i, (load, city, rooms, parking) in enumerate(itertools.product(
            ["2026-07-01 00:00:00", "2026-07-02 00:00:00", "no date"], ["Lyon", None, "Évian", "Zürich"], ["2", None, "11"], ["yes", "no", None])):
        for listing in {7, i % 5, 20 + i % 40}:
            row = dict.fromkeys(RAW_SCHEMA.fieldNames()) | {"listing_id": str(listing), "city": city, "num_rooms": rooms, "parking": parking,
                                                            "condition": ["good", "new"][i % 2], "_loaded_at": load}
            if load != "no date" or listing % 3 == 0:
                rows.append(tuple(row.values()))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def test_latest_rows_follow_the_order_of_ties(spark):
    clean = clean_listings(_raw(spark), keep_condition=True)
    first = F.row_number().over(Window.partitionBy("listing_id").orderBy(*listing_order(clean.columns)))
    want = sorted(map(str, clean.withColumn("n", first).where("n = 1").drop("n").collect()))
    assert sorted(map(str, latest_per_listing(clean).collect())) == want
    kept = pa.Table.from_batches(drop_older("listing_id", [*ATTRIBUTES, "condition"])(iter(clean.toArrow().to_batches())))
    assert sorted(map(str, spark.createDataFrame(kept).select(*clean.columns).collect())) == want


def test_older_rows_go_within_a_stretch():
    days = [dt.datetime(2026, 7, d) for d in (1, 3, 2, 4, 5)]
    batches = pa.table({"listing_id": [1, 1, 1, 1, 2], "price": [1.0, 2.0, 3.0, 4.0, 5.0], "bronze_loaded_at": days}).to_batches(max_chunksize=1)
    left = pa.Table.from_batches(drop_older("listing_id", ["price"], stretch=3)(iter(batches)))
    assert sorted(left["price"].to_pylist()) == [2.0, 4.0, 5.0]


def test_rows_are_dealt_out_before_they_are_sorted(spark):
    plan = latest_per_listing(clean_listings(_raw(spark)))._jdf.queryExecution().executedPlan().toString()
    assert "Sort [" in plan.split("Exchange")[0]
    assert "Sort [" not in plan.split("Exchange")[-1]
