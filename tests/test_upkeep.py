"""What is kept up to date by each load equals a build over all rows, and keys last."""

from compare import canon, same_rows
from fixtures import golden_raw, golden_rows
from pyspark.sql import functions as F

from domus.operators.silver import silver_frame
from domus.plans import refresh, upkeep
from domus.plans.warehouse import Warehouse
from domus.schema import RAW_SCHEMA

# Invented rows of a later load: listing 1 loses its price, listing 7 is new, listing 6 comes with an older stamp, and one has no id.
LATER = [
    ("1", "Apartment", "France", "Paris", "centre", "55", "2", "1", "3", "1990", None, "2019-01-16", "good", "gas", "yes", "c", "2026-07-03 00:00:00"),
    ("7", "villa", "Spain", "Bilbao", None, "300", "6", "3", "0", "1950", "900000", "2026-07-01", "good", "coal", "no", "F", "2026-07-03 00:00:00"),
    ("6", "house", "Italy", "Rome", "suburb", "90", "4", "2", "2", "2001", "100000", None, "good", "gas", None, "a", "2026-06-01 00:00:00"),
    ("abc", "house", "Italy", "Rome", "suburb", "80", "3", "1", "1", "2000", "90000", "2020-01-01", "good", "gas", "no", "D", "2026-07-03 00:00:00"),
]


def rows(frame):
    return canon([tuple(r) for r in frame.collect()])


def test_updated_silver_equals_a_rebuild(spark):
    warehouse = Warehouse.fresh(spark, "upkeep-test")
    old, new = golden_raw(spark), spark.createDataFrame(LATER, RAW_SCHEMA)
    assert same_rows(rows(upkeep.start_silver(old, warehouse)), rows(silver_frame(old)))
    want = rows(silver_frame(old.unionByName(new)))
    assert same_rows(rows(upkeep.update_silver(new, warehouse)), want)
    assert same_rows(rows(upkeep.update_silver(new, warehouse)), want)
    assert same_rows(rows(upkeep.update_silver(new.where("listing_id = 'abc'"), warehouse)), want)


def test_keys_last_over_two_loads(spark):
    warehouse = Warehouse.fresh(spark, "keys-test")
    raw = spark.createDataFrame(golden_rows(), RAW_SCHEMA)
    keys = []
    for load in ([], LATER[1:2], LATER[:1]):
        raw = raw.unionByName(spark.createDataFrame(load, RAW_SCHEMA))
        gold = refresh.extend_gold(silver_frame(raw), warehouse)
        keys.append({(r["country"], r["city"], r["neighborhood"]): (r["location_sk"], r["status"]) for r in gold["dim_location"].collect()})
        assert gold["fact_listings"].where(F.col("location_sk").isNull()).count() == 0
    first, second, third = keys
    assert {sk for sk, _ in first.values()} == set(range(1, len(first) + 1))
    for before, after in zip(keys, keys[1:]):
        assert {member: after[member][0] for member in before} == {member: sk for member, (sk, _) in before.items()}
    new = [entry for member, entry in second.items() if member not in first]
    assert new == [(len(first) + 1, "new")] and len(third) == len(second)


def test_a_column_without_values_keeps_its_rows(spark):
    """No neighborhood at all: silver and gold stand, and the stored checks tell."""
    warehouse = Warehouse.fresh(spark, "gaps-test")
    raw = golden_raw(spark).withColumn("neighborhood", F.lit(None).cast("string"))
    silver = refresh.build_silver(raw, warehouse)
    gold = refresh.build_gold(silver, warehouse)
    assert silver.count() == gold["fact_listings"].where("location_sk IS NOT NULL").count() == 6
    failed = warehouse.read("checks", "silver").where("failures > 0").collect()
    assert [(r["column_name"], r["failures"]) for r in failed] == [("neighborhood", 6)]


def test_no_intermediate_tables_are_left(spark):
    """All that a build leaves lies in its warehouse."""
    import os
    from domus.session import checkpoint_root
    root = checkpoint_root(spark).removeprefix("file:")
    before = set(os.listdir(root))
    warehouse = Warehouse.fresh(spark, "tidy-test")
    refresh.build_gold(refresh.build_silver(golden_raw(spark), warehouse), warehouse)
    assert set(os.listdir(root)) - before == {os.path.basename(warehouse.root)}
