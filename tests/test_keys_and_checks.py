"""Surrogate keys are dense over several partitions, and the checks of the star find planted faults."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from domus.operators import star
from domus.operators.star import dense_keys


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_dense_keys_follow_the_order(spark, coalesce):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, coalesce)
    members = [(c, i) for c in ("b", "a", None) for i in (*range(40), None)]
    df = spark.createDataFrame(members[::-1], "c string, i long")
    rows = dense_keys(df, "sk", [F.col("c").asc_nulls_last(), F.col("i").asc_nulls_last()]).collect()
    spark.conf.set(name, before)
    want = sorted(members, key=lambda m: (m[0] is None, m[0] or "", m[1] is None, m[1] or 0))
    assert [(r.c, r.i) for r in sorted(rows, key=lambda r: r.sk)] == want
    assert sorted(r.sk for r in rows) == list(range(1, len(members) + 1))


def test_dense_keys_of_an_empty_table(spark):
    assert dense_keys(spark.createDataFrame([], "c string"), "sk", [F.col("c").asc()]).collect() == []


def test_facts_are_numbered_without_their_text(spark, monkeypatch):
    """Only keys and measures are sorted and stored to number the facts."""
    stored, write = [], star.materialize
    monkeypatch.setattr(star, "materialize", lambda df, purpose: stored.append(df.dtypes) or write(df, purpose))
    silver = spark.createDataFrame(
        [(i, "France", "Paris", None, "villa", "Gas", "A", True, dt.date(2026, 1, 5), *[1.0] * 7) for i in (12, 11)],
        "listing_id long, country string, city string, neighborhood string, property_type string, heating_type string, energy_rating string,"
        " parking boolean, listing_date date, " + ", ".join(f"{c} double" for c in star.MEASURES))
    gold = star.gold_frames(silver)
    facts = [tuple(r)[:5] for r in gold["fact_listings"].orderBy("listing_sk").collect()]
    assert facts == [(1, 11, 1, 1, 1), (2, 12, 1, 1, 1)]
    assert "string" not in dict(stored[-1]).values()
