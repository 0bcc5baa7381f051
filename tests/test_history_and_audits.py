"""Histories and audits of a few invented raw rows, with the results written out by hand."""

import datetime as dt

import pytest

from domus.operators import audits, history
from domus.operators.cleaning import clean_listings
from domus.operators.silver import fill_statistics, latest_listings
from domus.plans.merge import merge_current
from domus.plans.warehouse import Warehouse
from domus.schema import RAW_SCHEMA


def row(listing, day, price, parking="yes", floor="1"):
    return (listing, "villa", "Spain", "Madrid", "centre", "100", "3", "1", floor, "2000", price, "2020-01-01", "good", "gas", parking, "A",
            f"2026-0{day} 00:00:00")


# Listing 1 changes its price and back, listing 2 never changes, listing 3 comes in July; parking and one floor can't be read.
ROWS = [row("1", "6-01", "100000"), row("1", "6-02", "100000", "YES"), row("1", "6-03", "150000"), row("1", "7-02", "100000"),
        row("2", "6-01", "200000", "maybe"), row("2", "6-03", "200000", "maybe"), row("3", "7-02", None, "n", "ground")]


def stamp(month, day):
    return dt.datetime(2026, month, day)


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, RAW_SCHEMA)


def test_versions_and_prices(raw):
    clean = clean_listings(raw)
    versions = {(r.listing_id, r.valid_from, r.valid_to, r.is_current, r.price) for r in history.listing_versions(clean).collect()}
    assert versions == {
        (1, stamp(6, 1), stamp(6, 3), False, 1e5), (1, stamp(6, 3), stamp(7, 2), False, 1.5e5), (1, stamp(7, 2), None, True, 1e5),
        (2, stamp(6, 1), None, True, 2e5), (3, stamp(7, 2), None, True, None)}
    prices = history.listing_price_history(clean)
    assert {tuple(r) for r in prices.collect()} == {(i, start, end, price) for i, start, end, _, price in versions if price}
    assert [tuple(r) for r in history.price_change_events(prices).collect()] == [(1, 1e5, 1e5, 2, 0.0)]


def test_latest_rows_take_one_shuffle(raw):
    plan = latest_listings(raw)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("WindowGroupLimit") == 1
    # Older rows go before the shuffle too.
    assert plan.split("Exchange hashpartitioning")[1].count("MapInArrow") == 1


def test_silver_changes(raw):
    """Before July listing 1 costs 150000 and listing 3 is not there; with it the most frequent parking, which fills listing 2, becomes "no"."""
    assert {tuple(r) for r in history.silver_changes(raw, "2026-07-01 00:00:00").collect()} == {(1, "changed"), (2, "changed"), (3, "added")}


def test_audits(raw):
    rejected = {r.column_name: (r.present, r.rejected) for r in audits.rejected_values(raw).collect()}
    assert rejected["parking"] == (7, 2) and rejected["floor"] == (7, 1) and rejected["price"] == (6, 0)
    mapped = {(r.raw_value, r.clean_value, r.row_count) for r in audits.value_mapping_audit(raw).where("column_name = 'parking'").collect()}
    assert mapped == {("yes", "true", 3), ("YES", "true", 1), ("maybe", None, 2), ("n", "false", 1)}
    latest = latest_listings(raw)
    filled = {r.column_name: (r.filled_rows, r.fill_value) for r in audits.imputation_audit(latest, fill_statistics(latest)).collect()}
    assert (filled["price"], filled["parking"], filled["city"]) == ((1, "150000.0"), (1, "false"), (0, "Madrid"))


def test_merge_keeps_the_newest(spark, raw):
    path = Warehouse.fresh(spark, "merge-test").path("silver", "merged")
    new = spark.createDataFrame([row("1", "6-30", "1000000"), row("2", "7-03", "300000"), row("4", "7-03", "400000")], RAW_SCHEMA)
    merged = merge_current(spark, latest_listings(raw), clean_listings(new), path)
    assert {(r.listing_id, r.price) for r in merged.collect()} == {(1, 1e5), (2, 3e5), (3, None), (4, 4e5)}
