"""The price model: estimates for every listing without a price, and better held-out accuracy than the median."""

import datetime as dt
import random

from domus.operators import price_model
from domus.operators.silver import DEFAULT_AS_OF, latest_listings
from domus.sources.tables import read_raw

SCHEMA = ("listing_id long, property_type string, country string, city string, neighborhood string, "
          "surface_m2 double, num_rooms long, num_bathrooms long, floor long, year_built long, price double, "
          "listing_date date, heating_type string, parking boolean, energy_rating string, "
          "bronze_loaded_at timestamp_ntz")
PER_M2 = {"apartment": 3000.0, "villa": 6000.0, "studio": 4000.0}
CITY = {"Paris": 1.5, "Lyon": 1.0, "Lille": 0.8}


def _latest_rows():
    """Made-up cleaned listings whose price follows surface, type and city, with a few odd rows."""
    rng = random.Random(3)
    rows, truth = [], {}
    stamp = dt.datetime(2026, 7, 1)
    for i in range(1, 601):
        kind = rng.choice(sorted(PER_M2))
        city = rng.choice(sorted(CITY))
        surface = round(rng.uniform(20, 300), 1)
        price = PER_M2[kind] * CITY[city] * surface * rng.uniform(0.97, 1.03)
        truth[i] = price
        known = price if i % 10 else None
        rows.append((i, kind, "France", city, "centre", surface, 3, 1, 2, 1990, known, dt.date(2025, 1, 1),
                     "Gas", True, "C", stamp))
    # Odd rows: no price and unknown attributes; a zero price that the model must not learn from.
    rows.append((1001, None, None, None, None, None, None, None, None, None, None, None, None, None, None, stamp))
    rows.append((1002, "villa", "France", "Paris", "centre", -5.0, 2, 1, 0, 1990, None, None, None, None, None, stamp))
    rows.append((1003, "studio", "France", "Lyon", "centre", 30.0, 1, 1, 0, 1990, 0.0, None, None, None, None, stamp))
    return rows, truth


def test_every_missing_price_gets_a_close_estimate(spark):
    rows, truth = _latest_rows()
    latest = spark.createDataFrame(rows, SCHEMA)
    got = {r.listing_id: r for r in price_model.missing_price_estimates(latest, DEFAULT_AS_OF, 123.0).collect()}
    want_ids = {r[0] for r in rows if r[10] is None}
    assert set(got) == want_ids
    assert all(r.estimated_price is not None and r.estimated_price > 0 for r in got.values())
    assert all(r.median_price == 123.0 for r in got.values())
    for i, r in got.items():
        if i in truth:
            assert abs(r.estimated_price - truth[i]) / truth[i] < 0.1, (i, r.estimated_price, truth[i])


def test_fill_price_keeps_every_row_and_flags_the_filled_ones(spark):
    rows, _ = _latest_rows()
    latest = spark.createDataFrame(rows, SCHEMA)
    filled = price_model.fill_price(latest, DEFAULT_AS_OF)
    assert filled.columns == latest.columns + ["price_estimated"]
    out = {r.listing_id: r for r in filled.collect()}
    assert len(out) == len(rows)
    for r in rows:
        f = out[r[0]]
        if r[10] is None:
            assert f.price_estimated and f.price > 0
        else:
            assert not f.price_estimated and f.price == r[10]


def test_model_beats_the_median_on_held_out_listings(spark, sf_mid):
    latest = latest_listings(read_raw(spark, sf_mid)).checkpoint(eager=True)
    r = price_model.held_out_errors(latest, DEFAULT_AS_OF).first()
    assert r.held_out_listings > 0
    assert r.model_error < r.median_error

