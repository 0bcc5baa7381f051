import datetime as dt

from fixtures import golden_raw

from domus.operators.silver import silver_frame
from domus.operators.star import gold_frames
from domus.plans.refresh import star_from_gold
from domus.operators import reports

EXPECTED_SILVER = [
    (1, "apartment", "France", "Paris", "City Center", 50, 2, 1, 3, 1990, 150000, "2019-01-16", "Gas", True, "C", 3000, 36),
    (2, "villa", "Spain", "Madrid", "Suburbs", 1000, 7, 3, 0, 1800, 5000000, "2020-02-06", "Electric", True, "A", 5000, 226),
    (3, "studio", "France", "Madrid", "Suburbs", 15, 1, 1, -1, 2026, 5000, "2020-02-06", "Heat-Pump", False, "B", 333.33, 0),
    (4, "loft", "France", "Lyon", "Old Town", 85, 3, 2, 1, 1995.5, 195000, "2021-03-04", "Electric", False, "A", 2294.12, 30.5),
    (5, "apartment", "Spain", "Madrid", "Historic", 120, 3, 2, 1, 1995.5, 240000, "2020-02-06", "Electric", False, "C", 2000, 30.5),
    (6, "house", "Italy", "Rome", "Suburbs", 85, 4, 2, 2, 2001, 195000, "2020-02-06", "Gas", False, "A", 2294.12, 25),
]
EXPECTED_KEYS = [(1, 1, 3, 2, 1), (2, 2, 6, 6, 2), (3, 3, 2, 5, 2), (4, 4, 1, 4, 3), (5, 5, 5, 1, 2), (6, 6, 4, 3, 2)]


def _silver_tuple(r):
    return (r.listing_id, r.property_type, r.country, r.city, r.neighborhood, r.surface_m2, r.num_rooms,
            r.num_bathrooms, r.floor, r.year_built, r.price, r.listing_date.isoformat(), r.heating_type,
            r.parking, r.energy_rating, r.price_per_m2, r.property_age)


def test_golden_silver(spark):
    silver = silver_frame(golden_raw(spark))
    rows = sorted(silver.collect(), key=lambda r: r.listing_id)
    assert [_silver_tuple(r) for r in rows] == [tuple(float(x) if isinstance(x, int) and i in range(5, 11) else x
                                                     for i, x in enumerate(t)) for t in EXPECTED_SILVER]
    stamps = {r.listing_id: r.bronze_loaded_at for r in rows}
    assert stamps[1] == dt.datetime(2026, 7, 2)
    assert all(stamps[i] == dt.datetime(2026, 7, 1) for i in range(2, 7))


def test_golden_keys_and_kpis(spark):
    silver = silver_frame(golden_raw(spark))
    gold = gold_frames(silver)
    fact = sorted(gold["fact_listings"].collect(), key=lambda r: r.listing_id)
    assert [(r.listing_sk, r.listing_id, r.location_sk, r.property_sk, r.date_sk) for r in fact] == EXPECTED_KEYS
    k = reports.market_kpis(star_from_gold(gold)).first()
    assert k.listings == 6
    assert round(k.avg_price, 2) == 964166.67
    assert round(k.avg_surface_m2, 2) == 225.83
