"""Figures over time and at all levels equal direct calculations on small invented tables."""

import datetime as dt
import random
from itertools import combinations, product
from statistics import median

import pytest

from domus.operators import cube, market, rules


def test_price_index_recovers_the_planted_one(spark):
    """Listings of very different prices come and go while all prices follow one index; the last two weeks are linked to no other."""
    index = [100, 110, 99, 120, 125]
    first = dt.datetime(2026, 1, 7)
    draw = random.Random(1)
    rows = []
    for listing in range(40):
        base = draw.choice([5e4, 3e5, 2e6])
        for week in sorted(draw.sample(range(5), 3)):
            rows += [(listing, first + dt.timedelta(7 * week), 1.0), (listing, first + dt.timedelta(7 * week, 3600), base * index[week])]
    rows += [(99, first + dt.timedelta(70), 1e5), (99, first + dt.timedelta(77), 2e5)]
    got = market.price_index(spark.createDataFrame(rows, "listing_id long, bronze_loaded_at timestamp_ntz, price double")).collect()
    assert [r["week_start"] for r in got[:2]] == [dt.date(2026, 1, 5), dt.date(2026, 1, 12)]
    assert [r["price_index"] for r in got[:5]] == pytest.approx([i / index[0] * 100 for i in index])
    assert [(r["listings"], r["price_index"]) for r in got[5:]] == [(1, None), (1, None)]


def test_price_index_of_no_prices(spark):
    assert market.price_index(spark.createDataFrame([], "listing_id long, bronze_loaded_at timestamp_ntz, price double")).collect() == []


def test_a_broken_feed_drifts_most(spark):
    """The third load has no surfaces; the fourth has them again."""
    rows = [(f"load {k}", None if k == 3 else float(50 + i % 7 + k), float(i % 5)) for k in range(1, 6) for i in range(70)]
    got = market.load_drift(spark.createDataFrame(rows, "loaded_at string, surface_m2 double, floor double"), ["surface_m2", "floor"]).collect()
    gaps = {(r["loaded_at"], r["column_name"]): round(r["gap"], 9) for r in got}
    assert len(gaps) == 8 and {gaps[f"load {k}", "floor"] for k in range(2, 6)} == {0}
    assert gaps["load 3", "surface_m2"] == gaps["load 4", "surface_m2"] == 1 and gaps["load 2", "surface_m2"] == round(1 / 7, 9)


def test_cube_has_every_level(spark):
    draw = random.Random(2)
    rows = [(draw.choice(["Spain", "Italy", None]), draw.choice(["Rome", None]), draw.choice(["Centre", "Suburbs"]), draw.choice(["villa", None]),
             draw.choice([2020, 2021]), draw.choice([1e5, 2e5, None]), float(draw.randrange(20, 90)), draw.choice([None, draw.uniform(5, 3e5)])) for _ in range(300)]
    names = ["country", "city", "neighborhood", "property_type", "year"]
    star = spark.createDataFrame(rows, "country string, city string, neighborhood string, property_type string, year long, price double, surface_m2 double, price_per_m2 double")
    got = {tuple(r)[:8]: tuple(r)[8:] for r in cube.report_cube(star).collect()}
    want = {}
    for (level, depth), by_type, by_year in product(cube.PLACE_LEVELS.items(), (False, True), (False, True)):
        shown = [*[i < depth for i in range(3)], by_type, by_year]
        for row in rows:
            want.setdefault((level, by_type, by_year, *[v if s else None for v, s in zip(row, shown)]), []).append(row[len(names):])
    assert got.keys() == want.keys()
    for key, members in want.items():
        prices, sizes, per_m2 = ([m[i] for m in members if m[i] is not None] for i in range(3))
        count, price, size, middle = got[key]
        assert count == len(members) and size == pytest.approx(sum(sizes) / len(sizes))
        assert price == (pytest.approx(sum(prices) / len(prices)) if prices else None)
        assert middle == (pytest.approx(median(per_m2), rel=0.01) if per_m2 else None)


def test_rules_as_by_exhaustive_search(spark):
    """City gives the country, type and city give the heating, one column is nearly constant; some rows break each rule."""
    draw = random.Random(4)
    rows = []
    for i in range(600):
        city, kind = draw.choice(["Rome", "Milan", "Madrid"]), draw.choice(["villa", "loft"])
        country = "Spain" if city == "Madrid" else "Italy"
        heat = "gas" if (city == "Rome") == (kind == "loft") else "oil"
        row = [country, city, kind, heat, "A"]
        if i % 25 == 0:
            row[draw.randrange(5)] = draw.choice([None, "odd"])
        rows.append(row)
    names = ["country", "city", "kind", "heat", "energy"]
    want = {}
    for size in range(3):
        for column, given in ((c, g) for c in names for g in combinations(sorted(set(names) - {c}), size)):
            if any(column == c and set(g) <= set(given) for g, c in want):
                continue
            groups = {}
            for row in (dict(zip(names, r)) for r in rows):
                if None not in (row[column], *[row[g] for g in given]):
                    groups.setdefault(tuple(row[g] for g in given), []).append(row[column])
            total = sum(map(len, groups.values()))
            exceptions = sum(len(v) - max(map(v.count, v)) for v in groups.values())
            if 20 * exceptions <= total:
                want[given, column] = (total, exceptions)
    got = rules.find_rules(spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names)), names).collect()
    assert {(tuple(r[0]), r[1]): (r[2], r[3]) for r in got} == want
    assert {((), "energy"), (("city",), "country"), (("city", "kind"), "heat")} <= want.keys()


def test_only_likely_rules_are_counted_across_tasks(spark, monkeypatch):
    asked, count = [], rules._tested
    monkeypatch.setattr(rules, "_tested", lambda rows, sets: asked.extend(sets) or count(rows, sets))
    rows = [(f"{i % 40}", f"{i % 40 // 10}", f"{i % 7}", f"{i // 280 % 5}") for i in range(2800)]
    got = rules.find_rules(spark.createDataFrame(rows, "a string, b string, c string, d string").coalesce(1), list("abcd")).collect()
    assert [tuple(r) for r in got] == [(["a"], "b", 2800, 0)]
    assert asked == [[0, 1]]
