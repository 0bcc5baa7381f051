"""Nearly equal, reposted and misspelt listings are found as by comparing all with all."""

import datetime as dt
import random
from itertools import combinations

from domus.operators import matching, spelling

LISTING = "listing_id long, country string, city string, property_type string, surface_m2 double, year_built long, price double"


def distance(a, b):
    """Edits between two texts by the usual table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_duplicates_lose_no_pair(spark, monkeypatch):
    """Invented listings around cell borders, many of them equal, with crowded cells split."""
    monkeypatch.setattr(matching, "CELL_ROWS", 7)
    draw = random.Random(3)
    rows = [(i, "Spain", draw.choice(["Madrid", "madrid", None]), "villa", draw.choice([98.5, 99.0, 100.4, 101.0, 103.5]), 2000,
             draw.choice([100000.0, 101000.0, 102000.0, 102000.1, 104040.0, None])) for i in range(150)]
    found = matching.near_duplicates(spark.createDataFrame(rows, LISTING)).collect()
    want = set()
    for a, b in combinations(rows, 2):
        if None in (a[2], b[2], a[6], b[6]) or a[2] != b[2]:
            continue
        low, high = sorted((a[6], b[6]))
        if abs(int(a[4] + 0.5) - int(b[4] + 0.5)) <= 2 and 50 * (high - low) <= low:
            want.add((a[0], b[0], a[6], b[6]))
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_reposts_form_chains(spark):
    """One property offered four times with a long break before the last, one offered twice at once, one still on offer."""
    def day(n):
        return dt.datetime(2026, 1, 1) + dt.timedelta(n)

    spans = {1: (0, 5, 6), 2: (3, 20, 21), 3: (110, 115, 116), 4: (300, 301, 302), 5: (0, 5, 6), 6: (5, 7, 8), 7: (0, 1, 2), 8: (10, 11, None)}
    sizes = {1: 50.0, 2: 50.0, 3: 50.0, 4: 50.0, 5: 60.0, 6: 60.0, 7: 70.0, 8: 70.0}
    market = spark.createDataFrame([(i, day(a), day(b), c and day(c), None) for i, (a, b, c) in spans.items()],
                                   "listing_id long, first_load timestamp_ntz, last_load timestamp_ntz, next_load timestamp_ntz, removed_at timestamp_ntz")
    latest = spark.createDataFrame([(i, "Spain", "Madrid", "villa", s, 2000, None) for i, s in sizes.items()], LISTING)
    chains = {tuple(r["listing_ids"]): (r["reposts"], r["first_load"], r["days_on_market"]) for r in matching.repost_chains(market, latest).collect()}
    assert chains == {(1, 2, 3): (1, day(0), 116), (7, 8): (1, day(0), None)}


def test_misspelt_values_as_by_all_pairs(spark):
    """Invented names, short, long and very long, with up to three letters changed."""
    draw = random.Random(5)
    names = ["rome", "roma", "x", "", "são paulo", "saint-etienne"] + ["".join(draw.choices("ab", k=k)) for k in (5, 8, 9, 41, 42, 43, 200)]
    values = []
    for name in names:
        values += [name] * 9
        for edits in (1, 1, 2, 2, 3):
            changed = list(name)
            for _ in range(edits):
                at = draw.randrange(len(changed) + 1)
                changed[at : at + draw.randrange(2)] = draw.choice(["", "a", "é"])
            values += ["".join(changed)] * draw.randrange(1, 4)
    values += ["ROME", "saint-etienne", None]
    found = spelling.misspelt_values(spark.createDataFrame([(v,) for v in values], "city string"), ["city"]).collect()
    counts = {v: [w and w.lower() for w in values].count(v) for v in {w.lower() for w in values if w is not None}}
    want = set()
    for value, n in counts.items():
        near = [(distance(value, other), -m, other) for other, m in counts.items() if m > n]
        near = [entry for entry in near if entry[0] <= (2 if min(len(value), len(entry[2])) >= 8 else 1)]
        if near:
            best = min(near, key=lambda entry: (entry[0], entry[1], entry[2].encode()))
            want.add(("city", value, n, best[2], best[0]))
    assert want and {tuple(r) for r in found} == want
