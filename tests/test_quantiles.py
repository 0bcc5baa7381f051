"""Exact grouped quantiles equal a brute force, in one partition and spread over several."""

import random

import pytest

from domus.operators.quantiles import exact_quantiles

COALESCE = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture(params=["true", "false"], ids=["joined partitions", "all partitions"])
def partitions(spark, request):
    """Small inputs end up in one partition unless Spark is told to keep them all."""
    before = spark.conf.get(COALESCE)
    spark.conf.set(COALESCE, request.param)
    yield
    spark.conf.set(COALESCE, before)


def _brute(rows, q):
    out = {}
    for g in {g for g, _, _ in rows}:
        vals = sorted(v for gg, v, w in rows if gg == g and v is not None for _ in range(w))
        if vals:
            pos = q * (len(vals) - 1)
            lo, hi = int(pos // 1), -int(-pos // 1)
            out[g] = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
    return out


def test_exact_quantiles_match_brute_force(spark, partitions):
    rng = random.Random(5)
    rows = [(rng.choice("abc"), float(rng.randint(-50, 400)), rng.randint(1, 3)) for _ in range(2000)]
    # Odd rows: NULL values, a group holding one value many times, a group with only NULLs, a NULL group.
    rows += [("a", None, 1), ("d", 9.5, 700), ("e", None, 4), ("b", 1e9, 1), (None, 3.0, 1), (None, 4.0, 1)]
    df = spark.createDataFrame(rows, "g string, v double, w long")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = exact_quantiles(df, "v", probs, ["g"], weight_col="w").collect()
    assert {r["g"] for r in got} == {"a", "b", "c", "d", None}
    for i, q in enumerate(probs):
        want = _brute(rows, q)
        have = {r["g"]: r["value"] for r in got if r["q_index"] == i}
        assert have.keys() == want.keys()
        for g in want:
            assert have[g] == pytest.approx(want[g], rel=1e-12), (q, g)
        assert all(r["quantile"] == q for r in got if r["q_index"] == i)


def test_exact_quantiles_without_groups(spark, partitions):
    df = spark.createDataFrame([(1.0,), (4.0,), (2.0,), (None,)], "v double")
    got = exact_quantiles(df, "v", [0.5]).collect()
    assert [(r["q_index"], r["value"]) for r in got] == [(0, 2.0)]
    assert exact_quantiles(df.where("v > 9"), "v", [0.5]).collect() == []
