"""The per-load replay of silver size and median price, against a direct replay at every load."""

import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from domus.operators.cleaning import clean_listings
from domus.operators.history import refresh_backfill
from domus.operators.latest import listing_order
from domus.operators.quantiles import interval_counts, interval_quantile
from domus.schema import LOAD_STAMP
from domus.sources.tables import read_raw


def _direct_replay(raw):
    """For every stamp T, the latest row per listing over rows stamped <= T, counted and its price median taken."""
    stamps = raw.select(F.col(LOAD_STAMP).alias("_t")).distinct()
    clean = clean_listings(raw, keep=[F.col(LOAD_STAMP).alias("_stamp")]).where(F.col("listing_id").isNotNull())
    # Every row paired with every later stamp: only for small test tables.
    pairs = clean.crossJoin(stamps).where(F.col("_stamp") <= F.col("_t"))
    w = Window.partitionBy("_t", "listing_id").orderBy(*listing_order(clean.columns))
    latest = pairs.withColumn("_rn", F.row_number().over(w)).where("_rn = 1")
    return latest.groupBy("_t").agg(F.count(F.lit(1)).alias("listings"),
                                    F.percentile("price", 0.5).alias("median_price"))


def _compare(spark, raw):
    got = {r["loaded_at"].strftime("%Y-%m-%d %H:%M:%S"): (r["listings"], r["median_price"])
           for r in refresh_backfill(raw).collect()}
    want = {r["_t"]: (r["listings"], r["median_price"]) for r in _direct_replay(raw).collect()}
    assert sorted(got) == sorted(want)
    for t, (n, med) in want.items():
        assert got[t][0] == n, t
        if med is None:
            assert got[t][1] is None, t
        else:
            assert got[t][1] == pytest.approx(med, rel=1e-12), t


def test_backfill_matches_direct_replay(spark, sf_small):
    _compare(spark, read_raw(spark, sf_small))


def test_backfill_matches_direct_replay_on_odd_tables(spark, data_root):
    _compare(spark, read_raw(spark, os.path.join(data_root, "odd")))


def _brute(periods, steps, q=0.5):
    out = {}
    for k in range(1, steps + 1):
        vals = sorted(v for k0, k1, v, n in periods if v is not None and k0 <= k <= k1 for _ in range(n))
        if vals:
            pos = q * (len(vals) - 1)
            lo, hi = int(pos // 1), -int(-pos // 1)
            out[k] = vals[lo] + (pos - lo) * (vals[hi] - vals[lo])
    return out


@pytest.mark.parametrize("buckets", [2, 3, 128])
def test_interval_quantile_matches_brute_force(spark, buckets):
    rng = random.Random(11)
    steps = 12
    periods = []
    for _ in range(300):
        k0 = rng.randint(1, steps)
        k1 = rng.randint(k0, steps)
        periods.append((k0, k1, float(rng.randint(1, 60)), rng.randint(1, 3)))
    # Odd rows: a period without a value, a heavy repeated value, single-step periods, and step 12 alone.
    periods += [(1, steps, None, 5), (2, 9, 7.0, 400), (5, 5, 1e6, 1), (3, 3, -2.5, 2)]
    df = spark.createDataFrame(periods, "k0 long, k1 long, value double, n long")
    got = {r["k"]: r["value"] for r in interval_quantile(df, steps, 0.5, buckets=buckets).collect()}
    want = _brute(periods, steps)
    assert sorted(got) == sorted(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12)
    counts = {r["k"]: r["total"] for r in interval_counts(df, steps).collect()}
    for k in range(1, steps + 1):
        assert counts[k] == sum(n for k0, k1, v, n in periods if k0 <= k <= k1)


def test_interval_quantile_skips_steps_without_values(spark):
    df = spark.createDataFrame([(1, 2, 10.0, 1), (4, 4, None, 3), (4, 5, 20.0, 2)],
                               "k0 long, k1 long, value double, n long")
    got = {r["k"]: r["value"] for r in interval_quantile(df, 6, 0.5, buckets=2).collect()}
    assert got == {1: 10.0, 2: 10.0, 4: 20.0, 5: 20.0}
