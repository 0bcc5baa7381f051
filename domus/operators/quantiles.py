"""Exact and approximate quantiles that stay distributed.

Spark's exact percentile keeps a value->count map per group and merges it in
one task, so its memory grows with the number of distinct values. The exact
path here instead

1. counts each distinct value (a partial aggregation, shuffled by value),
2. deals the counts out by range, so that each partition holds one stretch of
   a group's values, and writes them once,
3. sums the rows per partition, which tells where each wanted rank lies,
4. ranks exactly only the values of those partitions.

No task sorts more than one partition of the distinct values. Quantiles
interpolate linearly between the values at positions floor(q*(n-1)) and
ceil(q*(n-1)), counting from 0, so the median of an even count is the mean of
the two middle values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.session import materialize as write_and_read

_G = "_grp"


def _with_group(df: DataFrame, group_cols):
    g = list(group_cols)
    if not g:
        df = df.withColumn(_G, F.lit(0))
        g = [_G]
    return df, g


def exact_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), weight_col: str | None = None) -> DataFrame:
    """Exact interpolated quantiles of `value_col` per group.

    `weight_col`, when given, is a whole-number multiplicity of each row.
    Returns (group..., q_index, quantile, value) with one row per group that has
    a non-NULL value and per entry of `probs`. A NULL group is a group.
    """
    src, g = _with_group(df, group_cols)
    weight = F.col(weight_col).cast("long") if weight_col else F.lit(1).cast("long")
    values = src.select(*g, F.col(value_col).cast("double").alias("v"), weight.alias("w")).where(F.col("v").isNotNull())
    counts = values.groupBy(*g, "v").agg(F.sum("w").alias("n")).where(F.col("n") > 0)
    counts = write_and_read(counts.repartitionByRange(*g, "v").withColumn("part", F.spark_partition_id()), "value-counts")

    # One row per group and partition that holds it: about as many as groups and partitions together.
    upto = Window.partitionBy(*g).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = counts.groupBy(*g, "part").agg(F.sum("n").alias("held")).select(
        *[F.col(c).alias(f"_{c}") for c in g], F.col("part").alias("_part"),
        (F.sum("held").over(upto) - F.col("held")).alias("start"), F.sum("held").over(upto).alias("stop"),
        F.sum("held").over(Window.partitionBy(*g)).alias("total"))

    def target(index: int, prob: float, end) -> Column:
        position = F.lit(prob) * (F.col("total") - 1)
        return F.struct(F.lit(index).cast("long").alias("q_index"), F.lit(prob).alias("quantile"),
                        (position - F.floor(position)).alias("between"), end(position).cast("long").alias("rank"))

    def in_span(start: str, stop: str):
        return lambda t: (t["rank"] >= F.col(start)) & (t["rank"] < F.col(stop))

    targets = F.array(*[target(i, float(p), end) for i, p in enumerate(probs) for end in (F.floor, F.ceil)])
    wanted = parts.withColumn("targets", F.filter(targets, in_span("start", "stop"))).where(F.size("targets") > 0)
    same_part = F.col("part") == F.col("_part")
    for c in g:
        same_part &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    within = Window.partitionBy(*g, "part").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.join(wanted, same_part).withColumn("last", F.col("start") + F.sum("n").over(within)).withColumn(
        "first", F.col("last") - F.col("n"))
    ends = ranked.select(*g, "v", F.explode(F.filter("targets", in_span("first", "last"))).alias("t")).select(*g, "v", "t.*")
    out = ends.groupBy(*g, "q_index", "quantile", "between").agg(F.min("v").alias("lower"), F.max("v").alias("upper")).select(
        *g, "q_index", "quantile", (F.col("lower") + F.col("between") * (F.col("upper") - F.col("lower"))).alias("value"))
    return out.drop(_G) if not group_cols else out


def approx_quantiles(df: DataFrame, value_col: str, probs, group_cols=(), grid: int = 1000,
                     accuracy: int = 10000) -> DataFrame:
    """Sketch-based interpolated quantiles per group, in bounded memory.

    One percentile_approx sketch per group is read at a grid of `grid`+1
    ranks, together with the group's count. A quantile at position
    q*(n-1) interpolates between the grid points holding its two neighbouring
    ranks; for groups of fewer than `grid` values each rank has its own grid point,
    so small groups come out exact, and large ones carry the sketch's rank error.
    Returns (group..., q_index, quantile, value).
    """
    probs = [float(p) for p in probs]
    src, g = _with_group(df, group_cols)
    values = src.select(*g, F.col(value_col).cast("double").alias("v")).where(F.col("v").isNotNull())
    points = [i / grid for i in range(grid + 1)]
    sketch = values.groupBy(*g).agg(F.percentile_approx("v", points, accuracy).alias("pts"),
                                    F.count(F.lit(1)).alias("n"))
    wanted = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(p).alias("q")) for i, p in enumerate(probs)])
    per_q = sketch.select(*g, "pts", "n", F.explode(wanted).alias("t")).select(
        *g, "pts", "n", F.col("t.qi").alias("qi"), F.col("t.q").alias("q"),
        (F.col("t.q") * (F.col("n") - 1)).alias("pos"))

    def at_rank(rank):
        # The grid point nearest to the middle of rank `rank` (0-based), so that
        # ceil(point * n) is that rank plus one without landing on a boundary.
        idx = F.least(F.lit(grid), F.round(F.lit(grid) * (rank + 0.5) / F.col("n")).cast("int"))
        return F.element_at("pts", idx + 1)

    lo = F.floor("pos")
    v0, v1 = at_rank(lo), at_rank(F.ceil("pos"))
    out = per_q.select(*g, F.col("qi").cast("long").alias("q_index"), F.col("q").alias("quantile"),
                       (v0 + (F.col("pos") - lo) * (v1 - v0)).alias("value"))
    return out.drop(_G) if not group_cols else out


def _active_totals(events: DataFrame, steps: DataFrame, keys=()) -> DataFrame:
    """Running sum of (keys..., k, d) deltas read at each (keys..., k) row of `steps`.

    An as-of read done as one sort per key: step rows are placed after the
    events of their own k, so each sees the sum of all deltas up to and
    including k. Returns the rows of `steps` with a `total` column.
    """
    keys = list(keys)
    marks = steps.select(*keys, "k").distinct()
    both = (events.select(*keys, "k", F.lit(0).alias("_o"), F.col("d").cast("long").alias("d"))
            .unionByName(marks.select(*keys, "k", F.lit(1).alias("_o"), F.lit(0).cast("long").alias("d"))))
    upto = Window.partitionBy(*keys or [F.lit(0)]).orderBy("k", "_o").rowsBetween(Window.unboundedPreceding,
                                                                                     Window.currentRow)
    totals = both.select(*keys, "k", "_o", F.sum("d").over(upto).alias("total")).where(F.col("_o") == 1).drop("_o")
    return steps.join(totals, keys + ["k"])


def _interval_events(periods: DataFrame, steps: int, keys=()) -> DataFrame:
    """+n at k0 and -n at k1 + 1 of every period, summed per (keys..., k)."""
    keys = list(keys)
    starts = periods.select(*keys, F.col("k0").alias("k"), F.col("n").alias("d"))
    ends = periods.where(F.col("k1") < steps).select(*keys, (F.col("k1") + 1).alias("k"), (-F.col("n")).alias("d"))
    return starts.unionByName(ends).groupBy(*keys, "k").agg(F.sum("d").alias("d"))


def interval_counts(periods: DataFrame, steps: int) -> DataFrame:
    """(k, total): how many copies of (k0, k1, n) periods are active at each step 1..steps."""
    grid = periods.sparkSession.range(1, steps + 1).select(F.col("id").alias("k"))
    return _active_totals(_interval_events(periods, steps), grid)


def interval_quantile(periods: DataFrame, steps: int, q: float = 0.5, buckets: int = 128,
                      accuracy: int = 10000, materialize=None) -> DataFrame:
    """Exact interpolated quantile, at every step 1..steps, of the values active at that step.

    `periods` holds (k0, k1, value, n): n copies of `value` are active from
    step k0 through step k1 inclusive. Nothing is expanded per step. Each
    level cuts the candidate values of every open range into at most
    `buckets` sub-ranges, builds a per-step histogram of the sub-ranges from
    +n/-n events at k0 and k1 + 1, and keeps for each step only the sub-range
    holding its wanted rank. A range of at most `buckets` distinct values is
    cut at each of them, which ends the search exactly. Work per level grows
    with the candidate periods plus steps x buckets.
    Each level's tables are written to the shared checkpoint folder and read
    back (`materialize`, by default the session's), so the plan of a level
    never grows with the levels before it.
    Returns (k, value) for the steps with at least one value.
    """
    store = materialize or write_and_read
    spark = periods.sparkSession
    B = int(buckets)
    priced = periods.where(F.col("value").isNotNull()).select(
        "k0", "k1", F.col("value").cast("double").alias("value"), F.col("n").cast("long").alias("n"))
    grid = spark.range(1, steps + 1).select(F.col("id").alias("k"))

    def events(df, keys=()):
        return _interval_events(df, steps, keys)

    sizes = _active_totals(events(priced), grid).where(F.col("total") > 0)
    pos = F.lit(float(q)) * (F.col("total") - 1)
    wanted = store(sizes.select("k", pos.alias("pos")), "quantile-targets")
    targets = wanted.select("k", F.explode(F.array(
        F.struct(F.lit(0).alias("side"), F.floor("pos").cast("long").alias("local")),
        F.struct(F.lit(1).alias("side"), F.ceil("pos").cast("long").alias("local")))).alias("t")).select(
        "k", "t.side", F.lit(0).cast("long").alias("key"), "t.local")
    cand = priced.withColumn("key", F.lit(0).cast("long"))
    found = []
    # Every level cuts a range at least once below its greatest value, so the search ends.
    while True:
        distinct_values = cand.select("key", "value").distinct()
        counts = distinct_values.groupBy("key").agg(F.count(F.lit(1)).alias("nd"))
        small = (distinct_values.join(counts.where(F.col("nd") <= B), "key")
                 .groupBy("key").agg(F.array_sort(F.collect_list("value")).alias("cuts"))
                 .withColumn("single", F.lit(True)))
        fractions = [i / B for i in range(1, B)]
        large = (distinct_values.join(counts.where(F.col("nd") > B), "key")
                 .groupBy("key").agg(F.array_distinct(F.percentile_approx("value", fractions, accuracy)).alias("cuts"))
                 .withColumn("single", F.lit(False)))
        cuts = store(small.unionByName(large), "quantile-cuts")
        sub = store(cand.join(cuts.select("key", "cuts"), "key").select(
            (F.col("key") * B + F.size(F.filter("cuts", lambda c: c < F.col("value")))).alias("key"),
            "k0", "k1", "value", "n"), "quantile-candidates")
        children = F.size("cuts") + F.when(F.col("single"), 0).otherwise(1)
        slots = targets.join(cuts, "key").select(
            "k", "side", "local", "cuts", "single", F.explode(F.sequence(F.lit(0), children - 1)).alias("s"),
            (F.col("key") * B).alias("_base")).select(
            "k", "side", "local", "cuts", "single", "s", (F.col("_base") + F.col("s")).alias("key"))
        counted = _active_totals(events(sub, ["key"]), slots, ["key"])
        upto = Window.partitionBy("k", "side").orderBy("s").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranged = counted.select("k", "side", "local", "cuts", "single", "s", "key",
                                (F.sum("total").over(upto) - F.col("total")).alias("start"),
                                F.sum("total").over(upto).alias("stop"))
        picked = store(ranged.where((F.col("local") >= F.col("start")) & (F.col("local") < F.col("stop"))).select(
            "k", "side", "key", (F.col("local") - F.col("start")).alias("local"), "single",
            F.when(F.col("single"), F.element_at("cuts", F.col("s") + 1)).alias("value")), "quantile-picked")
        found.append(picked.where(F.col("single")).select("k", "side", "value"))
        targets = picked.where(~F.col("single")).select("k", "side", "key", "local")
        if targets.isEmpty():
            break
        cand = sub.join(targets.select("key").distinct(), "key", "left_semi")
    values = found[0]
    for f in found[1:]:
        values = values.unionByName(f)
    ends = values.groupBy("k").agg(F.min(F.when(F.col("side") == 0, F.col("value"))).alias("v0"),
                                   F.min(F.when(F.col("side") == 1, F.col("value"))).alias("v1"))
    frac = F.col("pos") - F.floor("pos")
    return wanted.join(ends, "k").select("k", (F.col("v0") + frac * (F.col("v1") - F.col("v0"))).alias("value"))
