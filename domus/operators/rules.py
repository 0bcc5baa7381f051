"""Rules that a table follows, such as city determines country.

Candidates are searched by the size of their set of determining columns. A rule
that holds makes all larger sets with the same determined column superfluous,
so each level only counts what the levels below left open.

Most candidates are far from holding. Within any part of the rows a candidate
has no more exceptions than those rows add to the whole, so parts that
each task holds rule them out, and only the others are counted across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.operators.stretches import STRETCH_ROWS, in_stretches
from domus.session import materialize

COLUMNS = ["country", "city", "neighborhood", "property_type", "heating_type", "energy_rating", "parking", "num_rooms", "num_bathrooms", "floor",
           "year_built"]
#: A rule may have this percentage of exceptions, and this many determining columns.
EXCEPTION_PERCENT, MOST_DETERMINANTS = 5, 2


def least_exceptions(candidates: list[tuple[list[int], int]], stretch: int = STRETCH_ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step for `mapInArrow`: rows and exceptions of each candidate (other columns, determined column) within every `stretch` rows.

    Candidates are known by their place in the list, columns by their place in the table.
    """
    def counted(keys: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > 4 * len(keys):
            return np.unique(keys, return_counts=True)
        n = np.bincount(keys)
        found = np.flatnonzero(n)
        return found, n[found]

    def test(rows: pa.Table) -> pa.Table:
        columns = [column.combine_chunks().dictionary_encode() for column in rows.columns]
        codes = [pc.fill_null(column.indices, -1).to_numpy().astype(np.int64) for column in columns]
        sizes = [len(column.dictionary) for column in columns]
        totals, exceptions = [], []
        for given, determined in candidates:
            key, size, held = np.zeros(len(rows), np.int64), 1, np.ones(len(rows), bool)
            for i in [*given, determined]:
                key, size, held = key * sizes[i] + codes[i], size * sizes[i], held & (codes[i] >= 0)
            values, n = counted(key[held], size)
            group = values // max(1, sizes[determined])
            begins = np.flatnonzero(np.diff(group, prepend=-1))
            totals.append(int(n.sum()))
            exceptions.append(totals[-1] - int(np.maximum.reduceat(n, begins).sum()) if len(n) else 0)
        return pa.table({"candidate": pa.array(range(len(candidates)), pa.int64()), "row_count": pa.array(totals, pa.int64()), "exceptions": pa.array(exceptions, pa.int64())})

    return in_stretches(test, stretch)


def _tested(rows: DataFrame, sets: list[list[int]]) -> DataFrame:
    """Rows and exceptions of each column (`determined`) of each set (`among`, places in the array `own`), given the set's others.

    Only rows without a NULL in the set count. They are counted by value first,
    so that a group of any size reaches its task as one row per value.
    """
    cells = rows.select("own", F.explode(F.lit(sets)).alias("among")).select("among", F.transform("among", lambda i: F.get("own", i)).alias("held"))
    counted = cells.where(F.forall("held", lambda value: value.isNotNull())).groupBy("among", "held").agg(F.count(F.lit(1)).alias("n"))
    split = counted.select("among", "held", "n", F.posexplode("among").alias("place", "determined"))
    given = F.filter("held", lambda value, i: i != F.col("place"))
    groups = split.groupBy("among", "determined", given.alias("given")).agg(F.sum("n").alias("n"), F.max("n").alias("most"))
    return groups.groupBy("among", "determined").agg(F.sum("n").alias("row_count"), F.sum(F.col("n") - F.col("most")).alias("exceptions"))


def find_rules(latest: DataFrame, columns: list[str] = COLUMNS) -> DataFrame:
    """Columns that follow from no, one or two others with few exceptions, without rules that follow from smaller ones."""
    stored = materialize(latest.select(*[F.col(c).cast("string") for c in columns]), "rule-columns")
    rows = stored.select(F.array(*columns).alias("own"))
    few = F.col("exceptions") * 100 <= F.col("row_count") * EXCEPTION_PERCENT
    found: list[tuple[list[str], str, int, int]] = []

    def is_open(given: list[str], column: str) -> bool:
        return not any(column == known and set(smaller) <= set(given) for smaller, known, *_ in found)

    for size in range(MOST_DETERMINANTS + 1):
        candidates = [([i for i in among if i != c], c) for among in combinations(range(len(columns)), size + 1) for c in among
                      if is_open([columns[i] for i in among if i != c], columns[c])]
        if not candidates:
            break
        bounds = stored.mapInArrow(least_exceptions(candidates), "candidate long, row_count long, exceptions long").groupBy("candidate").agg(
            F.sum("row_count").alias("row_count"), F.sum("exceptions").alias("exceptions"))
        likely = [candidates[r["candidate"]] for r in bounds.where(few).collect()]
        wanted = {tuple(sorted([*given, c])) for given, c in likely}
        if wanted:
            held = _tested(rows, [list(among) for among in sorted(wanted)]).where(few).collect()
            found += [(sorted(columns[i] for i in r["among"] if i != r["determined"]), columns[r["determined"]], r["row_count"], r["exceptions"])
                      for r in held if ([i for i in r["among"] if i != r["determined"]], r["determined"]) in likely]
    return latest.sparkSession.createDataFrame(found, "determinants array<string>, determined string, row_count long, exceptions long")
