"""Latest cleaned row per listing.

The most recent load wins; a NULL stamp ranks above every stamp. Rows of one
load share a stamp, so ties are broken on the 14 cleaned attributes, each
ascending with NULL last, which makes the result independent of row order and
partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from domus.operators.stretches import STRETCH_ROWS, in_stretches
from domus.schema import ATTRIBUTES

STAMP = "bronze_loaded_at"


def tie_order(columns=ATTRIBUTES) -> list:
    """Sort expressions that break ties between rows of one stamp."""
    return [F.col(c).asc_nulls_last() for c in columns]


def recency_order(stamp: str = STAMP, columns=ATTRIBUTES) -> list:
    """Newest first (NULL stamp first), then the tie order."""
    return [F.col(stamp).desc_nulls_first()] + tie_order(columns)


def rank_key(stamp: str | None = STAMP, columns=ATTRIBUTES) -> Column:
    """A struct whose ascending order equals `recency_order`.

    Used where a window cannot be: min() of it over a group picks the same row
    the window would, and it merges map-side, so a hot key is pre-reduced.
    """
    fields = []
    if stamp is not None:
        s = F.col(stamp)
        fields += [s.isNotNull().alias("_s0"), (-F.unix_micros(s.cast("timestamp"))).alias("_s1")]
    for i, c in enumerate(columns):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields)


def drop_older(key: str, ties: list[str], stretch: int = STRETCH_ROWS, stamp: str = STAMP) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A step for `mapInArrow` that keeps the first row of each key by `recency_order` within every `stretch` rows.

    `ties` are the columns that break ties.
    """
    def newest(rows: pa.Table) -> pa.Table:
        keys = rows[key].to_numpy()
        stamps = pc.fill_null(rows[stamp].cast(pa.int64()), np.iinfo(np.int64).max).to_numpy()
        order = np.lexsort((stamps, keys))
        keys, stamps = keys[order], stamps[order]
        ends = np.flatnonzero(np.append(keys[1:] != keys[:-1], True))
        sizes = np.diff(ends, prepend=-1)
        last = stamps == np.repeat(stamps[ends], sizes)
        tied = last & np.repeat(np.add.reduceat(last, ends - sizes + 1, dtype=np.int64) > 1, sizes)
        single = rows.take(order[last & ~tied])
        if not tied.any():
            return single
        rest = rows.take(order[tied])
        rest = rest.take(pc.sort_indices(rest, sort_keys=[(c, "ascending") for c in [key, *ties]], null_placement="at_end"))
        keys = rest[key].to_numpy()
        return pa.concat_tables([single, rest.filter(np.append(True, keys[1:] != keys[:-1]))])

    def alike_together(rows: pa.Table) -> pa.Table:
        # Neighbours with equal text take less room in the shuffle.
        rows = newest(rows)
        text = [c for c in ties if pa.types.is_string(rows.schema.field(c).type)]
        return rows.take(pc.sort_indices(rows.select(text), sort_keys=[(c, "ascending") for c in text])) if text else rows

    return in_stretches(alike_together, stretch)


def listing_order(columns) -> list:
    """recency_order, then the kept raw condition when the rows carry it."""
    order = recency_order()
    if "condition" in columns:
        order.append(F.col("condition").asc_nulls_last())
    return order


def latest_per_listing(clean: DataFrame, key: str = "listing_id") -> DataFrame:
    """One row per non-NULL listing_id: the most recently loaded cleaned row.

    Each task first drops older rows within stretches of bounded size, so a
    listing sent many times reaches its last task as a few rows. Nothing is
    sorted before the rows are dealt out by listing: what a task holds does not
    grow with the file it reads, and it has nothing to spill.
    """
    ties = [*ATTRIBUTES, *[c for c in ["condition"] if c in clean.columns]]
    fewer = clean.where(F.col(key).isNotNull()).mapInArrow(drop_older(key, ties), clean.schema)
    w = Window.partitionBy(key).orderBy(*listing_order(clean.columns))
    return fewer.repartition(key).withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")
