"""Steps of `mapInArrow` that thin out rows within stretches of bounded size before a shuffle.

A partial aggregation of wide rows holds all that its task reads and spills when
files outgrow the memory. These steps hold one stretch at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

#: Rows that a task holds at a time.
STRETCH_ROWS = 400_000


def in_stretches(reduce: Callable[[pa.Table], pa.Table], size: int = STRETCH_ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """`reduce` for every `size` rows of a task. Given as an inner function, it travels as code: workers need not have this library."""
    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= size:
                yield from reduce(pa.Table.from_batches(held)).to_batches()
                held, n = [], 0
        if n:
            yield from reduce(pa.Table.from_batches(held)).to_batches()

    return step


def count_copies(digest: list[str], copies: str, size: int = STRETCH_ROWS) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The first row of each `digest` (two whole numbers) in a stretch; its `copies` are added up."""
    def reduce(rows: pa.Table) -> pa.Table:
        high, low = (rows[c].to_numpy() for c in digest)
        order = np.lexsort((low, high))
        high, low = high[order], low[order]
        starts = np.flatnonzero(np.append(True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])))
        counts = np.add.reduceat(rows[copies].to_numpy()[order], starts)
        return rows.take(order[starts]).set_column(rows.schema.get_field_index(copies), copies, pa.array(counts))

    return in_stretches(reduce, size)
