"""Short fingerprints of texts whose agreement estimates how much two texts share.

One-permutation MinHash: every shingle of five words is hashed once, the hash
names a bin and each bin keeps its least value. Empty bins borrow from others
in an order that all texts share, so the fingerprints of equal sets are equal
and each bin still agrees with the probability of the sets' Jaccard
similarity. Only the low bits of each bin are stored; the estimate takes out
the agreement that such bits have by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.strings import mix, shingles, slices, utf8, word_hashes

BINS = 256
BITS = 4
SHINGLE_WORDS = 5
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def _fill_empty(bins: np.ndarray) -> np.ndarray:
    """Give each empty bin the value of the first full bin on its own fixed tour through all bins."""
    count = bins.shape[1]
    own = mix(np.arange(1, count + 1, dtype=np.uint64))
    start, step = own % np.uint64(count), (own >> np.uint64(32)) | np.uint64(1)
    filled = bins.copy()
    rows, columns = np.nonzero((bins == _EMPTY) & (bins != _EMPTY).any(axis=1)[:, None])
    for turn in range(count):
        if not len(rows):
            break
        source = ((start[columns] + np.uint64(turn) * step[columns]) % np.uint64(count)).astype(np.int64)
        values = bins[rows, source]
        filled[rows, columns] = values
        rows, columns = rows[values == _EMPTY], columns[values == _EMPTY]
    return filled


def signatures(texts: pa.Array) -> np.ndarray:
    """The low bits of every bin, one row per text; a text without words has zeros only."""
    data, offsets = utf8(texts)
    hashes, starts = shingles(*word_hashes(data, offsets), SHINGLE_WORDS)
    text = np.repeat(np.arange(len(texts)), np.diff(starts))
    least = np.full(len(texts) * BINS, _EMPTY)
    np.minimum.at(least, text * BINS + (hashes >> np.uint64(56)).astype(np.int64), hashes & np.uint64((1 << 56) - 1))
    filled = _fill_empty(least.reshape(-1, BINS))
    # Bins that borrowed the same value get bits of their own, or else they would all agree by one chance.
    own = mix(filled + np.arange(BINS, dtype=np.uint64) * np.uint64(1 << 56))
    return np.where(filled == _EMPTY, 0, own & np.uint64((1 << BITS) - 1)).astype(np.uint8)


def with_fingerprint(texts: DataFrame, column: str = "text", into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of the texts in `column` as hexadecimal text; null counts as empty. A column `into` is replaced."""

    @F.pandas_udf("string")
    def pack(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = []
            for part in slices(pa.record_batch({"text": pa.array(batch, pa.large_string())}), "text"):
                bins = signatures(part.column(0))
                packed = (bins[:, 0::2] << np.uint8(BITS)) | bins[:, 1::2]
                out += [row.tobytes().hex() for row in packed]
            yield pd.Series(out, dtype=object)

    return texts.withColumn(into, pack(column))


def _likeness(left: pd.Series, right: pd.Series) -> pd.Series:
    both = (left.notna() & right.notna()).to_numpy()
    result = np.full(len(left), np.nan)
    if both.any():
        a, b = (np.frombuffer(bytes.fromhex("".join(side[both])), np.uint8).reshape(-1, BINS * BITS // 8) for side in (left, right))
        apart = a ^ b
        agree = ((apart & 15 == 0).sum(axis=1) + (apart >> 4 == 0).sum(axis=1)) / BINS
        chance = 2.0**-BITS
        result[both] = np.clip((agree - chance) / (1 - chance), 0, 1)
    return pd.Series(result).astype(object).where(both, None)


def likeness(left: str | Column, right: str | Column) -> Column:
    """Estimated Jaccard similarity (0 to 1) of the five-word shingles behind two fingerprints; null if either is null."""
    return F.pandas_udf(_likeness, "double")(left, right)
