"""Numpy views of Arrow text columns, and hashes of their words and word shingles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The column's UTF-8 bytes end to end, and where each value starts (one more offset than values); nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit of the result depends on every bit given."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_A
    values = (values ^ (values >> np.uint64(27))) * _MIX_B
    return values ^ (values >> np.uint64(31))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z taken as a-z, and where each text's words start. Space and bytes 9 to 13 part words."""
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    of_text = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), of_text
    letters = data[solid]
    letters = letters + ((letters >= 65) & (letters <= 90)) * np.uint8(32)
    first = (np.cumsum(solid) - 1)[starts]
    lengths = np.diff(first, append=len(letters))
    place = np.arange(len(letters)) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(int(lengths.max()), _ODD))
    return mix(np.add.reduceat((letters + np.uint64(1)) * powers[place], first)), of_text


def shingles(words: np.ndarray, of_text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within a text, and where each text's runs start.

    A text with fewer words has one run, its whole sequence; a text without words has none.
    """
    n = len(words)
    at = np.arange(n)
    text = np.repeat(np.arange(len(of_text) - 1), np.diff(of_text))
    left = of_text[text + 1] - at
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out = mix(out * _ODD + np.where(left > k, padded[k : n + k], np.uint64(0)))
    keep = (left >= size) | (at == of_text[text])
    return out[keep], np.concatenate([[0], np.cumsum(keep)])[of_text]


def slices(batch: pa.RecordBatch, column: str, limit: int = 1 << 20):
    """Parts of a batch whose texts in `column` hold about `limit` bytes each; a longer text stands alone."""
    _, offsets = utf8(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def runs(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each run of equal keys, also where it goes on in the next batch."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        values = np.stack([batch.column(key).to_numpy() for key in keys], axis=1)
        begins = np.flatnonzero(np.concatenate([[True], (values[1:] != values[:-1]).any(axis=1)]))
        for start, end in zip(begins, [*begins[1:], len(values)]):
            if held and tuple(values[start]) != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = tuple(values[start])
    if held:
        yield pa.Table.from_batches(held)
