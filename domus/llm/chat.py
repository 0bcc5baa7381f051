"""Conversations as training text with marked turns and a loss mask over the assistant's words.

A turn reads `### role: text</turn>` and ends with a line break. Backslashes,
`###`, `</turn>` and, in roles, colons get a backslash in front, so every text
can be read back whatever it says.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domus.llm.strings import utf8

OPEN, MIDDLE, CLOSE = "### ", ": ", "</turn>\n"
LEARNED_ROLE = "assistant"
#: A conversation with more text goes on in further parts, so that no task holds all of it.
PART_BYTES = 16 << 20

_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
_TURN = re.compile(r"### ((?:[^\\:]|\\.)*+): ((?:[^\\<]|\\.|<(?!/turn>\n))*+)</turn>\n", re.DOTALL)


def escape(texts: pa.Array, *marks: str) -> pa.Array:
    """Put a backslash in front of backslashes and the given marks; nulls become empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for mark in ("\\", *marks):
        texts = pc.replace_substring(texts, mark, "\\" + mark)
    return texts


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted text."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def assemble(columns: list[pa.Array]) -> tuple[np.ndarray, np.ndarray]:
    """The rows' columns end to end in one buffer, and the offset at which each cell starts (and the last ends).

    Lengths give every cell's place; each column's bytes are then copied to
    their places at once.
    """
    cells = [utf8(column) for column in columns]
    lengths = np.stack([np.diff(offsets) for _, offsets in cells], axis=1)
    starts = np.concatenate([[0], np.cumsum(lengths.ravel())])
    out = np.empty(starts[-1], np.uint8)
    for k, (data, offsets) in enumerate(cells):
        shift = starts[:-1].reshape(lengths.shape)[:, k] - offsets[:-1]
        out[np.repeat(shift, lengths[:, k]) + np.arange(len(data))] = data
    return out, starts


def _constant(text: str, rows: int) -> pa.Array:
    return pa.array([text], pa.large_string()).take(pa.array(np.zeros(rows, np.int64)))


def _format(rows: pa.Table, begins: np.ndarray, parts: np.ndarray, schema: pa.Schema) -> pa.RecordBatch:
    """The formatted conversations that begin at the rows `begins`, numbered as `parts`."""
    key = rows.column(0).combine_chunks()
    n = len(key)
    roles = escape(rows.column("role").combine_chunks(), "###", "</turn>", ":")
    texts = escape(rows.column("text").combine_chunks(), "###", "</turn>")
    out, starts = assemble([_constant(OPEN, n), roles, _constant(MIDDLE, n), texts, _constant(CLOSE, n)])
    bounds = np.append(begins, n)
    whole = pa.LargeStringArray.from_buffers(len(begins), pa.py_buffer(starts[bounds * 5]), pa.py_buffer(out))
    letters = np.concatenate([[0], np.cumsum((out & 0xC0) != 0x80)])
    base = np.repeat(letters[starts[begins * 5]], np.diff(bounds))
    learned = np.flatnonzero(pc.fill_null(pc.equal(rows.column("role").combine_chunks(), LEARNED_ROLE), False).to_numpy(zero_copy_only=False))
    per_text = pa.array(np.searchsorted(learned, bounds).astype(np.int32))
    spans = [pa.ListArray.from_arrays(per_text, pa.array((letters[starts[learned * 5 + k]] - base[learned]).astype(np.int64))) for k in (3, 4)]
    return pa.RecordBatch.from_arrays([key.take(pa.array(begins)), pa.array(parts), whole.cast(pa.string()), *spans], schema=schema)


def _changes(key: pa.Array) -> np.ndarray:
    """True where a row's key is another than the row's before; nulls are equal to each other."""
    if len(key) < 2:
        return np.ones(len(key), bool)
    codes = key.dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    return np.concatenate([[True], codes[1:] != codes[:-1]])


def format_conversations(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One training text for each conversation from the columns `turn`, `role` and `text`.

    Returns `key`, `part` (from 0; only conversations beyond `PART_BYTES` have
    more than one, each of whole turns), `formatted`, and `loss_starts` and
    `loss_ends`: the code points of `formatted` between which the assistant's
    escaped texts stand. Turns stand in order of `turn`, nulls first, rows with
    equal turns by role and text; repeated rows stay. Null roles and texts are
    empty. Parts of a conversation follow each other within a partition.
    """
    kind = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[dict(turns.dtypes)[key]]
    schema = pa.schema([(key, kind), ("part", pa.int32()), ("formatted", pa.string()), ("loss_starts", pa.list_(pa.int64())), ("loss_ends", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Holds back the last conversation of each batch, as the next batch may go on with it."""
        held, last, part = None, None, 0
        for batch in batches:
            rows = pa.Table.from_batches([batch] if held is None else [*held, batch]).combine_chunks()
            begins = np.flatnonzero(_changes(rows.column(0).combine_chunks()))
            cut = rows.num_rows if rows.slice(begins[-1]).nbytes > PART_BYTES else int(begins[-1])
            if cut:
                begins = begins[begins < cut]
                parts = np.zeros(len(begins), np.int32)
                parts[0] = part + 1 if (rows.column(0)[0].as_py(),) == last else 0
                yield _format(rows.slice(0, cut), begins, parts, schema)
                last, part = (rows.column(0)[cut - 1].as_py(),), int(parts[-1])
            held = rows.slice(cut).to_batches() or None
        if held:
            rows = pa.Table.from_batches(held)
            going_on = (rows.column(0)[0].as_py(),) == last
            yield _format(rows, np.array([0]), np.array([part + 1 if going_on else 0], np.int32), schema)

    ordered = turns.select(key, "turn", "role", "text").repartition(key).sortWithinPartitions(key, "turn", "role", "text")
    return ordered.mapInArrow(run, f"{key} {dict(turns.dtypes)[key]}, part int, formatted string, loss_starts array<long>, loss_ends array<long>")
