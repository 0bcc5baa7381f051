"""Texts rearranged so that a model learns to fill in their middle, and put back in order.

A text is cut between lines into prefix, middle and suffix, and these are
written in another order behind marks. Texts travel as pieces of whole lines,
keyed by their text and their place in the output. One shuffle brings the
pieces of a text together in order, so that a reader sees them one after
another and never needs a whole text. Sorting the same pieces by their place in
the original gives the text back; as they lie in the right partition already,
this takes no second shuffle.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Orders of the output: the text as it was, the suffix first, or the prefix first.
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
#: Characters of a piece; a piece ends with a line where one ends within it.
PIECE_CHARS = 1 << 15
#: Characters that a task puts in order; more texts take more tasks.
TASK_CHARS = 1 << 27

_LINE_END = re.compile("\n")
_ORIGINAL = (PREFIX, MIDDLE, SUFFIX)


class Head(NamedTuple):
    """What comes before the pieces of a text; the lengths are those of prefix and middle, None if the text is plain."""

    key: object
    n_lines: int
    form: str
    prefix_chars: int | None
    middle_chars: int | None


def _cuts(text: str, key: object, seed: int, percent: int, suffix_first_percent: int) -> tuple[Head, int, int]:
    """The head of a text, and where its middle begins and ends."""
    ends = [m.end() for m in _LINE_END.finditer(text)]
    if len(text) > (ends[-1] if ends else 0):
        ends.append(len(text))
    draws = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    first, second, chosen, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or chosen % 100 >= percent or any(mark in text for mark in _ORIGINAL):
        return Head(key, len(ends), PLAIN, None, None), 0, 0
    begin, end = sorted([0, *ends][draw % (len(ends) + 1)] for draw in (first, second))
    return Head(key, len(ends), SUFFIX_FIRST if order % 100 < suffix_first_percent else PREFIX_FIRST, begin, end - begin), begin, end


def _pieces(text: str) -> Iterator[str]:
    start = 0
    while start < len(text):
        end = start + PIECE_CHARS
        if end < len(text):
            end = text.rfind("\n", start, end) + 1 or end
        yield text[start:end]
        start = end


def _output(text: str, head: Head, begin: int, end: int) -> Iterator[str]:
    """Marks and pieces in the order of the output."""
    if head.form == PLAIN:
        yield from _pieces(text)
        return
    parts = {PREFIX: text[:begin], MIDDLE: text[begin:end], SUFFIX: text[end:]}
    for mark in (SUFFIX, PREFIX, MIDDLE) if head.form == SUFFIX_FIRST else (PREFIX, SUFFIX, MIDDLE):
        yield mark
        yield from _pieces(parts[mark])


def _by_text(place: tuple) -> int:
    """Partition of a piece: that of its text."""
    return zlib.crc32(repr(place[0]).encode())


def rearrange(texts: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 7, percent: int = 100,
              suffix_first_percent: int = 50) -> RDD:
    """The outputs of all texts as pairs of a place and a piece, text by text and in order.

    A text's first piece is its `Head`; the others are strings that make up its
    output: `<P>`prefix`<S>`suffix`<M>`middle, or `<S>`suffix`<P>`prefix`<M>`middle
    for `suffix_first_percent` of them. Where the parts begin, and which texts are
    changed (`percent`), follows from `seed` and the key alone. A text that is
    empty, null (taken as empty) or holds one of the marks stays plain. Rows are
    told apart by their place in the input, so keys may be null or repeated.
    """
    def emit(split: int, rows: Iterator) -> Iterator[tuple]:
        for number, (own_key, own_text) in enumerate(rows):
            own_text = own_text or ""
            head, begin, end = _cuts(own_text, own_key, seed, percent, suffix_first_percent)
            yield ((split, number), 0), head
            for place, piece in enumerate(_output(own_text, head, begin, end), 1):
                yield ((split, number), place), piece

    # Well compressed files hold far more text than their size tells, so tasks follow the texts themselves.
    chars = texts.agg(F.sum(F.length(text))).first()[0] or 0
    rows = texts.select(key, text).rdd
    return rows.mapPartitionsWithIndex(emit).repartitionAndSortWithinPartitions(max(rows.getNumPartitions(), 1 + chars // TASK_CHARS), _by_text)


def _to_origin(pieces: Iterator[tuple]) -> Iterator[tuple]:
    """Give each piece its place in the original text, which follows from the form and the marks; these go."""
    part = 0
    for (text, place), piece in pieces:
        if isinstance(piece, Head):
            plain, part = piece.form == PLAIN, 0
            yield (text, (-1, 0)), piece
        elif not plain and piece in _ORIGINAL:
            part = _ORIGINAL.index(piece)
        else:
            yield (text, (part, place)), piece


def restore(outputs: RDD) -> RDD:
    """The original texts of what `rearrange` returns, in the same form, read back from the outputs."""
    return outputs.mapPartitions(_to_origin, preservesPartitioning=True).repartitionAndSortWithinPartitions(outputs.getNumPartitions(), _by_text)


def _by_head(pieces: Iterator[tuple]) -> Iterator[tuple[Head, Iterator[str]]]:
    for _, own in groupby(pieces, lambda row: row[0][0]):
        yield next(own)[1], (piece for _, piece in own)


def digests(pieces: RDD) -> RDD:
    """The `Head` and the SHA-256 of each text, in UTF-8, taken piece by piece."""
    def run(rows: Iterator[tuple]) -> Iterator[tuple[Head, str]]:
        for head, own in _by_head(rows):
            digest = hashlib.sha256()
            for piece in own:
                digest.update(piece.encode())
            yield head, digest.hexdigest()

    return pieces.mapPartitions(run)


def whole_texts(pieces: RDD, key: str = "doc_id long") -> DataFrame:
    """One row for each text: its key (name and type are given), its `form`, and its pieces joined as `text`."""
    return pieces.mapPartitions(lambda rows: ((head.key, head.form, "".join(own)) for head, own in _by_head(rows))).toDF(
        f"{key}, form string, text string")
