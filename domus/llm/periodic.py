"""Stretches of a text that say the same words over and over, and the text with each said once.

Short periods are found by comparing every word with the one a fixed number of
words later. Longer ones are found in scales: a scale looks at runs of words
(grams) at least as long as its periods, and of these only at minimizers, the
grams whose hash is least in some window. Which grams these are depends on the
window's words alone, so inside a repetition they recur at exactly its period:
neighbouring minimizers of equal hash give the period and a place from which
the repetition is extended word by word. The work grows with the length of the
text and only with the logarithm of the longest period.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from domus.llm.derived import add_columns
from domus.llm.strings import mix

#: A repetition has this many words at least, and this many times its period.
LEAST_WORDS, LEAST_TURNS = 6, 4
#: Periods up to this one are found by direct comparison; the scales above double.
SHORT = 8

_BASE = 0x9E3779B97F4A7C15
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _numbered(texts: list[list[bytes]]) -> np.ndarray:
    """The words of all texts as numbers, equal words alike; each text ends with a number that occurs once."""
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(word, len(known)) for words in texts for word in (*words, b"")], np.int64)
    ends = np.cumsum([len(words) + 1 for words in texts]) - 1
    numbers[ends] = -1 - np.arange(len(ends))
    return numbers


def _long_enough(length: np.ndarray, period: np.ndarray | int) -> np.ndarray:
    return length >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)


def _by_lag(words: np.ndarray, lag: int) -> np.ndarray:
    """Rows of start, length and period of all stretches with the period `lag`."""
    same = np.concatenate([[False], words[:-lag] == words[lag:], [False]])
    edges = np.flatnonzero(same[1:] != same[:-1])
    start, length = edges[::2], edges[1::2] - edges[::2] + lag
    long = _long_enough(length, lag)
    return np.stack([start[long], length[long], np.full(long.sum(), lag)], axis=1)


def _windows(values: np.ndarray, width: int, ufunc: np.ufunc, fill: int) -> np.ndarray:
    """`ufunc` (a minimum or maximum) over the `width` values from each place on, in the same time for any width."""
    n = len(values)
    blocks = np.full((n + 2 * width - 1) // width * width, fill, np.uint64)
    blocks[:n] = values
    blocks = blocks.reshape(-1, width)
    onward = ufunc.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    upto = ufunc.accumulate(blocks, axis=1).ravel()
    return ufunc(onward[:n], upto[width - 1 : width - 1 + n])


def _seeds(grams: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of minimizers and their distance to the next equal one, where it is a period of this scale."""
    hashes, width = mix(grams), size // 2
    least = _windows(hashes, width, np.minimum, np.iinfo(np.uint64).max)
    # A place is a minimizer if one of the windows that hold it has its hash as the least.
    greatest = _windows(least[::-1], width, np.maximum, 0)[::-1]
    at = np.flatnonzero(greatest == hashes)
    at = at[np.argsort(hashes[at], kind="stable")]
    lag = np.diff(at)
    paired = (hashes[at[1:]] == hashes[at[:-1]]) & (lag > size // 2) & (lag <= size)
    return at[:-1][paired], lag[paired]


def _agree(left: np.ndarray, right: np.ndarray) -> int:
    """How many values from the start on are equal."""
    most, done, step = min(len(left), len(right)), 0, 32
    while done < most:
        apart = left[done : done + step] != right[done : done + step][: len(left) - done]
        if apart.any():
            return done + int(apart.argmax())
        done, step = done + len(apart), 2 * step
    return done


def _extended(words: np.ndarray, at: np.ndarray, lags: np.ndarray) -> list[tuple[int, int, int]]:
    """The stretches around the seeds, each once."""
    found, reached, last = [], -1, 0
    order = np.lexsort([at, lags])
    for place, lag in zip(at[order].tolist(), lags[order].tolist()):
        if lag == last and place < reached:
            continue
        after = _agree(words[place : len(words) - lag], words[place + lag :])
        before = _agree(words[:place][::-1], words[lag : place + lag][::-1])
        reached, last = place + after, lag
        length = before + after + lag
        if length >= LEAST_TURNS * lag:
            found.append((place - before, length, lag))
    return found


def repetitions(words: np.ndarray) -> np.ndarray:
    """All repetitions in a row of numbered words, as rows of start, length and period, by start and period.

    Texts follow each other, each with a negative number at its end that occurs once.
    """
    found = [_by_lag(words, lag) for lag in range(1, min(SHORT, len(words) // 2) + 1)]
    # Texts too short for a scale's periods leave the search.
    part, place = words, np.arange(len(words))
    grams, size = mix(words.view(np.uint64)), 1
    while True:
        size *= 2
        half = size // 2
        grams = grams * np.uint64(pow(_BASE, half, 1 << 64)) + np.concatenate([grams[half:], np.zeros(min(half, len(grams)), np.uint64)])
        if half < SHORT:
            continue
        ends = np.flatnonzero(part < 0)
        sizes = np.diff(ends, prepend=-1)
        stay = np.repeat(sizes > LEAST_TURNS * (half + 1), sizes)
        part, place, grams = part[stay], place[stay], grams[stay]
        if not len(part):
            break
        found += [[(place[start], length, lag)] for start, length, lag in _extended(part, *_seeds(grams, size))]
    runs = np.concatenate([np.zeros((0, 3), np.int64), *found]).astype(np.int64)
    # A multiple of a period is a period of the same stretch; the smallest counts.
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    first = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words said once."""
    words = [(text or b"").split() for text in texts.cast(pa.large_binary()).to_pylist()]
    starts = np.cumsum([0] + [len(w) + 1 for w in words])
    runs = repetitions(_numbered(words))
    cover = np.zeros(starts[-1] + 1, np.int64)
    np.add.at(cover, runs[:, 0] + runs[:, 2], 1)
    np.add.at(cover, runs[:, 0] + runs[:, 1], -1)
    said = np.cumsum(cover) == 0
    of_text = np.searchsorted(runs[:, 0], starts)
    kept = []
    for i, own in enumerate(words):
        if of_text[i] < of_text[i + 1]:
            own = [word for word, first in zip(own, said[starts[i] : starts[i + 1]].tolist()) if first]
        kept.append(b" ".join(own))
    begins = runs[:, 0] - np.repeat(starts[:-1], np.diff(of_text))
    rows = pa.StructArray.from_arrays([pa.array(begins), pa.array(runs[:, 1]), pa.array(runs[:, 2])], fields=list(_RUN))
    return pa.ListArray.from_arrays(pa.array(of_text, pa.int32()), rows), pa.array(kept, pa.binary()).cast(pa.string())


def find_repetitions(texts: DataFrame, column: str = "text") -> DataFrame:
    """Add the repetitions of `column` as `runs` and the text without them as `collapsed`.

    Words are parted by ASCII white space and compared as they are written. A
    run is a stretch of `LEAST_WORDS` words and `LEAST_TURNS` periods at least
    that goes on in neither direction: `start` (number of its first word, from
    0), `length` and smallest `period`, in words. `collapsed` holds the words
    outside runs and each run's first period, joined by single spaces. Null or
    empty texts have no runs and an empty `collapsed`. Columns of these two
    names are replaced; all others stay.
    """
    return add_columns(texts, column, "runs array<struct<start:long,length:long,period:long>>, collapsed string", _collapse)
