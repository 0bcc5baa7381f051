"""Rules that tell readable prose from junk: simple counts, and how far a text's make-up is from its language's.

For every language the shares of its character classes and of its most common
words are taken from all labelled texts. A text is compared with each language
by Jensen-Shannon distance (0: same shares, 1: nothing in common) and judged by
the nearest one. A short text's shares are chance, so lengths below which a
distance doesn't count guard both comparisons.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from domus.llm.derived import add_columns
from domus.llm.strings import slices, utf8

#: Most common words of a language that are compared, and languages with most words that are known.
COMMON_WORDS, LANGUAGES = 20, 200
#: Distances from which on a text is dropped, and the characters and words below which they don't count.
CLASS_LIMIT, WORD_LIMIT = 0.3, 0.3
CLASS_GUARD, WORD_GUARD = 200, 100
#: Fewer words than this, or a larger percentage of words in repeated windows of three, is no prose.
LEAST_WORDS, MOST_REPEATED = 50, 50

# Classes of UTF-8 bytes. A character beyond ASCII counts by its first byte; the others have the last class and don't count.
_CLASSES = ("blank", "symbol", "lower", "upper", "digit", "sign", "foreign", "rest")
_BLANK, _SYMBOL, _SIGN, _REST = (_CLASSES.index(c) for c in ("blank", "symbol", "sign", "rest"))
_CLASS_OF = np.full(256, _SIGN, np.uint8)
for _first, _last, _name in (("a", "z", "lower"), ("A", "Z", "upper"), ("0", "9", "digit"), ("\t", "\r", "blank"), (" ", " ", "blank")):
    _CLASS_OF[ord(_first) : ord(_last) + 1] = _CLASSES.index(_name)
_CLASS_OF[list(b"#*$%&|<>")] = _SYMBOL
_CLASS_OF[0x80:0xC0], _CLASS_OF[0xC0:] = _REST, _CLASSES.index("foreign")

#: Distinct words that a task counts before it passes them on, and the share of the words counted that is worth passing on.
_HELD_WORDS, _WORTH = 300_000, 1e-5


@dataclass(frozen=True)
class References:
    """Shares of character classes and of common words (and, last, of all others) by language; `places` finds a common word's column."""

    languages: tuple[str, ...]
    classes: np.ndarray
    words: np.ndarray
    columns: np.ndarray
    places: dict[bytes, int]


def _class_counts(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    classes = _CLASS_OF[data]
    return np.stack([np.bincount(classes[a:b], minlength=len(_CLASSES)) for a, b in zip(offsets[:-1], offsets[1:])])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character classes (`term` is null) and words by language; words too rare to matter in what a task holds are left out."""
    classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(len(_CLASSES), np.int64))
    words: dict[str, Counter] = defaultdict(Counter)

    def passed_on() -> pa.RecordBatch:
        rows = [(lang, None, counts.tolist(), int(words[lang].total())) for lang, counts in classes.items()]
        rows += [(lang, word.decode(), None, n) for lang, counts in words.items()
                 for least in [_WORTH * counts.total()] for word, n in counts.items() if n >= least]
        classes.clear()
        words.clear()
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (
            pa.string(), pa.string(), pa.list_(pa.int64()), pa.int64()))], names=["lang", "term", "classes", "n"])

    for batch in batches:
        for part in slices(batch, "text"):
            counts = _class_counts(part.column("text"))
            for lang, text, own in zip(part.column("lang").to_pylist(), part.column("text").to_pylist(), counts):
                classes[lang] += own
                words[lang].update(text.encode().lower().split())
            if sum(map(len, words.values())) > _HELD_WORDS:
                yield passed_on()
    if classes:
        yield passed_on()


def learn_references(labelled: DataFrame) -> References:
    """The make-up of each language in the columns `text` and `lang`; rows without either teach nothing.

    All texts count. A word's share may come out too small by 1 in 100,000.
    Only the `LANGUAGES` labels with the most words are kept.
    """
    counts = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang").mapInArrow(
        _count, "lang string, term string, classes array<long>, n long")
    sums = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.array(*[F.sum(F.get("classes", F.lit(i))) for i in range(len(_CLASSES))]).alias("classes"))
    # A language's row of classes comes first, as a null term; then its most common words with a letter.
    order = Window.partitionBy("lang").orderBy(F.col("term").isNotNull(), F.desc("n"), "term")
    top = sums.where(F.col("term").isNull() | F.col("term").rlike(r"\p{L}")).withColumn("place", F.row_number().over(order)).where(
        F.col("place") <= COMMON_WORDS + 1)
    whole = F.max(F.when(F.col("term").isNull(), F.struct("n", "classes")))
    rows = top.groupBy("lang").agg(
        whole["n"].alias("total"), whole["classes"].alias("classes"),
        F.sort_array(F.collect_list(F.when(F.col("term").isNotNull(), F.struct("place", "term", "n")))).alias("words")
    ).where("total > 0").orderBy(F.desc("total"), "lang").limit(LANGUAGES).collect()

    places: dict[bytes, int] = {}
    columns = np.full((len(rows), COMMON_WORDS), -1)
    words = np.zeros((len(rows), COMMON_WORDS + 1))
    for i, row in enumerate(rows):
        for k, word in enumerate(row["words"]):
            columns[i, k] = places.setdefault(word["term"].encode(), len(places))
            words[i, k] = word["n"] / row["total"]
        words[i, -1] = 1 - words[i].sum()
    classes = np.array([row["classes"] for row in rows], float).reshape(-1, len(_CLASSES))[:, :_REST]
    return References(tuple(row["lang"] for row in rows), classes / np.maximum(classes.sum(axis=1, keepdims=True), 1), words, columns, places)


def distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance of shares along the last axis, to base 2."""
    middle = (left + right) / 2
    parts = [side * np.log2(np.where(side > 0, side, 1) / np.where(side > 0, middle, 1)) for side in (left, right)]
    return np.sqrt(np.clip(sum(parts).sum(axis=-1) / 2, 0, 1))


def _repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words that occurs more than once."""
    windows = list(zip(words, islice(words, 1, None), islice(words, 2, None)))
    if len(set(windows)) == len(windows):
        return 0
    often = Counter(windows)
    held = np.zeros(len(words), bool)
    at = np.flatnonzero(np.fromiter((often[w] > 1 for w in windows), bool, len(windows)))
    for k in range(3):
        held[at + k] = True
    return int(held.sum())


def _judged(texts: pa.Array, known: References) -> list[pa.Array]:
    classes = _class_counts(texts)
    common = np.zeros((len(texts), len(known.places) + 1))
    rows = []
    for i, text in enumerate(texts.cast(pa.large_binary()).to_pylist()):
        words = (text or b"").split()
        lines = [line for line in (text or b"").split(b"\n") if line.strip()]
        rows.append((len(words), len(lines) - len(set(lines)), _repeated_words(words)))
        for word in map(bytes.lower, words):
            if (place := known.places.get(word)) is not None:
                common[i, place] += 1
    n_words, n_dup_lines, n_repeat_words = np.array(rows, np.int64).reshape(-1, 3).T
    n_chars = classes[:, :_REST].sum(axis=1)
    failed = (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)
    by_class = by_word = np.zeros(len(texts))
    if known.languages:
        # The last column of `common` stays 0 and stands for words that a language lacks.
        own = common[:, known.columns] / np.maximum(n_words, 1)[:, None, None]
        own = np.concatenate([own, 1 - own.sum(axis=2, keepdims=True)], axis=2)
        shares = classes[:, None, :_REST] / np.maximum(n_chars, 1)[:, None, None]
        by_class, by_word = distance(shares, known.classes), distance(own, known.words)
        nearest = (by_class + by_word).argmin(axis=1)[:, None]
        by_class, by_word = (np.take_along_axis(d, nearest, axis=1)[:, 0] for d in (by_class, by_word))
    far = (by_class >= CLASS_LIMIT) & (n_chars >= CLASS_GUARD) | (by_word >= WORD_LIMIT) & (n_words >= WORD_GUARD)
    columns = (n_words, n_chars - classes[:, _BLANK], classes[:, _SYMBOL], n_dup_lines, n_repeat_words, failed, ~failed & ~far, by_class, by_word)
    return [pa.array(column) for column in columns]


def judge(texts: DataFrame, references: References, column: str = "text") -> DataFrame:
    """Add what the rules find in `column`, and `kept`: whether the text is readable prose.

    Words are parted by ASCII white space. `word_chars` are the characters in
    words, `n_symbols` those of `#*$%&|<>`, `n_dup_lines` the lines with a word
    that are equal to an earlier one, `n_repeat_words` the words in windows of
    three words that occur more than once. `base_failed` marks texts that are too
    short or repeat themselves too much; null counts as empty and fails.
    `class_distance` and `word_distance` are those to the nearest language; where
    none is known they are 0 and drop nothing. Columns of these names are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(references)
    return add_columns(
        texts, column, "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
        "kept boolean, class_distance double, word_distance double", lambda part: _judged(part, shared.value))
