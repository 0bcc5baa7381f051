"""Language identification by word frequencies, with character n-grams for words never seen.

A word that the model knows scores by its log frequency in each language. For
any other word the longest character n-grams that the model knows decide, and
shorter ones only where none of a length is known. Both kinds of frequencies
are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
_CACHED_WORDS = 200_000
#: Parts of a language's words that are ranked on their own first.
_PARTS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Rows of `logs` hold log frequencies by language; `terms` gives the row of a whole word or a padded n-gram.

    Words stand in `terms` as they are, n-grams behind their length, such as `3: th`.
    Row 0 is neutral and serves words of which nothing is known.
    """

    languages: tuple[str, ...]
    terms: dict[str, int]
    logs: np.ndarray
    longest: int

    def rows(self, word: str) -> list[int]:
        """The rows that speak for a word: its own, or those of its longest known n-grams."""
        if (known := self.terms.get(word)) is not None:
            return [known]
        padded = f" {word} "
        for size in range(min(self.longest, len(padded)), 0, -1):
            found = [self.terms.get(f"{size}:{padded[i : i + size]}") for i in range(len(padded) - size + 1)]
            if found := [row for row in found if row is not None]:
                return found
        return [0]


class _Scorer:
    """Scores texts one after another and keeps the scores of words met before."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self.known: dict[str, int] = {}
        self.scores = np.zeros((1024, len(model.languages)))

    def _learn(self, words: list[str]) -> None:
        first, rows = len(self.known), [self.model.rows(word) for word in words]
        while first + len(words) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        sizes = np.array([len(r) for r in rows])
        sums = np.add.reduceat(self.model.logs[[i for r in rows for i in r]], np.cumsum(sizes) - sizes)
        self.scores[first : first + len(words)] = sums / sizes[:, None]
        self.known.update(zip(words, range(first, first + len(words))))

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = Counter(WORD.findall(text.lower())) if text else Counter()
        for word in [word for word in counts if not word.isalpha()]:
            # Signs such as ½ and ² pass for letters there, and part words here.
            n = counts.pop(word)
            for part in "".join(sign if sign.isalpha() else " " for sign in word).split():
                counts[part] += n
        if not counts or not self.model.languages:
            return UNKNOWN, 0.0
        if len(self.known) > _CACHED_WORDS:
            self.known.clear()
        if new := [word for word in counts if word not in self.known]:
            self._learn(new)
        total = np.fromiter(counts.values(), float, len(counts)) @ self.scores[[self.known[word] for word in counts]]
        best = int(total.argmax())
        return self.model.languages[best], 1 / float(np.exp(np.maximum(total - total[best], -700)).sum())


def _relative(rows: list, languages: tuple[str, ...]) -> tuple[list[str], np.ndarray]:
    """Terms and their log frequencies with add-one smoothing, less their mean over the languages."""
    terms = sorted({row["term"] for row in rows})
    row_of, column_of = {t: i for i, t in enumerate(terms)}, {name: i for i, name in enumerate(languages)}
    counts = np.ones((len(terms), len(languages)))
    for row in rows:
        counts[row_of[row["term"]], column_of[row["lang"]]] += row["n"]
    logs = np.log(counts / counts.sum(axis=0))
    return terms, logs - logs.mean(axis=1, keepdims=True)


def fit(labelled: DataFrame, max_texts: int = 1_500, max_words: int = 20_000, max_grams: int = 10_000,
        longest: int = 4, max_languages: int = 200) -> LanguageModel:
    """Learn a model from the columns `text` and `lang`.

    About `max_texts` texts of each language are used, all of a rare one,
    picked by a hash of the text; copies of a text teach once. Of each language
    the `max_words` most frequent words and, for every length up to `longest`,
    the `max_grams` most frequent n-grams are kept, and of all labels the
    `max_languages` with most texts, so the model's size is bounded. Rows
    without text or language teach nothing; without any labelled row the model
    answers `und` for every text.
    """
    labelled = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("text", "lang")
    sizes = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    shares = F.create_map(*[F.lit(v) for row in sizes for v in (row["lang"], math.ceil(1_000_000 * min(1.0, max_texts / row["count"])))])
    chosen = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.try_element_at(shares, "lang") if sizes else F.lit(False)
    sample = labelled.where(chosen).distinct()
    words = (
        sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
        .where(F.col("word") != "")
        .groupBy("lang", "word").agg(F.count("*").alias("n")).persist()
    )
    grams = (
        words.select("lang", "n", F.concat(F.lit(" "), "word", F.lit(" ")).alias("padded"), F.explode(
            F.sequence(F.lit(1), F.lit(longest))).alias("size"))
        .where(F.length("padded") >= F.col("size"))
        .select("lang", "n", "size", F.explode(F.expr(
            "transform(sequence(1, length(padded) - size + 1), i -> concat(size, ':', substr(padded, i, size)))")).alias("term"))
        .groupBy("lang", "size", "term").agg(F.sum("n").alias("n"))
    )
    word_rows = _most_frequent(words.withColumnRenamed("word", "term"), max_words, "lang")
    gram_rows = _most_frequent(grams, max_grams, "lang", "size")
    words.unpersist()
    languages = tuple(sorted({row["lang"] for row in word_rows}))
    word_terms, word_logs = _relative(word_rows, languages)
    gram_terms, gram_logs = _relative(gram_rows, languages)
    terms = {term: i for i, term in enumerate(word_terms + gram_terms, 1)}
    return LanguageModel(languages, terms, np.concatenate([np.zeros((1, len(languages))), word_logs, gram_logs]), longest)


def _most_frequent(counts: DataFrame, most: int, *within: str) -> list:
    """The rows with the `most` highest counts within each group; parts of a group are cut down first, then the whole."""
    parted = counts.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(_PARTS)))
    for groups in ((*within, "part"), within):
        rank = F.row_number().over(Window.partitionBy(*groups).orderBy(F.desc("n"), "term"))
        parted = parted.withColumn("rank", rank).where(F.col("rank") <= most).drop("rank")
    return parted.select("lang", "term", "n").collect()


def identify(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and `score` (probability, 0 to 1), judged by the column `text` alone.

    A text that is null or has no letter is `und` with score 0. On equal scores
    the language first in alphabetical order wins. Columns of the given names
    are replaced.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            yield pd.DataFrame([scorer.predict(text) for text in batch], columns=["lang_pred", "score"])

    # The texts' own columns travel in one, so that none of their names can clash.
    own = [c for c in texts.columns if c not in ("lang_pred", "score")]
    found = texts.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"), predict("text").alias("language"))
    return found.select(*[F.col("row").getField(c).alias(c) for c in own], "language.lang_pred", "language.score")
