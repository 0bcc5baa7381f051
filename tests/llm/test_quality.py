"""The rules count as plain Python does, keep prose and drop what is made up otherwise."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from domus.llm.quality import distance, judge, learn_references

WORDS = {"aa": "the of and to in is that it for was".split(), "bb": "der die und von zu den das mit sich des".split()}


def prose(lang, seed, words=150):
    """Made-up prose: half of it common words of the language."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS[lang]) if draw.random() < 0.5 else "".join(draw.choices("aeiounrst", k=6)) for _ in range(words)) + "."


@pytest.fixture(scope="module")
def known(spark):
    rows = [(prose(lang, i), lang) for lang in WORDS for i in range(60)] + [(None, "aa"), ("text", None), ("", "cc")]
    return learn_references(spark.createDataFrame(rows, "text string, lang string"))


def test_references_are_the_shares_of_all_texts(known):
    assert known.languages[:2] == ("aa", "bb")
    counts = Counter(word for i in range(60) for word in prose("aa", i).split())
    common = {word: n for word, n in counts.items() if word in WORDS["aa"]}
    own = {word.decode(): known.words[0, k] for word, place in known.places.items() for k in np.flatnonzero(known.columns[0] == place)}
    assert all(math.isclose(own[word], n / counts.total()) for word, n in common.items())
    assert np.allclose(known.words.sum(axis=1), 1) and math.isclose(known.classes[0].sum(), 1)


def test_prose_stays_and_junk_goes(spark, known):
    rows = [(1, prose("aa", 900)), (2, prose("bb", 901)), (3, prose("aa", 902).upper()), (4, " ".join(f"{i}|{i * i}" for i in range(300))),
            (5, " ".join("".join(random.Random(i).choices("aeiounrst", k=6)) for i in range(300))), (6, prose("aa", 903, 20)), (7, "buy now " * 200),
            (8, None), (9, prose("bb", 904, 60).replace("und", "qqq"))]
    found = {r.id: r for r in judge(spark.createDataFrame(rows, "id int, text string"), known).collect()}
    assert [i for i, r in found.items() if r.kept] == [1, 2, 9]
    assert [i for i, r in found.items() if r.base_failed] == [6, 7, 8]


def test_counts(spark, known):
    rows = ["a b c a b c d", "#tag & <b>\n\n#tag & <b>\n \n \nÄ ß x\rx\n", "", None, "one", "x y " * 30, "é" * 5000 + "\n" + "é" * 5000]
    frame = spark.createDataFrame([(i, t, "old") for i, t in enumerate(rows)], "id int, text string, kept string")
    for row in judge(frame, known).collect():
        text = row.text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        often = {i + k for i, w in enumerate(windows) for k in range(3) if windows.count(w) > 1}
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(often))


def test_without_labels_only_the_counts_decide(spark):
    none = learn_references(spark.createDataFrame([], "text string, lang string"))
    rows = judge(spark.createDataFrame([(prose("aa", 1).upper(),), ("short",)], "text string"), none).collect()
    assert [r.kept for r in rows] == [True, False]


def test_distance():
    assert distance(np.array([1.0, 0]), np.array([0, 1.0])) == 1
    assert distance(np.array([0.5, 0.5]), np.array([0.5, 0.5])) == 0
    assert math.isclose(distance(np.array([1.0, 0]), np.array([0.5, 0.5])), 0.5579230452841438)
