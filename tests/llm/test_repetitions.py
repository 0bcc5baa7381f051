"""Repetitions equal a search over all starts and periods, on random rows of words and on odd texts."""

import random

import numpy as np
import pytest

from domus.llm.periodic import find_repetitions


def all_runs(words):
    """Every stretch of 6 words and 4 periods at least that no neighbour extends, with its smallest period."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for i, equal in enumerate(same):
            if equal and start is None:
                start = i
            elif not equal and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda run: (run[0], run[2]))


def said_once(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    rows = [None, "", " \n\t", "a " * 5, "a " * 6, "x" * 50_000, "said once. " * 4000, "  a b" * 9]
    for _ in range(300):
        letters, words = draw.choice(["ab", "abc", "abcdefghijklmnopqrstuvwxyz"]), []
        for _ in range(draw.randint(1, 4)):
            phrase = draw.choices(letters, k=draw.randint(1, 60))
            words += (phrase * 8)[: draw.randint(1, 7 * len(phrase))]
        rows.append(draw.choice([" ", "\n", " \t"]).join(words))
    return rows


def test_equal_to_a_search_over_all_periods(spark, texts):
    # The columns `runs` and `collapsed` are replaced.
    frame = spark.createDataFrame([(i, text, "old", 1) for i, text in enumerate([*texts, texts[-1]])], "id int, text string, runs string, collapsed int")
    found = find_repetitions(frame)
    assert found.columns == ["id", "text", "runs", "collapsed"]
    for row in found.collect():
        words = [w.decode() for w in (row.text or "").encode().split()]
        want = all_runs(words) if len(words) < 5000 else [(0, len(words), 2)]
        assert ([tuple(run) for run in row.runs], row.collapsed) == (want, said_once(words, want)), row.id


def test_long_periods(spark):
    words = [str(n) for n in np.random.default_rng(1).integers(0, 10**6, 30_000)]
    text = " ".join(["start", *words * 4, *words[:77], "end"])
    (row,) = find_repetitions(spark.createDataFrame([(text,)], "text string")).collect()
    assert [tuple(run) for run in row.runs] == [(1, 120_077, 30_000)]
    assert row.collapsed == " ".join(["start", *words, "end"])


def test_an_empty_table(spark):
    assert find_repetitions(spark.createDataFrame([], "text string")).collect() == []
