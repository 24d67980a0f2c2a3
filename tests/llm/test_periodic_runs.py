"""Periodic runs, against a search of every lag on small made-up texts."""

import random

import numpy as np
import pytest

from batchloom.llm.periodic_runs import find_runs, periodic_runs


def every_run(words):
    """Maximal stretches of the smallest period, by comparing all words at all lags."""
    found = []
    for lag in range(1, len(words) // 4 + 1):
        place = lag
        while place < len(words):
            end = place
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            start, length = place - lag, end - place + lag
            stretch = words[start:end]
            smaller = any(stretch[d:] == stretch[:-d] for d in range(1, lag))
            if length >= max(6, 4 * lag) and not smaller:
                found.append((start, length, lag))
            place = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_by_brute_force():
    draw = random.Random(5)
    for _ in range(1500):
        words = draw.choices(range(draw.randint(1, 4)), k=draw.randint(0, 60))
        for _ in range(draw.randint(0, 3)):
            at, period = draw.randint(0, len(words)), draw.choices(range(3), k=draw.randint(1, 9))
            words[at:at] = (period * 6)[: draw.randint(1, 6 * len(period))]
        assert find_runs(np.array(words, np.int64)) == every_run(words)


def test_a_period_whose_words_all_recur_within_it():
    a, b = list(range(10)), list(range(10, 20))
    period = [word for block in (a, a, a, b, a, b, b, b) for word in block]
    assert find_runs(np.array(period * 5, np.int64)) == every_run(period * 5) == [(0, 400, 80)]


def test_long_texts_of_few_words():
    assert find_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert find_runs(np.arange(300_000) % 7001) == [(0, 300_000, 7001)]
    with pytest.raises(ValueError):
        find_runs(np.zeros(9, np.int64), min_periods=2)


def test_runs_of_documents(spark):
    rows = [(1, "x a b\n a b a\tb a b y", "mine"), (1, "x a b\n a b a\tb a b y", "mine"), (None, None, None), (2, "", None), (3, "go " * 6, None), (4, "no no " * 5, None)]
    found = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string"))
    assert found.columns == ["doc_id", "n_words", "runs", "strongest", "collapsed"]
    got = sorted(((r["doc_id"], r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect()), key=str)
    one = (1, 10, [(1, 8, 2)], "x a b y")
    assert got == sorted([one, one, (None, 0, [], ""), (2, 0, [], ""), (3, 6, [(0, 6, 1)], "go"), (4, 5, [], "no no " * 4 + "no no")], key=str)
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).count() == 0


def test_strongest_run_has_the_most_periods(spark):
    text = "a b a b a b a b c d e c d e c d e c d e c f f f f f f g g g g g g"
    row = periodic_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert len(row["runs"]) == 4 and tuple(row["strongest"]) == (21, 6, 1)
