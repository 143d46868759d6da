"""Runs of repeated words against a search at every distance; all texts are made up for the tests."""

import random
import re

import numpy as np
import pytest

from riskframe.llm.repetitions import find_runs, runs_in
from riskframe.llm.words import mixed


def plain_runs(words, rounds=4, least_words=6):
    """Compare all words with those at every distance; the smallest distance names a stretch."""
    found = {}
    for period in range(1, len(words) // rounds + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(least_words, rounds * period):
                    found.setdefault((start, i + period), period)
                start = None
    return sorted((a, b - a, period) for (a, b), period in found.items())


def looping_words(rng, kinds, size):
    words = []
    while len(words) < size:
        words += [f"w{rng.randrange(kinds)}" for _ in range(rng.randrange(1, 9))] * rng.choice([1, 1, 2, 3, 5, 9])
    return words


@pytest.mark.parametrize("rounds", [3, 4, 6])
def test_runs_equal_plain_search(rounds):
    rng = random.Random(rounds)
    for _ in range(400):
        words = looping_words(rng, rng.choice([1, 2, 3, 50]), rng.choice([1, 5, 30, 120]))
        hashes = mixed(np.array([int(w[1:]) + 1 for w in words], np.uint64))
        assert [tuple(r) for r in runs_in(hashes, None, rounds).tolist()] == plain_runs(words, rounds)


def test_two_rounds_are_refused():
    with pytest.raises(ValueError):
        runs_in(np.zeros(4, np.uint64), rounds=2)


def test_runs_and_collapsed_texts_of_a_table(spark):
    rng = random.Random(11)
    texts = ["\t".join(looping_words(rng, 3, size)) for size in (1, 10, 60, 200) for _ in range(10)]
    texts += [None, "", " \n ", "go " * 5000, "Go go " * 4, "é  é é é é é é é é", " a b c d  a b c d\ta b c d a b c d x"]
    # Equal texts in neighbouring rows are no run; columns that share a name with a result are left out.
    texts += ["one two three"] * 8
    rows = [(i % 50, text, "x") for i, text in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows, "doc_id int, text string, runs string").coalesce(1)).collect()
    assert len(found) == len(rows)
    for row, text in zip(found, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words) if len(words) < 1000 else [(0, 5000, 1)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
