"""Periodic runs against comparing all words at every distance."""

from __future__ import annotations

import random

import pytest

from tarmac.llm import periodic


def all_runs(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at < len(words) - period:
            start = at
            while at < len(words) - period and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(12, 2 * period):
                found.setdefault((start, at + period), period)
            at += 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: run[::2])


def _repetitive_words(rng):
    words, length, letters = [], rng.randrange(250), rng.randrange(1, 5)
    while len(words) < length:
        piece = [b"w%d" % rng.randrange(letters) for _ in range(rng.randrange(1, 40))]
        if words and rng.random() < 0.4:
            piece = words[-rng.randrange(1, len(words) + 1) :]
        words += (piece * rng.randrange(1, 8))[: rng.randrange(1, 150)]
    return words


@pytest.mark.parametrize("short_periods", [8, 16, 32])
def test_all_runs_are_found(short_periods):
    rng = random.Random(short_periods)
    for _ in range(40):
        texts = [_repetitive_words(rng) for _ in range(12)]
        assert periodic.runs_of(texts, short_periods) == [all_runs(words) for words in texts]


def test_fibonacci_words_and_long_texts():
    short, long = [b"a"], [b"a", b"b"]
    while len(long) < 600:
        short, long = long, long + short
    assert periodic.runs_of([long, []]) == [all_runs(long), []]
    assert periodic.runs_of([[b"ha"] * 300_000]) == [[(0, 300_000, 1)]]
    line = [b"%d" % i for i in range(70_000)]
    assert periodic.runs_of([line * 3 + [b"end"]]) == [[(0, 210_000, 70_000)]]


def test_runs_and_kept_words_of_documents(spark):
    song = "one two\tthree " * 5 + "four"
    rows = [(1, song), (1, song), (2, None), (3, ""), (4, " \n "), (None, "é " * 12), (5, "a b c d e f " * 2 + "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS runs", "1 AS kept")
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.kept) for row in periodic.periodic_runs(docs).collect()]
    want = [(1, [(0, 15, 3)], "one two three four")] * 2 + [(2, [], ""), (3, [], ""), (4, [], "")]
    want += [(None, [(0, 12, 1)], "é"), (5, [(0, 12, 6)], "a b c d e f g")]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert periodic.periodic_runs(docs.limit(0)).count() == 0
