"""Periodic runs against a search that tries every distance at every word."""

import hashlib
import random

import pyarrow as pa
import pytest

from appmetrics.llm.periodic_runs import collapse_runs, find_runs, run_digests
from appmetrics.llm.words import word_hashes


def expected_runs(words, least, repeats):
    found = []
    for period in range(1, len(words) // repeats + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at + period - start
            stretch = words[start:start + length]
            shorter = any(stretch[p:] == stretch[:-p] for p in range(1, period))
            if length >= max(least, repeats * period) and not shorter:
                found.append((start, length, period))
            at += 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def stuttering_text(draw):
    """Words made up for the test: single letters, some of them repeated with all kinds of periods."""
    words, wanted = [], draw.choice([0, 3, 10, 60, 200])
    while len(words) < wanted:
        part = [draw.choice("abcd") for _ in range(draw.choice([1, 1, 2, 3, 5, 7, 12, 20]))]
        words += (part * draw.randint(1, 9))[:draw.randint(1, 120)]
    return words


@pytest.mark.parametrize("least, repeats", [(6, 4), (3, 3), (20, 4), (7, 5)])
def test_every_run_is_found_once(least, repeats):
    draw = random.Random(least)
    for _ in range(40):
        texts = [stuttering_text(draw) for _ in range(draw.randint(1, 4))]
        hashes, starts = word_hashes(pa.array([" ".join(words) for words in texts]))
        wanted = [(start + int(starts[k]), length, period) for k, words in enumerate(texts)
                  for start, length, period in expected_runs(words, least, repeats)]
        assert [tuple(map(int, run)) for run in find_runs(hashes, starts, least, repeats)] == wanted


def test_odd_rows(spark):
    long = ["x%d" % (k % 70_001) for k in range(300_000)]  # 2 MB, with one run of the longest kind
    rows = [(1, "a b a b  a\tb a b", 5), (1, "a b a b  a\tb a b", 5), (None, "c " * 6, 6), (2, None, 7), (3, "", 8),
            (4, "one two three", 9), (5, " ".join(long), 10), (6, "a a a a a a b b b b b b", 11)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs int").withColumnRenamed("runs", "n_words")
    found = collapse_runs(documents)
    assert found.columns == ["doc_id", "text", "n_words", "runs", "collapsed_text"]
    got = {row.doc_id: ([tuple(run) for run in row.runs], row.collapsed_text) for row in found.collect()}
    assert got == {1: ([(0, 8, 2)], "a b"), None: ([(0, 6, 1)], "c"), 2: ([], ""), 3: ([], ""), 4: ([], "one two three"),
                   5: ([(0, 300_000, 70_001)], " ".join(long[:70_001])), 6: ([(0, 6, 1), (6, 6, 1)], "a b")}
    assert found.count() == len(rows)
    assert collapse_runs(documents.limit(0)).count() == 0


def test_digests(spark):
    documents = spark.createDataFrame([(1, "z a a a a a a b b b b b b c d c d c d c d c d"), (2, None)], "doc_id long, text string")
    first, second = run_digests(collapse_runs(documents)).orderBy("doc_id").collect()
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(first) == (1, 3, 1, 6, 1, 6000, sha("1,6,1\n7,6,1\n13,10,2\n"), sha("z a b c d"))
    assert tuple(second) == (2, 0, None, None, None, None, sha(""), sha(""))


def test_too_few_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        collapse_runs(spark.createDataFrame([], "text string"), repeats=2)
