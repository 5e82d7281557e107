"""Components of similar documents against a comparison of all pairs."""

import random
from itertools import combinations

import pytest

from appmetrics.llm import ngram_join


def shingles(text, n=3):
    words = [w.lower() for w in (text or "").split()]
    return frozenset(tuple(words[k:k + n]) for k in range(max(1, len(words) - n + 1))) if words else frozenset()


def expected(rows, percent):
    """[(doc_id, size, component)] by joining all pairs that are similar enough."""
    sets = [shingles(text) for _, text in rows]
    component = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            component = [component[a] if c == component[b] else c for c in component]
    least = {}
    for (doc_id, _), c in zip(rows, component):
        if doc_id is not None:
            least[c] = min(least.get(c, doc_id), doc_id)
    return sorted(((doc_id, len(s), least.get(c)) for (doc_id, _), s, c in zip(rows, sets, component)), key=repr)


def found(spark, rows, percent):
    documents = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, component_id int")
    return sorted((tuple(row) for row in ngram_join.similar_documents(documents, percent=percent).collect()), key=repr)


@pytest.mark.parametrize("percent, piece_rows", [(90, 1024), (90, 5), (70, 5)])
def test_equals_all_pairs(spark, monkeypatch, percent, piece_rows):
    monkeypatch.setattr(ngram_join, "PIECE_ROWS", piece_rows)
    monkeypatch.setattr(ngram_join, "COLUMNS", 64)
    monkeypatch.setattr(ngram_join, "TILE", 8)
    draw = random.Random(percent)
    word = lambda: draw.choice("abcdefghijklmnop") + draw.choice("AEIOU")
    texts = []
    for size in (4, 12, 30, 60, 120, 121):  # chains of copies, each with one more change than the one before
        words = [word() for _ in range(size)]
        for _ in range(25):
            texts.append(" ".join(words))
            words = words.copy()
            words[draw.randrange(size)] = word()
    draw.shuffle(texts)
    rows = [(7 * k, text) for k, text in enumerate(texts)]
    wanted = expected(rows, percent)
    assert 40 < len({component for _, _, component in wanted}) < 145
    assert found(spark, rows, percent) == wanted


def test_odd_rows(spark):
    long = " ".join("w%d" % k for k in range(300_000))  # 2 MB
    rows = [(5, "One two"), (4, "one  TWO"), (5, "one two three"), (9, None), (9, ""), (3, " \t"), (None, "one\ttwo"),
            (None, "alone here and now"), (None, "one"), (12, long), (11, long + " more"), (8, "É a b"), (7, "é a b"), (5, "One two")]
    wanted = sorted([(5, 1, 4), (4, 1, 4), (5, 1, 5), (9, 0, 9), (9, 0, 9), (3, 0, 3), (None, 1, 4), (None, 2, None), (None, 1, None),
                     (12, 299_998, 11), (11, 299_999, 11), (8, 1, 8), (7, 1, 7), (5, 1, 4)], key=repr)
    assert found(spark, rows, 90) == wanted
    assert found(spark, [], 90) == []


def test_long_words_of_regular_make_differ(spark):
    # Two words made up for the test: swapped letters at places that cancel out in sums of powers of an odd number.
    signs = [0]
    for _ in range(11):
        signs += [1 - x for x in signs]
    one, other = ("".join(letters[x] for x in signs) for letters in ("ab", "ba"))
    rows = [(1, f"{one} c d"), (2, f"{other} c d"), (3, f"{one} c d {other} c d"), (4, f"{one.upper()} C d")]
    assert found(spark, rows, 90) == expected(rows, 90) == [(1, 1, 1), (2, 1, 2), (3, 4, 3), (4, 1, 1)]
