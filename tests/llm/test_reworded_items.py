"""How many reworded benchmark items are found, against a check of every item with the stretch that holds it."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from appmetrics.llm import decontamination
from appmetrics.llm.words import LETTERS_AND_DIGITS, word_hashes


def words(text: str) -> list[int]:
    return word_hashes(pa.array([text], pa.string()), LETTERS_AND_DIGITS)[0].tolist()


def holds(body: str, item: str) -> bool:
    """Whether ``body`` has enough of the item's words and of its answer's, in their order."""
    said = words(body)
    return all(decontamination.common_subsequence(words(part), said) >= share * len(words(part))
               for part, share in ((item, 0.6), (decontamination.last_sentence(item), 0.5)))


@pytest.fixture(scope="module")
def planted(spark, data_dir):
    """Documents that each hold one item with some words replaced, among the others; and which items are due."""
    rng = random.Random(4)
    corpus = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text")
    items = spark.read.parquet(f"{data_dir}/sf0.01/benchmark.parquet")
    vocabulary = " ".join(r.text or "" for r in corpus.collect()).split()
    rows, due = [], {}
    for share in (0.1, 0.2, 0.3, 0.38):
        for item in items.filter("text is not null").collect():
            body = item.text.split()
            for k in rng.sample(range(len(body)), int(share * len(body))):
                body[k] = rng.choice(vocabulary)
            doc_id = -1 - len(rows)
            rows.append((doc_id, " ".join([*rng.choices(vocabulary, k=rng.randint(5, 120)), *body, *rng.choices(vocabulary, k=60)])))
            if holds(" ".join(body), item.text):
                due.setdefault(share, set()).add((doc_id, item.item_id))
    found = decontamination.find_leaks(corpus.union(spark.createDataFrame(rows, corpus.schema)), items)
    return due, {(r.doc_id, leak.item_id) for r in found.collect() for leak in r.leaks}


@pytest.mark.parametrize("share", [0.1, 0.2, 0.3, 0.38])
def test_reworded_items_are_found(planted, share):
    due, found = planted
    assert len(due[share] & found) >= 0.9 * len(due[share]) > 0


def test_items_and_documents_without_words(spark):
    corpus = spark.createDataFrame([(1, None, "x"), (2, "", "y"), (2, "one two three four", None)], "doc_id long, text string, leaks string")
    none = spark.createDataFrame([], "item_id long, text string")
    odd = spark.createDataFrame([(None, "One two, three four!"), (5, None), (6, ""), (7, "?!")], "item_id long, text string")
    assert [r.leaks for r in decontamination.find_leaks(corpus, none).collect()] == [[], [], []]
    assert [[x.item_id for x in r.leaks] for r in decontamination.find_leaks(corpus, odd).collect()] == [[], [], [None]]
    assert decontamination.find_leaks(corpus.limit(0), odd).count() == 0


def test_latent_vectors_know_the_words_of_every_document(spark, data_dir):
    # Made-up words, each pair in one document only, among more documents than a task reads at a time.
    texts = [f"left{k} right{k} " * 12 for k in range(40)]
    filler = spark.range(12_000).selectExpr("concat_ws(' ', 'common', id % 7, 'words', id % 11, 'here', id % 13) AS text")
    corpus = filler.union(spark.createDataFrame([(t,) for t in texts], "text string"))
    vectors = decontamination.latent_vectors(corpus, decontamination.inverse_frequencies(corpus))
    features = [[w % decontamination.FEATURES for w in words(f"left{k} right{k}")] for k in range(40)]
    assert all(vectors[f].any() for pair in features for f in pair)
