"""Corpus operators against brute-force versions. All texts, people and secrets are made up for the tests."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from appmetrics.llm import (
    decontamination,
    mixing,
    ordinal_quality,
    probminhash,
    resharding,
    substring_dedup,
    surrogates,
    token_lengths,
    token_records,
    topk,
)
from appmetrics.llm.encoding import slices, tokenizer_json

SCHEMA = "doc_id long, text string, source string, leaks string, shard string"
WORDS = [f"w{k}" for k in range(400)]


def texts() -> list[tuple]:
    rng = random.Random(3)
    say = lambda n: " ".join(rng.choice(WORDS) for _ in range(n))
    passage, long = say(50), say(3000)
    near = say(200).split()
    rows = [say(rng.randint(1, 80)) for _ in range(30)]
    rows += [f"{say(20)}\n{passage}\t{say(9)}", f"{say(3)} {passage}", long, long, " ".join(near), " ".join([*near[:-1], "x"])]
    rows += [None, "", "  \n", "one", "one", "Ünï, cödé… don't 12 <|endoftext|>\x1f x"]
    return [(k if k != 7 else None, t, None if k % 9 == 0 else "hot" if k % 3 else f"s{k % 4}", "old", "old")
            for k, t in enumerate(rows)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(texts(), SCHEMA).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages_go(documents, nothing):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for _, t, *_ in texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in split for i in range(len(w) - 34))
    wanted = []
    for (doc_id, *_), words in zip(texts(), split):
        keep = [True] * len(words)
        for i in range(len(words) - 34):
            if seen[tuple(words[i:i + 35])] > 1:
                keep[i:i + 35] = [False] * 35
        wanted.append((doc_id, len(words), keep.count(False), " ".join(w for w, k in zip(words, keep) if k)))
    got = substring_dedup.remove_repeats(documents).select("doc_id", "n_words", "n_removed", "kept_text").collect()
    assert Counter(map(tuple, got)) == Counter(wanted)
    assert substring_dedup.remove_repeats(nothing).count() == 0


def test_fewest_bytes_move():
    sizes, homes = {"a": 70, "b": 10, "c": 10}, {"a": 0, "b": 1, "c": 2}
    flow = resharding.cheapest_transfers(sizes, homes, [30.0] * 3)
    assert sum(v for (old, new), v in flow.items() if homes[old] != new) == pytest.approx(40)
    assert all(sum(v for (_, n), v in flow.items() if n == new) == pytest.approx(30) for new in range(3))


def test_shards_are_even_and_whole(documents, nothing):
    got = resharding.shard_digests(documents, shards=3).collect()
    assert Counter((r.doc_id, r.text_crc32) for r in got) == Counter(
        (i, zlib.crc32((t or "").encode())) for i, t, *_ in texts())
    for shard in range(3):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert resharding.shard_digests(nothing).count() == 0


def test_near_copies_share_a_class(documents, nothing):
    got = {r.doc_id: r.class_id for r in probminhash.near_duplicates(documents).collect()}
    assert (got[33], got[35], got[40]) == (32, 34, 39)
    assert all(k == v for k, v in got.items() if k not in (33, 35, 40))
    assert probminhash.near_duplicates(nothing).count() == 0


def test_repeated_passages_do_not_part_copies(spark):
    rng = random.Random(4)
    rows = []
    for k in range(12):
        words = [f"{k}v{rng.randrange(10 ** 6)}" for _ in range(104)]
        rows += [(2 * k, " ".join(words)), (2 * k + 1, " ".join([*words, *words[:24] * 15]))]
    got = probminhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got} == {k: k - k % 2 for k in range(24)}


def test_near_copies_are_found_among_texts_with_much_in_common(spark):
    rng = random.Random(6)
    own = lambda: [f"v{rng.randrange(10 ** 9)}" for _ in range(40)]
    shared = [f"s{k}" for k in range(200)]
    rows = [(k, " ".join(shared + own())) for k in range(800)]
    rows += [(1000 + k, rows[100 * k][1] + " end") for k in range(3)]
    got = probminhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in got if r.doc_id != r.class_id} == {1000: 0, 1001: 100, 1002: 200}


def test_a_crowded_bucket_is_searched_whole(spark):
    sets = [(k, [*range(60), *range(1000 * k + 1000, 1000 * k + 1040)]) for k in range(50)]
    sets.append((50, sets[20][1][:-1]))
    entries = spark.createDataFrame([(7, k) for k, _ in sets], "key long, node long")
    got = probminhash._across(entries, spark.createDataFrame([], "node long, root long"),
                              spark.createDataFrame(sets, "node long, shingles array<long>"), 0.8)
    assert [tuple(r) for r in got.collect()] == [(20, 50)]


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(rng.choices(WORDS, k=60)) for _ in range(3))
    rows = [(1, a), (1, a), (2, b), (2, a), (None, c), (None, c), (None, b), (3, None), (3, None)]
    got = probminhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter([(1, a), (2, b), (None, c), (3, None), (3, None)])


def test_sources_are_repeated_at_their_rates(spark):
    rows = spark.range(20_000).selectExpr("id doc_id", "'t' text", "if(id % 2 = 0, 'a', null) source")
    rates = spark.createDataFrame([("a", 0.4), (None, 1200.0)], "source string, rate double")
    counts = mixing.replicate(rows.filter("source = 'a' or doc_id < 400"), rates).groupBy("source").count().collect()
    counts = {r["source"]: r["count"] for r in counts}
    assert counts["a"] == pytest.approx(4000, rel=0.1)
    assert counts[None] == pytest.approx(200 * 1200, rel=0.02)


def test_small_sources_reach_their_weight(spark):
    lengths = {"a": 999_999, "b": 9_999, "c": 99}
    rows = spark.createDataFrame([(k, "x" * n) for k, n in lengths.items()], "source string, text string")
    total, roots = 1_010_100, 1000 + 100 + 10
    rates = {r["source"]: r["rate"] for r in mixing.tempered_rates(rows, "source", 0.5).collect()}
    for k, n in lengths.items():
        assert rates[k] * (n + 1) / total == pytest.approx((n + 1) ** 0.5 / roots)
    limited = mixing.tempered_rates(rows, "source", 0.5, highest=8.0).collect()
    assert sum(r["rate"] * (lengths[r["source"]] + 1) for r in limited) == pytest.approx(total)
    assert {r["source"]: r["short"] for r in limited} == {"a": False, "b": True, "c": True}


def test_best_vectors_match_all_scores(spark):
    rng = np.random.default_rng(5)
    rows = [(k, [float(x) for x in rng.normal(size=8).round(1)]) for k in range(300)]
    rows += [(300, None), (350, [float("nan")] * 8), (None, [1.0] * 8), (301, rows[0][1])]
    known = {k: np.floor(256 * np.array(v)).astype(int) for k, v in rows[:300] + rows[-1:]}
    wanted = set()
    for q in range(0, 300, 50):
        best = sorted((-int(known[q] @ x), k) for k, x in known.items() if k != q)[:5]
        wanted |= {(q, rank + 1, k, -s) for rank, (s, k) in enumerate(best)}
    got = topk.top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), lambda k: k % 50 == 0)
    assert {tuple(r) for r in got.collect()} == wanted


def test_token_files_and_lengths_hold_whole_texts(documents, nothing):
    tokenizer = Tokenizer.from_str(tokenizer_json())
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t, *_ in texts()}
    start, wanted = 0, []
    for doc_id in sorted(ids, key=lambda i: -1 if i is None else i):
        found = np.array([*ids[doc_id], 1], "<u4")
        wanted.append((doc_id, start, len(found), zlib.crc32(found.tobytes())))
        start += len(found)
    got = token_records.token_digests(documents, tokenizer_json()).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == wanted
    assert token_records.token_digests(nothing, tokenizer_json()).count() == 0
    lengths = np.array([len(x) for x in ids.values()])
    for r in token_lengths.context_totals(token_lengths.length_histogram(documents, tokenizer_json())).collect():
        assert r.tokens_truncated == np.minimum(lengths, r.n_tokens).sum()
        assert r.tokens_within == lengths[lengths <= r.n_tokens].sum()


def test_grades_are_learned():
    rng = random.Random(1)
    grades = np.array([k % 3 for k in range(900)])
    said = pa.array([" ".join([*rng.choices(WORDS, k=30), ["awful", "dull", "fine"][g]]) for g in grades])
    letters = [ordinal_quality.features(part) for part in (said[:600], said[600:])]
    model = ordinal_quality.fit(*letters[0], grades[:600])
    expected = model.above(*letters[1], 300).sum(1)
    assert (np.round(expected) == grades[600:]).mean() > 0.9


def test_surrogates_keep_type_and_identity(spark):
    rows = spark.createDataFrame([
        (1, "Mrs. Anna Smith wrote to ann@a.org from 10.0.0.1, and ANN@A.ORG wrote back."), (2, "call +1 (171) 555-2028"),
        (3, None), (4, "nothing here")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "key").collect()}
    first, second = re.findall(r"\S+@\S+", got[1])
    assert first.upper() == second and first != "ann@a.org"
    assert "Anna" not in got[1] and got[1].startswith("Mrs. ") and "10.0.0.1" not in got[1]
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}", got[2]) and "555-2028" not in got[2]
    assert got[3] is None and got[4] == "nothing here"


def test_people_stay_the_same_within_a_text(spark):
    # People and passwords are made up for the test.
    rows = spark.createDataFrame([
        (1, "Mrs Anna Keller called. Keller said that KELLER's dog knows Anna. Mrs Keller left."),
        (2, "Prof. Dr. Jonas Brandt met Dr Lind."), (3, "PASSWORD=hunter2222 or Password: hunter2222")],
        "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(rows, "key").collect()}
    given, family = re.match(r"Mrs (\w+) (\w+) called", got[1]).groups()
    assert (given, family) != ("Anna", "Keller")
    assert got[1] == (f"Mrs {given} {family} called. {family} said that {family.upper()}'s dog knows {given}. "
                      f"Mrs {family} left.")
    assert re.fullmatch(r"Prof\. Dr\. \w+ \w+ met Dr \w+\.", got[2]) and not re.search("Jonas|Brandt|Lind", got[2])
    first, second = re.fullmatch(r"PASSWORD=(\w+) or Password: (\w+)", got[3]).groups()
    assert first == second != "hunter2222"


def test_leaked_items_are_found(spark, documents):
    rng = random.Random(8)
    letters = lambda: "".join(rng.choice("abcdefghij") for _ in range(6))
    items = [(k, " ".join(letters() for _ in range(20)) + ". " + letters() + " " + letters()) for k in range(3)]
    leaky = [(100, "Before it: " + items[1][1].upper() + " and after."), (101, "clean words only"), (102, None)]
    corpus = spark.createDataFrame(leaky, "doc_id long, text string").union(documents.select("doc_id", "text"))
    found = decontamination.find_leaks(corpus, spark.createDataFrame(items, "item_id long, text string"))
    assert [(r.doc_id, [x.item_id for x in r.leaks]) for r in found.collect() if r.leaks] == [(100, [1])]


def test_numbers_tell_items_apart(spark, documents):
    items = [(1, "17 * 24 = 408", None), (2, "What is 17 times 24?", "408")]
    said = [(100, "what is 18 times 25 450"), (101, "So what is 17 times 24? It is 408."), (102, "some more words " * 9 + "17 * 24 = 408"),
            (103, "what is times")]
    corpus = spark.createDataFrame(said, "doc_id long, text string").union(documents.select("doc_id", "text"))
    found = decontamination.find_leaks(corpus, spark.createDataFrame(items, "item_id long, text string, answer string"))
    leaks = {r.doc_id: {x.item_id for x in r.leaks} for r in found.collect() if r.leaks}
    assert set(leaks) == {101, 102} and 2 in leaks[101] and 1 in leaks[102]


def test_rows_are_picked_by_node_without_moving_them(spark):
    nodes = [0, 1, 7, 8, 32767, 32768, 32769, 65536, (1 << 33) - 1, 1 << 33, (5 << 33) + 11]
    rows = spark.createDataFrame([(n, f"text {n}") for n in nodes], "node long, text string")
    for wanted in (nodes[::2], nodes[1::2], nodes, [2, 9, 32766, (1 << 33) + 1], []):
        picked = probminhash.among(rows, spark.createDataFrame([(n,) for n in wanted * 2], "node long"))
        assert sorted(r.node for r in picked.collect()) == sorted(set(nodes) & set(wanted))
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "hashpartitioning(node" not in plan


def test_sets_of_near_copies_are_compared_once(spark, monkeypatch):
    # Made-up texts: neighbours in a ring share most of their words, but too few to be near copies.
    words = [f"w{k}" for k in range(600)]
    texts = [" ".join((words + words)[40 * k:40 * k + 300]) for k in range(15)]
    seen, similar = [], probminhash._similar

    def counted(pairs, known, column, share, least):
        if column == "shingles":
            seen.extend(tuple(row) for row in pairs.collect())
        return similar(pairs, known, column, share, least)
    monkeypatch.setattr(probminhash, "_similar", counted)
    documents = spark.createDataFrame(list(enumerate(texts + texts[:1])), "doc_id long, text string")
    classes = {r.doc_id: r.class_id for r in probminhash.near_duplicates(documents).collect()}
    assert classes == {k: k % 15 for k in range(16)}
    assert seen and len(seen) == len(set(seen))


def test_unused_memory_is_given_back_after_a_batch(monkeypatch):
    calls, pool = [], pa.default_memory_pool()

    class Pool:
        def release_unused(self):
            calls.append(1)
            pool.release_unused()
    monkeypatch.setattr(pa, "default_memory_pool", Pool)
    parts = slices(pa.RecordBatch.from_pydict({"text": ["ab", None, "cdef"]}), most=4)
    assert sum(part.num_rows for part in parts) == 3 and calls == [1]
