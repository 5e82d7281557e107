"""Finding benchmark items in a corpus by latent semantic retrieval.

1. *Fit.* Words are hashed to features. Their counts over the whole corpus give inverse frequencies. A randomised SVD
   of the TF-IDF matrix of passages gives each feature a vector in a small latent space. Spark sums the product with
   that matrix over all documents; only an array of features x dimensions reaches the driver.
2. *Retrieve.* Every document is cut into overlapping windows. Windows whose latent vector has a high cosine with a passage
   of an item are candidates, so reworded text is found too. Those that hold fewer of its words than a match must are dropped.
   Items much shorter than a window are looked up by their rarest words instead, one of which every match must hold.
3. *Check.* A candidate is a leak if the item's words, in their order, make up most of a stretch of the document of about
   its length (longest common subsequence), and if its answer is there. The answer is the item's last sentence.

Documents stay where they are read: the items, a fixed set, travel to them in blocks of ``ITEM_BLOCK``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.llm.encoding import slices
from appmetrics.llm.words import LETTERS_AND_DIGITS, word_hashes

FEATURES, DIMENSIONS = 1 << 15, 32
#: Words in a passage, and between the starts of a document's windows. Windows are longer, so that one holds all of a passage.
PASSAGE = 16
STRIDE = PASSAGE // 2
WINDOW = PASSAGE + STRIDE
#: Items sent to the documents at a time.
ITEM_BLOCK = 1_000
FEATURE_BLOCK = 512
#: Cosines worked on at a time; they fit a processor's cache.
PRODUCTS = 1 << 18
LEAKS = "array<struct<item_id: long, overlap: double, answer: double, word: long>>"


def _features(texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    hashes, starts = word_hashes(texts, LETTERS_AND_DIGITS)
    return hashes, (hashes % np.uint64(FEATURES)).astype(np.int64), starts


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(FEATURES, np.int64)
    for batch in batches:
        for part in slices(batch):
            counts += np.bincount(_features(part["text"])[1], minlength=FEATURES)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_pydict({"feature": found, "n": counts[found]})


def inverse_frequencies(documents: DataFrame) -> np.ndarray:
    """log(words / occurrences) for each feature, over all documents."""
    rows = documents.select("text").mapInArrow(_counted, "feature long, n long").groupBy("feature").agg(
        F.sum("n").alias("n")).toPandas()
    counts = np.zeros(FEATURES)
    counts[rows["feature"].to_numpy(np.int64)] = rows["n"]
    return np.log(max(counts.sum(), 1) / np.maximum(counts, 1)).astype(np.float32)


def _products(basis: np.ndarray, idf: np.ndarray):
    """Adds up A' A ``basis`` over the partition, A being its passages' TF-IDF rows of length 1."""
    weighted = np.vstack([basis * idf[:, None], np.zeros_like(basis[:1])])  # the last row stands for no word
    squares = np.append(idf ** 2, np.float32(0))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                _, features, starts = _features(part["text"])
                if not len(features):
                    continue
                offset = np.arange(len(features)) - np.repeat(starts[:-1], np.diff(starts))
                first = np.flatnonzero(offset % PASSAGE == 0)
                size = np.diff(np.append(first, len(features)))
                padded = np.append(features, np.full(PASSAGE, FEATURES))
                rows, length = np.zeros((len(first), basis.shape[1]), np.float32), np.full(len(first), 1e-9, np.float32)
                for k in range(PASSAGE):
                    word = np.where(k < size, padded[first + k], FEATURES)
                    rows += weighted.take(word, axis=0)
                    length += squares[word]
                rows /= length[:, None]
                order = np.argsort(features.astype(np.uint16), kind="stable")
                groups = np.flatnonzero(np.diff(features[order], prepend=-1))
                passage = np.repeat(np.arange(len(first)), size)[order]
                # Along the words of one dimension at a time, as sums over short groups of rows are slow.
                total[features[order][groups]] += np.add.reduceat(np.ascontiguousarray(rows.T).take(passage, axis=1), groups, axis=1).T
        total = (total * idf[:, None]).astype(np.float32)
        yield pa.RecordBatch.from_pydict({
            "block": list(range(0, FEATURES, FEATURE_BLOCK)),
            "sums": [total[k:k + FEATURE_BLOCK].tobytes() for k in range(0, FEATURES, FEATURE_BLOCK)]})
    return multiply


def _summed(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_buffer(), np.float32) for x in table["sums"])
    return pa.table({"block": table["block"][:1], "sums": [total.tobytes()]})


def latent_vectors(documents: DataFrame, idf: np.ndarray, dimensions: int = DIMENSIONS) -> np.ndarray:
    """A latent vector for each feature; the sum over a passage's words is its row of left singular vectors.

    With C = A' A over the passages of all documents and a random basis B, C is close to (C B) (B' C B)^-1 (C B)'. So one
    product, and one pass over the texts, gives its leading eigenvectors.
    """
    start = np.random.default_rng(7).standard_normal((FEATURES, dimensions))
    basis = np.linalg.qr(start)[0].astype(np.float32)
    schema = "block long, sums binary"
    rows = documents.select("text").mapInArrow(_products(basis, idf), schema).groupBy("block").applyInArrow(_summed, schema)
    image = np.zeros(basis.shape)
    for row in rows.collect():
        image[row.block:row.block + FEATURE_BLOCK] = np.frombuffer(row.sums, np.float32).reshape(-1, dimensions)
    squares, turn = np.linalg.eigh(basis.T @ image)
    kept = squares > squares.max(initial=0) * 1e-6 + 1e-12
    factor = image @ (turn[:, kept] / np.sqrt(squares[kept]))
    directions, values, _ = np.linalg.svd(factor, full_matrices=False)
    # Over the singular values, or the few directions that all passages share would decide every cosine.
    return (directions / np.maximum(values, 1e-6) * idf[:, None]).astype(np.float32)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=-1, keepdims=True), 1e-9)


def common_subsequence(a: list, b: list) -> int:
    """Length of the longest common subsequence; one step on big integers per entry of ``b``."""
    masks: dict = {}
    for k, x in enumerate(a):
        masks[x] = masks.get(x, 0) | 1 << k
    full = (1 << len(a)) - 1
    row = full
    for x in b:
        hit = row & masks.get(x, 0)
        row = ((row + hit) | (row - hit)) & full
    return len(a) - row.bit_count()


def last_sentence(text: str | None) -> str:
    """What follows the last full stop, question or exclamation mark that isn't at the end; at least two words."""
    words = (text or "").split()
    for k in range(len(words) - 2, 0, -1):
        if words[k - 1][-1] in ".?!":
            return " ".join(words[k:])
    return " ".join(words)


def _leaks(items: list[tuple], idf: np.ndarray, vectors: np.ndarray, cosine: float, overlap: float, answered: float,
           schema: pa.Schema):
    hashes, features, starts = _features(pa.array([t for _, t, _ in items], pa.string()))
    answers, answer_starts = word_hashes(pa.array([a for _, _, a in items], pa.string()), LETTERS_AND_DIGITS)
    texts = [hashes[a:b].tolist() for a, b in zip(starts[:-1], starts[1:])]
    answers = [answers[a:b].tolist() for a, b in zip(answer_starts[:-1], answer_starts[1:])]
    # Each item in equal parts: (item, its first word's place in the item, its words' features).
    pieces = [(k, int(part[0]) - int(starts[k]), features[part]) for k, words in enumerate(texts) if words
              for part in np.array_split(np.arange(starts[k], starts[k + 1]), math.ceil(len(words) / PASSAGE))]
    wanted = _unit(np.array([vectors[words].sum(0) for _, _, words in pieces] or np.zeros((0, vectors.shape[1])), np.float32))
    vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])  # the last row stands for no word
    # If a text holds the share ``overlap`` of an item's words, it holds that share of one part's words at least.
    needed = np.array([math.ceil(overlap * len(words) - 1e-9) for _, _, words in pieces], np.int64)
    telling = np.full((len(pieces), PASSAGE), -1, np.int32)
    for row, (_, _, words) in zip(telling, pieces):
        row[:len(words)] = words
    # One of 64 bits for each word: at least as many of a part's words are missing from a window as of its bits.
    bits = np.uint64(1) << (np.arange(FEATURES) % 64).astype(np.uint64)
    marks = np.array([np.bitwise_or.reduce(bits[words]) for _, _, words in pieces], np.uint64)
    spare = np.array([len(words) for _, _, words in pieces], np.int64) - needed
    # (word, item, place in the item) by word; a match may lack all but one of these.
    rarest = []
    for k, words in enumerate(texts):
        if 0 < len(words) <= STRIDE:
            order = np.argsort(-idf[features[starts[k]:starts[k + 1]]], kind="stable")
            rarest += [(words[at], k, at) for at in order[:len(words) - math.ceil(overlap * len(words) - 1e-9) + 1].tolist()]
    rarest.sort()
    rare_words = np.array([word for word, _, _ in rarest], np.uint64)

    def find(part: pa.RecordBatch) -> list[list[dict]]:
        found: list[list[dict]] = [[] for _ in range(part.num_rows)]
        hashes, features, starts = _features(part["text"])
        if not len(hashes) or not len(wanted):
            return found
        seen: dict = {}

        def check(d: int, item: int, begin: int) -> None:
            words = texts[item]
            slack = STRIDE + len(words) // 4
            a, b = max(starts[d], begin - slack), min(starts[d + 1], begin + len(words) + slack)
            share = common_subsequence(words, hashes[a:b].tolist()) / len(words)
            if share >= overlap and share > seen.get((d, item), (0,))[0]:
                answer = answers[item] or words
                said = common_subsequence(answer, hashes[a:b].tolist()) / len(answer)
                if said >= answered:
                    seen[d, item] = (share, said, max(0, begin - int(starts[d])))

        low, high = np.searchsorted(rare_words, hashes, "left"), np.searchsorted(rare_words, hashes, "right")
        for at in np.flatnonzero(high > low).tolist():
            d = int(np.searchsorted(starts, at, "right")) - 1
            for _, item, inside in rarest[low[at]:high[at]]:
                check(d, item, at - inside)
        # Sums over STRIDE words; a window is two of them. The last one of a document may be shorter.
        offset = np.arange(len(hashes)) - np.repeat(starts[:-1], np.diff(starts))
        first = np.flatnonzero(offset % STRIDE == 0)
        document = np.repeat(np.arange(part.num_rows), np.diff(starts))[first]
        padded = np.append(features, np.full(WINDOW, -2)).astype(np.int32)
        halves = np.zeros((len(first), vectors.shape[1]), np.float32)
        for k in range(STRIDE):
            halves += vectors.take(np.where(first + k < starts[document + 1], padded[first + k], FEATURES), axis=0)
        marked = np.bitwise_or.reduceat(bits[features], first)
        said = np.pad(marked, (0, WINDOW // STRIDE))
        windows = halves.copy()
        for k in range(1, WINDOW // STRIDE):
            windows[:-k] += halves[k:] * (document[k:] == document[:-k])[:, None]
            marked |= said[k:len(marked) + k]
        windows = _unit(windows)
        step = max(1, PRODUCTS // len(wanted))
        for at in range(0, len(windows), step):
            w, p = np.nonzero(windows[at:at + step] @ wanted.T >= cosine)
            w += at
            likely = np.bitwise_count(marks[p] & ~marked[w]) <= spare[p]
            w, p = w[likely], p[likely]
            held = np.zeros((len(w), PASSAGE), bool)
            for k in range(WINDOW):
                held |= telling[p] == padded[first[w] + k][:, None]
            enough = held.sum(1) >= needed[p]
            for w, p in zip(w[enough].tolist(), p[enough].tolist()):
                item, inside, _ = pieces[p]
                check(int(document[w]), item, int(first[w]) - inside)
        for (d, item), (share, said, word) in sorted(seen.items()):
            found[d].append({"item_id": items[item][0], "overlap": share, "answer": said, "word": word})
        return found

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                leaks = [[*known, *new] for known, new in zip(part["leaks"].to_pylist(), find(part))]
                columns = [pa.array(leaks, f.type) if f.name == "leaks" else part[f.name] for f in schema]
                yield pa.RecordBatch.from_arrays(columns, schema=schema)
    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, cosine: float = 0.4, overlap: float = 0.6,
               answered: float = 0.5) -> DataFrame:
    """``documents`` with ``leaks``: the benchmark items that each holds, with the shares found and the first word's place.

    ``benchmark`` has ``item_id``, ``text`` and perhaps ``answer``. A null or empty item is in no document, and
    a null or empty document has no leaks. Repeated rows and items are each reported. Case and marks don't
    count. Other columns are passed on; one named ``leaks`` is replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None).cast("string")
    items = benchmark.select("item_id", "text", answer.alias("answer")).filter("text is not null")
    idf = inverse_frequencies(documents)
    vectors = latent_vectors(documents, idf)
    found = documents.withColumn("leaks", F.array().cast(LEAKS))
    schema = found.schema

    def search(block: list[tuple]) -> DataFrame:
        return found.mapInArrow(_leaks(block, idf, vectors, cosine, overlap, answered, to_arrow_schema(schema)), schema)
    block = []
    for row in items.toLocalIterator():
        block.append((row.item_id, row.text, row.answer or last_sentence(row.text)))
        if len(block) == ITEM_BLOCK:
            found, block = search(block), []
    return search(block) if block else found
