"""Quality grades for documents by ordinal regression on hashed text.

A cumulative-link model has one weight per hashed feature and one threshold between each pair of neighbouring
grades: P(grade <= k) = sigmoid(threshold k - score). A document's score so gives both its expected
grade and the probability that it reaches a grade, by which documents are selected.

Features say which words occur, in lower case and without marks, however often and however long the document is. A
few more describe its form: the shares of capitals, marks, digits and repeated words, each in steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from appmetrics.llm.encoding import slices
from appmetrics.llm.words import LETTERS, utf8, word_hashes

FEATURES = 1 << 18
#: Beginnings of words that are features too, in bytes; they stand for the stems of inflected words.
PREFIXES = (4, 6)
#: Labelled documents that the model is fitted on, and the least number of them a feature must occur in.
FIT_DOCUMENTS, LEAST_DOCUMENTS = 8_000, 4
#: Standard deviations by which a feature's documents must differ in grade from what chance gives.
CLEAR = 3.5
#: Upper ends of the steps in which shares of a text are told apart.
STEPS = np.array([0.0, 0.005, 0.02, 0.04, 0.08, 0.15, 0.25, 0.4, 0.6, 0.8])

_CAPITAL, _MARK, _DIGIT, _LETTER = (np.zeros(256, np.int8) for _ in range(4))
_CAPITAL[65:91] = 1
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = 1
_DIGIT[48:58] = 1
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(document, feature) pairs, each once, in ascending order, of all features or of those marked in ``wanted``.

    A text without words still has the features of its form.
    """
    hashes, starts = word_hashes(texts, LETTERS, PREFIXES)
    n = len(texts)
    data, offsets = utf8(texts)
    of = np.repeat(np.arange(n), np.diff(starts))
    pairs = []
    for k in range(hashes.shape[1]):  # the low features are for the form
        found = 64 + ((hashes[:, k] + np.uint64(k)) % np.uint64(FEATURES - 64)).astype(np.int64)
        kept = slice(None) if wanted is None else wanted[found]
        pairs.append(of[kept] * FEATURES + found[kept])
    same = np.append(0, np.cumsum(np.append(False, hashes[1:, 0] == hashes[:-1, 0])))
    shares = [np.diff(same[starts]) / np.maximum(np.diff(starts), 1)]
    for kind, rest in ((_CAPITAL, _LETTER), (_MARK, None), (_DIGIT, None)):
        sums = np.append(0, np.cumsum(kind[data], dtype=np.int64))[offsets]
        whole = np.append(0, np.cumsum(rest[data], dtype=np.int64))[offsets] if rest is not None else offsets
        shares.append(np.diff(sums) / np.maximum(np.diff(whole), 1))
    pairs += [np.arange(n) * FEATURES + 16 * k + np.searchsorted(STEPS, share) for k, share in enumerate(shares)]
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs // FEATURES, pairs % FEATURES


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class OrdinalModel:
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, document: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """P(grade > k) for each document and each threshold k."""
        score = np.bincount(document, self.weights[feature], n)
        return _sigmoid(score[:, None] - self.thresholds)


def fit(document: np.ndarray, feature: np.ndarray, grades: np.ndarray, ridge: float = 2e-4) -> OrdinalModel:
    """Weights and ascending thresholds by Newton's method; each threshold asks yes or no of the same score.

    ``grades`` are 0, 1, ... and ``document`` refers to them. Only features whose documents' grades differ clearly from
    the others' take part, so that words of chance get no weight. ``ridge`` keeps weights finite.
    """
    n, steps = len(grades), max(int(grades.max(initial=1)), 1)
    above = grades[:, None] > np.arange(steps)
    share = np.clip(above.mean(0), 1e-3, 1 - 1e-3) if n else np.full(steps, 0.5)
    model = OrdinalModel(np.zeros(FEATURES), -np.log(share / (1 - share)))
    error = (above - share).sum(1)
    count = np.bincount(feature, minlength=FEATURES)
    chance = np.sqrt(np.maximum(count * (1 - count / max(n, 1)), 0.5) * max(error.var() if n else 1, 1e-9))
    used = np.flatnonzero((np.abs(np.bincount(feature, error[document], FEATURES)) > CLEAR * chance)
                          & (count >= LEAST_DOCUMENTS))
    place = np.full(FEATURES, -1)
    place[used] = np.arange(len(used))
    document, column = document[place[feature] >= 0], place[feature[place[feature] >= 0]]
    p = len(used)
    at = np.append(np.zeros(p), model.thresholds)
    scores = lambda x: np.bincount(document, x[:p][column], n)[:, None] - x[p:]
    back = lambda e: np.append(np.bincount(column, e.sum(1)[document], p), -e.sum(0)) / max(n, 1)
    damp = np.append(np.full(p, ridge), np.full(steps, 1e-6))

    def loss(x):
        z = scores(x)
        return (np.logaddexp(0, z) - above * z).sum() / max(n, 1) + (damp * x * x).sum() / 2
    for _ in range(20):
        chances = _sigmoid(scores(at))
        gradient = back(chances - above) + damp * at
        if np.abs(gradient).max() < 1e-6:
            break
        curve = chances * (1 - chances)
        # Conjugate gradients solve for the step; the curvature is never written out.
        step, rest = np.zeros(len(at)), -gradient
        way, size = rest, rest @ rest
        for _ in range(100):
            bent = back(curve * scores(way)) + damp * way
            length = size / (way @ bent)
            step, rest = step + length * way, rest - length * bent
            size, before = rest @ rest, size
            if size < 1e-4 * (gradient @ gradient):
                break
            way = rest + size / before * way
        now, part = loss(at), 1.0
        while loss(at + part * step) > now and part > 1e-3:
            part /= 2
        at = at + part * step
    model.weights[used] = at[:p]
    return OrdinalModel(model.weights, np.maximum.accumulate(at[p:]))


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            document, found = features(part["text"])
            cuts = np.searchsorted(document, np.arange(1, part.num_rows))
            yield pa.RecordBatch.from_arrays(
                [part["grade"], pa.array([x.astype("<i4").tobytes() for x in np.split(found, cuts)], pa.binary())],
                ["grade", "features"])


def train(documents: DataFrame, ratings: DataFrame, fit_documents: int = FIT_DOCUMENTS) -> OrdinalModel:
    """Fit on about ``fit_documents`` rated documents, picked by a hash of their ids.

    ``ratings`` has ``doc_id`` and ``grade``: 0, 1, ..., null where unknown. Without ratings, every document gets
    the same even chances.
    """
    known = ratings.filter("grade is not null and doc_id is not null").select("doc_id", F.col("grade").cast("int"))
    share = min(1.0, fit_documents / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * fit_documents)
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("grade", "text")
    rows = texts.mapInArrow(_sampled, "grade int, features binary").collect()
    rows.sort(key=lambda r: (r.grade, bytes(r.features)))
    found = [np.frombuffer(r.features, "<i4") for r in rows]
    document = np.repeat(np.arange(len(rows)), [len(x) for x in found])
    return fit(document, np.concatenate([np.empty(0, np.int64), *found]), np.array([r.grade for r in rows], np.int64))


def _graded(places: np.ndarray, values: np.ndarray, thresholds: np.ndarray, schema: pa.Schema):
    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.zeros(FEATURES)
        weights[places] = values
        model = OrdinalModel(weights, thresholds)
        for batch in batches:
            for part in slices(batch):
                above = model.above(*features(part["text"], weights != 0), part.num_rows)
                new = {"expected_grade": pa.array(above.sum(1)), "top_probability": pa.array(above[:, -1])}
                yield pa.RecordBatch.from_arrays(
                    [new[f.name] if f.name in new else part[f.name] for f in schema], schema=schema)
    return grade


def grade(documents: DataFrame, model: OrdinalModel) -> DataFrame:
    """``documents`` with ``expected_grade`` and ``top_probability``, that of the highest grade.

    A null or empty text is graded by its form alone. Equal texts get equal grades. Other columns are
    passed on; those named like a new one are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    documents = documents.drop("expected_grade", "top_probability")
    schema = StructType([*documents.schema.fields, StructField("expected_grade", DoubleType()),
                         StructField("top_probability", DoubleType())])
    places = np.flatnonzero(model.weights)
    return documents.mapInArrow(_graded(places, model.weights[places], model.thresholds, to_arrow_schema(schema)), schema)


def select(documents: DataFrame, ratings: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents that reach the highest grade with a probability of ``least`` or more, with their grades."""
    return grade(documents, train(documents, ratings)).filter(F.col("top_probability") >= least)
