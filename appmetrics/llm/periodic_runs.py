"""Stretches of words that repeat themselves at a fixed distance, and texts without the repeats.

A run of period q lasts for several periods, so each of its words equals the one q further on for all but
the last period. That overlap has a guaranteed length, which grows with q. Distances are therefore taken in classes, and a
class indexes the sequences of as many words as its shortest overlap has:

1. *Seed.* Two occurrences of a sequence in one text, next to each other, give a seed on the diagonal of their distance.
   A sequence is at least as long as any period of its class, so within a run it recurs after one smallest period, not sooner.
2. *Extend.* Along a diagonal, the furthest place covered so far is kept. A seed within it only carries the
   extension on; one beyond it begins a new one. Extensions that last long enough are the runs, each found once.

A class covers distances up to a multiple of its shortest, so a text of n words needs about log(n) of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from appmetrics.llm.encoding import slices
from appmetrics.llm.words import BASE, mix, utf8, whole_runs, word_hashes

RUN = StructType([StructField(name, LongType(), False) for name in ("start", "length", "period")])
ADDED = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN, False)),
                    StructField("collapsed_text", StringType())])


def distance_classes(words: int, least: int, repeats: int) -> list[tuple[int, int]]:
    """(shortest distance, longest distance) of each class for texts of ``words`` words.

    The longest distance is also the number of words in a class's sequences: the shortest overlap of any run in it.
    """
    overlap = lambda q: max(least, repeats * q) - q
    classes, low = [], 1
    while max(least, repeats * low) <= words:
        turn = least // repeats  # the overlap shrinks up to here and grows from here on
        high = min(overlap(max(low, q)) for q in (low, turn, turn + 1))
        classes.append((low, high))
        low = high + 1
    return classes


class Sequences:
    """Hashes of all sequences of some length, each joined from two shorter ones that together cover it."""

    def __init__(self, words: np.ndarray):
        self.length, self.hashes = 1, words

    def of(self, length: int) -> np.ndarray:
        """The hash of every ``length`` successive words, by first word. Lengths must not fall from call to call."""
        while 2 * self.length <= length:
            self.hashes = self._joined(self.length)
            self.length *= 2
        return self._joined(length - self.length)

    def _joined(self, step: int) -> np.ndarray:
        count = max(0, len(self.hashes) - step)
        return mix(self.hashes[:count] * BASE + mix(self.hashes[step:]))


def recurrences(keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places ``at`` whose key occurs again later, and where it occurs next."""
    bits = np.uint64(max(1, int(len(keys)).bit_length()))
    packed = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    same = packed[1:] >> bits == packed[:-1] >> bits
    some = np.zeros(len(packed), dtype=bool)
    some[1:] |= same
    some[:-1] |= same
    rows = (packed[some] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    rows = rows[np.lexsort((rows, keys[rows]))]
    again = keys[rows[1:]] == keys[rows[:-1]]
    return at[rows[:-1][again]], at[rows[1:][again]]


def find_runs(hashes: np.ndarray, starts: np.ndarray, least: int, repeats: int) -> np.ndarray:
    """(first word, length, period) of every run, by first word and period; ``starts`` tells where each text begins."""
    lengths = np.diff(starts)
    text = np.repeat(np.arange(len(lengths)), lengths)
    sequences, found = Sequences(hashes), [np.empty((0, 3), np.int64)]
    for low, high in distance_classes(int(lengths.max(initial=0)), least, repeats):
        keys = sequences.of(high)
        at = np.flatnonzero(whole_runs(starts, high) & (lengths[text[:len(keys)]] >= max(least, repeats * low)))
        here, following = recurrences(mix(keys[at] + text[at].astype(np.uint64) * BASE), at)
        distance = following - here
        seeds = (distance >= low) & (distance <= high) & (text[here] == text[following])
        here, distance = here[seeds], distance[seeds]
        order = np.lexsort((here, distance))
        here, distance = here[order], distance[order]
        covered = here + high
        opens = np.append(True, (distance[1:] != distance[:-1]) | (here[1:] > covered[:-1]))[:len(here)]
        first = np.flatnonzero(opens)
        last = np.append(first[1:], len(here))[:len(first)] - 1
        length = covered[last] + distance[first] - here[first]
        long = length >= np.maximum(least, repeats * distance[first])
        found.append(np.stack([here[first], length, distance[first]], axis=1)[long])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(least: int, repeats: int, schema: pa.Schema):
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                hashes, starts = word_hashes(part["text"])
                runs = find_runs(hashes, starts, least, repeats)
                repeated = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
                np.subtract.at(repeated, runs[:, 0] + runs[:, 1], 1)
                keep = np.cumsum(repeated)[:-1] == 0
                data, offsets = utf8(part["text"])
                kept = []
                for k in range(part.num_rows):
                    words = data[offsets[k]:offsets[k + 1]].tobytes().split()
                    mine = keep[starts[k]:starts[k + 1]]
                    kept.append(b" ".join(words if mine.all() else [words[i] for i in np.flatnonzero(mine)]))
                cuts = np.searchsorted(runs[:, 0], starts)
                runs[:, 0] -= np.repeat(starts[:-1], np.diff(cuts))
                entries = pa.StructArray.from_arrays([pa.array(runs[:, k]) for k in range(3)],
                                                     fields=list(schema.field("runs").type.value_type))
                new = {"n_words": pa.array(np.diff(starts)), "collapsed_text": pa.array(kept, pa.binary()).cast(pa.string()),
                       "runs": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), entries, type=schema.field("runs").type)}
                yield pa.RecordBatch.from_arrays([new[f.name] if f.name in new else part[f.name].cast(f.type)
                                                  for f in schema], schema=schema)
    return collapse


def collapse_runs(documents: DataFrame, least: int = 6, repeats: int = 4) -> DataFrame:
    """``documents`` with ``n_words``, their ``runs`` and ``collapsed_text``.

    Words are runs of bytes other than ASCII white space. A run is a stretch of at least ``least`` words and at least
    ``repeats`` (3 or more) times its smallest period that no neighbouring word extends. ``runs`` holds (start, length, period) of
    each in words, by start and period. The collapsed text keeps the first period of each run and all words outside of runs,
    joined by single spaces; a word goes if any run repeats it.

    A null or empty text has no words, no runs and an empty collapsed text. Every row counts for itself, also if it
    repeats another. Texts are handled whole, by one task each, which needs about 15 times a text's size in memory.
    Columns other than ``text`` are passed on; those named like a new column are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    if repeats < 3 or least < repeats:
        raise ValueError("runs need at least 3 repeats, and at least one word for each")
    documents = documents.drop(*ADDED.names)
    schema = StructType(documents.schema.fields + ADDED.fields)
    return documents.mapInArrow(_collapsed(least, repeats, to_arrow_schema(schema)), schema)


def run_digests(documents: DataFrame) -> DataFrame:
    """Per document of ``collapse_runs``, its number of runs, the one that repeats most often, and digests.

    Ties go to the smaller start, then to the smaller period. Without runs these columns are null.
    """
    line = lambda run: F.concat_ws(",", run["start"], run["length"], run["period"])
    rank = lambda run: F.struct((run["length"] / run["period"]).alias("exponent"), (-run["start"]).alias("start"),
                                (-run["period"]).alias("period"), run["length"].alias("length"))
    best = documents.withColumn("_best", F.array_max(F.transform("runs", rank)))
    return best.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"), "_best.length",
        (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda run: F.concat(line(run), F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed_text", 256).alias("collapsed_sha256"))
