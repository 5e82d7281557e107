"""Removal of passages that occur more than once in a corpus.

A passage is a run of ``window`` words. Any such run holds a whole block of
``(window + 1) // 2`` words that begins at a multiple of that length in its
document. So it suffices to index these non-overlapping blocks and to probe the
index with the rolling blocks of all documents:

1. *Probe.* Documents are dealt into chunks of some megabytes. Each chunk sends
   every distinct rolling block once, as 30 bits of its hash within a bucket,
   with two flags: it begins at a block boundary; it occurs more than once
   here. A bucket returns the blocks that are indexed somewhere and occur twice.
2. *Extend.* Around each hit, a chunk sends the hashes (96 bits) of the whole
   windows that hold it, again each once. Windows that occur twice come back.
   Adjoining ones make up the maximal repeats.
3. *Remove.* Each chunk drops the words that these windows cover.

What a chunk sends is distinct, so a passage that a third of all documents
share weighs no more in a bucket than one row per chunk. The text is shuffled
once; all three steps read that shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from appmetrics.llm.words import runs, utf8, whole_runs, word_hashes

#: Bytes of text in a chunk, and so what one task holds at a time.
CHUNK_BYTES = 8 << 20
WINDOW_KEY = np.dtype([("key", "<u8"), ("check", "<u4")])
_LOW = np.uint64(0xFFFFFFFC)


def _blocks(hashes: np.ndarray, size: int, buckets: int) -> np.ndarray:
    """Bucket (upper half) and 30 bits of hash for every rolling block; the two lowest bits are free."""
    h = runs(hashes, size)
    return ((h >> np.uint64(32)) % np.uint64(buckets) << np.uint64(32)) | (h & _LOW)


def _by_bucket(chunk: int, buckets: np.ndarray, rows: np.ndarray) -> pa.Table:
    """One row per bucket with its part of ``rows``, which are in the order of ``buckets``."""
    cuts = np.flatnonzero(np.diff(buckets, prepend=-1))
    parts = np.split(rows, cuts[1:]) if len(cuts) else []
    return pa.table({"bucket": pa.array(buckets[cuts], pa.int64()), "chunk": pa.array([chunk] * len(cuts), pa.int64()),
                     "found": pa.array([p.tobytes() for p in parts], pa.binary())})


def _probes(size: int, buckets: int):
    def probe(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        hashes, starts = word_hashes(table["text"])
        blocks = _blocks(hashes, size, buckets)
        offset = np.arange(len(hashes)) - np.repeat(starts[:-1], np.diff(starts))
        blocks |= (offset[:len(blocks)] % size == 0).astype(np.uint64)
        blocks = np.sort(blocks[whole_runs(starts, size)])
        last = np.flatnonzero(np.append(blocks[1:] >> np.uint64(2) != blocks[:-1] >> np.uint64(2), len(blocks) > 0))
        often = np.diff(last, prepend=-1) > 1
        blocks = blocks[last] | (often.astype(np.uint64) << np.uint64(1))
        return _by_bucket(key[0].as_py(), (blocks >> np.uint64(32)).astype(np.int64), blocks.astype("<u4"))
    return probe


def _gathered(table: pa.Table, kind) -> tuple[np.ndarray, np.ndarray]:
    """All entries of the binary column ``found``, and the row each is from."""
    parts = [np.frombuffer(x.as_buffer(), kind) for x in table["found"] if x.is_valid]
    return np.concatenate([np.empty(0, kind), *parts]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _answers(table: pa.Table, entries: np.ndarray, row: np.ndarray) -> pa.Table:
    """Send to each row's chunk its own part of ``entries``."""
    rows, at = np.unique(row, return_index=True)
    parts = np.split(entries, at[1:]) if len(rows) else []
    return pa.table({"bucket": table["bucket"].take(rows).cast(pa.int64()), "chunk": table["chunk"].take(rows).cast(
        pa.int64()), "found": pa.array([p.tobytes() for p in parts], pa.binary())})


def _indexed_twice(table: pa.Table) -> pa.Table:
    entries, row = _gathered(table, "<u4")
    order = np.argsort(entries >> 2, kind="stable")
    ordered = entries[order]
    first = np.flatnonzero(np.diff(ordered >> 2, prepend=np.uint32(0xFFFFFFFF)))
    if not len(first):
        return _answers(table, entries, row)
    flags = np.bitwise_or.reduceat(ordered, first) & 3
    counts = np.diff(np.append(first, len(ordered)))
    hit = np.empty(len(entries), dtype=bool)
    hit[order] = np.repeat((flags & 1 > 0) & ((counts > 1) | (flags & 2 > 0)), counts)
    return _answers(table, entries[hit] & np.uint32(0xFFFFFFFC), row[hit])


def _windows(hashes: np.ndarray, window: int) -> np.ndarray:
    out = np.empty(max(0, len(hashes) - window + 1), WINDOW_KEY)
    out["key"] = runs(hashes, window)
    out["check"] = runs(hashes, window, 0xA0761D6478BD642F) & np.uint64(0xFFFFFFFE)
    return out


def _extensions(size: int, window: int, buckets: int):
    def extend(key: tuple[pa.Scalar, ...], documents: pa.Table, hits: pa.Table) -> pa.Table:
        entries, row = _gathered(hits, "<u4")
        if not len(entries) or not documents.num_rows:
            return _by_bucket(0, np.empty(0, np.int64), np.empty(0, WINDOW_KEY))
        hashes, starts = word_hashes(documents["text"])
        bucket = np.asarray(hits["bucket"], dtype=np.uint64)[row]
        known = np.sort((bucket << np.uint64(32)) | entries.astype(np.uint64))
        hit = np.zeros(len(hashes) + 1, dtype=np.int64)
        blocks = _blocks(hashes, size, buckets)
        hit[1:len(blocks) + 1] = known[np.minimum(np.searchsorted(known, blocks), len(known) - 1)] == blocks
        hit = np.cumsum(hit)
        windows = _windows(hashes, window)
        reach = window - size + 1  # a window has so many blocks
        windows = windows[(hit[reach:reach + len(windows)] > hit[:len(windows)]) & whole_runs(starts, window)]
        windows = windows[np.lexsort((windows["check"], windows["key"]))]
        last = np.flatnonzero(np.append(windows[1:] != windows[:-1], len(windows) > 0))
        often = np.diff(last, prepend=-1) > 1
        windows = windows[last]
        windows["check"] |= often
        bucket = (windows["key"] >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        return _by_bucket(key[0].as_py(), bucket[order].astype(np.int64), windows[order])
    return extend


def _repeated(table: pa.Table) -> pa.Table:
    entries, row = _gathered(table, WINDOW_KEY)
    if not len(entries):
        return _answers(table, entries, row)
    order = np.lexsort((entries["check"] >> 1, entries["key"]))
    key, check = entries["key"][order], entries["check"][order]
    new = np.append(True, (key[1:] != key[:-1]) | (check[1:] >> 1 != check[:-1] >> 1))
    first = np.flatnonzero(new)
    counts = np.diff(np.append(first, len(key)))
    hit = np.empty(len(key), dtype=bool)
    hit[order] = np.repeat((counts > 1) | (np.bitwise_or.reduceat(check, first) & 1 > 0), counts)
    entries = entries[hit]
    entries["check"] &= np.uint32(0xFFFFFFFE)
    return _answers(table, entries, row[hit])


def _among(windows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which windows are known, by both parts of their keys."""
    known = known[np.lexsort((known["check"], known["key"]))]
    at = np.searchsorted(known["key"], windows["key"])
    found = np.zeros(len(windows), dtype=bool)
    left = np.arange(len(windows))
    while len(left):
        left = left[at[left] < len(known)]
        left = left[known["key"][at[left]] == windows["key"][left]]
        found[left] |= known["check"][at[left]] == windows["check"][left]
        at[left] += 1
    return found


def _removals(window: int, schema: pa.Schema):
    def remove(key: tuple[pa.Scalar, ...], documents: pa.Table, repeats: pa.Table) -> pa.Table:
        hashes, starts = word_hashes(documents["text"])
        covered = np.zeros(len(hashes) + 1, dtype=np.int64)
        known, _ = _gathered(repeats, WINDOW_KEY)
        if len(known):
            windows = _windows(hashes, window)
            begins = np.flatnonzero(_among(windows, known) & whole_runs(starts, window))
            covered[begins] += 1
            np.subtract.at(covered, begins + window, 1)
        keep = np.cumsum(covered)[:-1] == 0
        data, offsets = utf8(documents["text"])
        kept = []
        for k in range(documents.num_rows):
            words = data[offsets[k]:offsets[k + 1]].tobytes().split()
            mine = keep[starts[k]:starts[k + 1]]
            kept.append(b" ".join(words if mine.all() else [words[i] for i in np.flatnonzero(mine)]))
        before = np.append(0, np.cumsum(~keep))
        out = {"n_words": pa.array(np.diff(starts)), "n_removed": pa.array(np.diff(before[starts])),
               "kept_text": pa.array(kept, pa.binary()).cast(pa.string())}
        return pa.table([out[f.name] if f.name in out else documents[f.name].cast(f.type) for f in schema], schema)
    return remove


def remove_repeats(documents: DataFrame, window: int = 35, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """``documents`` with ``n_words``, ``n_removed`` and ``kept_text``.

    Words are runs of bytes other than ASCII white space. A word goes if it is in a run of
    ``window`` words that begins in a second place too, be it in the same document. All repeats are
    judged on the given texts, so no copy of a repeated passage stays. The rest is joined by single spaces.

    A null or empty text has no words and an empty ``kept_text``. Texts shorter than ``window``
    words are kept. Repeated rows and rows without an id count as documents of their own, and so
    lose what they share. Columns other than ``text`` are passed on; those named like a new column are replaced.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    new = StructType([StructField("n_words", LongType()), StructField("n_removed", LongType()),
                      StructField("kept_text", StringType())])
    documents = documents.drop(*new.names, "_chunk")
    schema = StructType(documents.schema.fields + new.fields)
    total = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    tasks = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A chunk answers to every bucket, so there are no more of them than tasks and memory need.
    chunks, buckets = max(2 * tasks, math.ceil(total / chunk_bytes)), max(tasks, math.ceil(total / chunk_bytes / 4))
    size = (window + 1) // 2
    names = documents.columns
    chunk = F.pmod(F.xxhash64(*[n for n in ("doc_id", "text") if n in names]), F.lit(chunks))
    dealt = documents.withColumn("_chunk", chunk)
    found = "bucket long, chunk long, found binary"
    hits = (dealt.groupBy("_chunk").applyInArrow(_probes(size, buckets), found)
            .groupBy("bucket").applyInArrow(_indexed_twice, found))
    repeats = (dealt.groupBy("_chunk").cogroup(hits.groupBy("chunk"))
               .applyInArrow(_extensions(size, window, buckets), found)
               .groupBy("bucket").applyInArrow(_repeated, found))
    return dealt.groupBy("_chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(
        _removals(window, to_arrow_schema(schema)), schema)
