"""Exact Jaccard join of documents by the n-grams they hold, and the components its links make.

Documents and n-grams make up a sparse incidence matrix. Its product with itself holds the overlap of every two documents, but
most of it is never needed:

1. Documents with equal sets are one row.
2. Sizes alone bound how many n-grams two linked sets can differ in. Each set is cut into more parts than that by hashes of its n-grams, so linked
   sets have a whole part in common. Only rows with such a part are multiplied. A passage that many documents share does
   not bring them together, as its n-grams are spread over parts that hold others too.
3. These rows are dealt into blocks in which all that share a part meet. Large blocks are cut, and their
   pieces multiplied in pairs. A task takes a block's columns in groups and adds up the overlaps. Rows whose sizes alone rule a link
   out aren't multiplied, and pairs below the overlap that their sizes demand are discarded.

A block returns a link to join each row to its component, not all pairs. So groups of near copies stay small in what they write, though
not in what they multiply: rows that share a part and aren't linked are all compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.llm.components import components
from appmetrics.llm.encoding import slices
from appmetrics.llm.storage import stored, written
from appmetrics.llm.words import BASE, SPACE_SEPARATED, mix, runs, whole_runs, word_hashes

#: Words of any bytes but ASCII white space, with A-Z in lower case.
LOWERED = SPACE_SEPARATED.copy()
LOWERED[ord("A"):ord("Z") + 1] = LOWERED[ord("a"):ord("z") + 1]
#: Parts of a set with fewer n-grams are often equal by chance.
SMALL = 3
#: Rows and n-grams of a block's piece; two pieces are multiplied at a time.
PIECE_ROWS, PIECE_NGRAMS = 1024, 1 << 20
#: Columns whose overlaps are added up at a time, and rows that share a bound on sizes.
COLUMNS, TILE = 4096, 128
#: Stands for a missing ``doc_id``, after all others.
NO_ID = (1 << 63) - 1


def salt(k: int) -> np.uint64:
    return np.uint64(k * int(BASE) % (1 << 64))


def ngram_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of all texts, and where each text's begin. A text of fewer words has one, of all its words."""
    hashes, starts = word_hashes(texts, LOWERED)
    lengths = np.diff(starts)
    of = np.repeat(np.arange(len(lengths)), lengths)
    whole = whole_runs(starts, n)
    text, found = of[:len(whole)][whole], runs(hashes, n)[whole]
    for size in range(1, n):
        short = np.flatnonzero(lengths == size)
        if len(short):
            text = np.concatenate([text, short])
            found = np.concatenate([found, mix(runs(hashes, size)[starts[short]] + salt(size))])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    first = np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)]
    return found[first], np.searchsorted(text[first], np.arange(len(lengths) + 1))


def size_classes(longest: int, percent: int) -> np.ndarray:
    """The least size of each class; linked sets are in the same one or in neighbouring ones."""
    bounds = [1]
    while bounds[-1] <= longest:
        bounds.append(max(bounds[-1] + 1, -(-bounds[-1] * 100 // percent)))
    return np.array(bounds)


def part_keys(found: np.ndarray, starts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of all sets, and where each set's begin. Linked sets that differ have one in common.

    The smaller of two such sets decides the number of parts. So a set is cut as those of its class are, and, in case it is the larger
    one, as those of the class below. More parts agree than a set normally has small ones, so small ones are left out.
    """
    sizes = np.diff(starts)
    bounds = size_classes(int(sizes.max(initial=0)), percent)
    text = np.repeat(np.arange(len(sizes)), sizes)
    keys, owners = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for below in (0, 1):
        kind = np.searchsorted(bounds, sizes, "right") - 1 - below
        differing = np.where(kind >= 0, (bounds[np.minimum(np.maximum(kind, 0) + 1, len(bounds) - 1)] - 1) * (100 - percent) // percent, 0)
        spare = 1 + differing // 25
        parts = np.where(differing > 0, differing + 1 + spare, 0)  # sets that can't differ are one row already
        first = np.append(0, np.cumsum(parts))
        mine = parts[text] > 0
        at = first[text[mine]] + ((found[mine] >> np.uint64(16)) % parts[text[mine]].astype(np.uint64)).astype(np.int64)
        sums = np.zeros(first[-1], np.uint64)
        np.add.at(sums, at, mix(found[mine] + salt(3)))
        small = np.bincount(at, minlength=first[-1]) < SMALL
        owner = np.repeat(np.arange(len(sizes)), parts)
        kept = ~small | (np.bincount(owner[small], minlength=len(sizes)) > spare)[owner]
        place = np.arange(first[-1]) - first[owner]
        named = mix(sums + mix((kind[owner].astype(np.uint64) << np.uint64(40)) + place.astype(np.uint64) + salt(4)))
        keys.append(named[kept])
        owners.append(owner[kept])
    keys, owners = np.concatenate(keys), np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return keys[order], np.searchsorted(owners[order], np.arange(len(sizes) + 1))


def _signed(n: int, percent: int | None = None):
    """Size and two hashes of each text's set; with ``percent`` also the keys of its parts."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                found, starts = ngram_sets(part["text"], n)
                sums = [np.append(np.uint64(0), np.cumsum(mix(found + salt(k)))) for k in (1, 2)]
                new = {"size": pa.array(np.diff(starts))} | {
                    name: pa.array((s[starts[1:]] - s[starts[:-1]]).view(np.int64)) for name, s in zip("xy", sums)}
                if percent:
                    keys, begins = part_keys(found, starts, percent)
                    new["parts"] = pa.ListArray.from_arrays(pa.array(begins.astype(np.int32)), pa.array(keys.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], part["text_hash"], *new.values()], ["doc_id", "text_hash", *new])
    return sign


def _listed(n: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most=1 << 20):
                found, starts = ngram_sets(part["text"], n)
                yield pa.RecordBatch.from_arrays([part["node"], pa.ListArray.from_arrays(
                    pa.array(starts.astype(np.int32)), pa.array(found.view(np.int64)))], ["node", "ngrams"])
    return sets


def linked_rows(values: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each row of the incidence matrix, the first row of its component; ``starts`` tells where a row's n-grams begin.

    Rows must be in the order of their sizes. They are linked if their overlap is ``percent`` of their union or more.
    """
    sizes = np.diff(starts)
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, rows_of = np.unique(values, return_inverse=True, return_counts=True)
    shared = rows_of[column] > 1
    row, column = row[shared], (np.cumsum(rows_of > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    overlap = np.zeros((len(sizes), len(sizes)), np.float32)
    # Nothing beyond these rows is small enough for the tile's smallest and largest rows to be linked with.
    tiles = [(a, min(a + TILE, len(sizes))) for a in range(0, len(sizes), TILE)]
    reach = [int(np.searchsorted(sizes * percent, sizes[b - 1] * 100, "right")) for _, b in tiles]
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        here = slice(*np.searchsorted(column, (low, low + COLUMNS)))
        incidence = np.zeros((len(sizes), COLUMNS), np.float32)
        incidence[row[here], column[here] - low] = 1
        for (a, b), end in zip(tiles, reach):
            overlap[a:b, a:end] += incidence[a:b] @ incidence[a:end].T
    one, other = np.nonzero(overlap)
    enough = (100 + percent) * overlap[one, other].astype(np.int64) >= percent * (sizes[one] + sizes[other])
    one, other = one[enough], other[enough]
    component = np.arange(len(sizes))
    while True:
        before = component.copy()
        np.minimum.at(component, one, component[other])
        np.minimum.at(component, other, component[one])
        component = component[component]
        if (component == before).all():
            return component


def _multiplied(percent: int):
    def multiply(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        sets = table["ngrams"].combine_chunks()
        order = np.argsort(np.asarray(pa.compute.list_value_length(sets)), kind="stable")
        nodes, sets = table["node"].take(pa.array(order)), sets.take(pa.array(order))
        starts = np.asarray(sets.offsets).astype(np.int64)
        component = linked_rows(np.asarray(sets.values)[starts[0]:starts[-1]], starts - starts[0], percent)
        joined = np.flatnonzero(component != np.arange(len(component)))
        return pa.table({"a": nodes.take(pa.array(component[joined])), "b": nodes.take(pa.array(joined))})
    return multiply


def _blocks(rows: DataFrame) -> DataFrame:
    """(block, one, other, node): the rows (node, size, parts) that have to meet, those of large blocks in pairs of pieces."""
    same = Window.partitionBy("part")
    entries = rows.select("node", "size", F.explode("parts").alias("part")).select(
        "node", "size", F.min("node").over(same).alias("block"), F.max("node").over(same).alias("last"))
    # Near copies share most of their parts, and so the least node with each, which names the block.
    members, _ = stored(entries.filter("block < last").select("block", "node", "size").distinct())
    pieces = members.groupBy("block").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / PIECE_ROWS, F.sum("size") / PIECE_NGRAMS)).cast("int").alias("pieces"))
    own = F.pmod(F.xxhash64("node"), F.col("pieces")).cast("int")
    other = F.explode(F.when(F.col("pieces") == 1, F.array(F.lit(0))).otherwise(
        F.filter(F.sequence(F.lit(0), F.col("pieces") - 1), lambda k: k != F.col("own"))))
    return members.join(pieces, "block").withColumn("own", own).withColumn("with", other).select(
        "block", F.least("own", "with").alias("one"), F.greatest("own", "with").alias("other"), "node")


def similar_documents(documents: DataFrame, n: int = 3, percent: int = 90) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A document's set holds its distinct sequences of ``n``
    words, or all its words as one if there are fewer. Documents are linked if their sets share ``percent`` of their union or more.
    ``component_id`` is the smallest ``doc_id`` that links lead to, the document's own included.

    A null or empty text has an empty set and is linked with nothing. Every row counts for itself, also if it repeats a
    ``doc_id`` or has none; without one, ``component_id`` is null unless links lead to a row that has one. Other columns are
    ignored. A text is handled whole, by one task.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    known, signature = F.coalesce("doc_id", F.lit(NO_ID)), "doc_id long, text_hash long, size long, x long, y long"
    distinct = documents.mapInArrow(_signed(n, percent), f"{signature}, parts array<long>").filter("size > 0").groupBy("x", "y").agg(
        F.min(F.struct(known.alias("doc_id"), "text_hash")).alias("one"), F.first("size").alias("size"), F.first("parts").alias("parts"))
    rows = written(distinct.select(F.monotonically_increasing_id().alias("node"), "x", "y", "one.*", "size", "parts"))

    blocks, _ = stored(_blocks(rows))
    wanted = rows.join(blocks.select("node").distinct(), "node", "left_semi").select(
        "node", F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    texts = documents.join(wanted, (known == F.col("_id")) & (F.col("text_hash") == F.col("_hash"))).select("node", "text")
    sets = written(texts.mapInArrow(_listed(n), "node long, ngrams array<long>"))
    links = blocks.join(sets, "node").groupBy("block", "one", "other").applyInArrow(_multiplied(percent), "a long, b long")
    linked = rows.join(components(links), "node", "left").select("x", "y", "doc_id", F.coalesce("root", "node").alias("root"))
    least = linked.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return documents.mapInArrow(_signed(n), signature).join(linked.join(least, "root").select("x", "y", "component_id"), [
        "x", "y"], "left").select("doc_id", F.col("size").alias("n_shingles"), F.coalesce(
            F.nullif("component_id", F.lit(NO_ID)), "doc_id").alias("component_id"))
