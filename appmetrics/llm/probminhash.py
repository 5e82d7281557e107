"""Near-duplicate classes from ProbMinHash signatures.

A text is the set of its five-word shingles, each with the same weight, so how often a passage repeats doesn't
count. Each shingle is a Poisson process: its arrivals fall on random registers, and each register keeps the
shingle that came first. A shingle stops once its next arrival is later than all registers. Two texts
agree in a register with the probability of their Jaccard similarity.

Equal texts are one node from there on. Nodes that agree in a whole band of registers share a bucket. A bucket
never emits all its pairs. Members are first compared with a few leaders only, by their registers and then exactly, by the
Jaccard similarity of their shingles. First the leader is the member with most company, which in a group
of copies is the one next to all others. Then leaders are drawn anew, and compared with members not yet joined to
them, until a round joins nothing. That leaves few components, but may miss links in crowded buckets. So members of
buckets that still hold several components are last compared across these wherever one of their rarest shingles is
the same, which holds for all that are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.llm.components import components
from appmetrics.llm.encoding import slices
from appmetrics.llm.storage import removed, shared_folder, stored, written
from appmetrics.llm.words import BASE, _powers, mix, runs, whole_runs, word_hashes

SHINGLE, BANDS, ROWS = 5, 30, 5
#: Leaders that a bucket draws in each round.
LEADERS = 2
#: Registers err by 0.033 at a similarity of 0.8; nine times that is left for them.
MARGIN = 0.3
#: Shingles in more texts than this are counted to tell which are rare; all others count as equally rare.
RARE = 4
#: Stands for a missing ``doc_id``, after all others.
NO_ID = (1 << 63) - 1
NODE = "node long"
SIGNED = f"{NODE}, first long, second long, bands array<long>, registers array<byte>"


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle), each pair once; a text of one to four words is a single shingle."""
    hashes, starts = word_hashes(texts)
    lengths = np.diff(starts)
    of = np.repeat(np.arange(len(texts)), lengths)
    whole = whole_runs(starts, SHINGLE)
    text, found = of[:len(whole)][whole], runs(hashes, SHINGLE)[whole]
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE))
    if len(short):
        text = np.concatenate([text, short])
        found = np.concatenate([found, [sequence_hash(hashes[starts[k]:starts[k + 1]]) for k in short]])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (found[1:] != found[:-1]))[:len(text)])
    return text[first], found[first]


def sequence_hash(hashes: np.ndarray, salt: int = 0) -> np.uint64:
    return mix(np.array([(mix(hashes + np.uint64(salt)) * _powers(len(hashes))[0]).sum()], np.uint64))[0]


def signatures(text: np.ndarray, shingle: np.ndarray, n: int, registers: int) -> np.ndarray:
    """For each of ``n`` texts, the shingle that arrives first in each register; 0 for a text without shingles."""
    first = np.full(n * registers, np.inf)
    winner = np.zeros(n * registers, np.uint64)
    latest = np.full(n, np.inf)
    time = np.zeros(len(shingle))
    step = 0
    while len(shingle):
        step += 1
        random = mix(shingle + np.uint64(step * int(BASE) % (1 << 64)))
        time = time - np.log(((random >> np.uint64(11)).astype(float) + 0.5) * 2.0 ** -53)
        going = time < latest[text]
        text, shingle, time, random = (x[going] for x in (text, shingle, time, random))
        at = text * registers + (mix(random) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        winner[at[won]] = shingle[won]
        left = np.flatnonzero(np.bincount(text, minlength=n)) if step < 4 or step % 8 == 0 else ()
        if len(left):
            latest[left] = first.reshape(n, registers)[left].max(1)
    return winner.reshape(n, registers)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            n = part.num_rows
            text, found = shingles(part["text"])
            hashes, starts = word_hashes(part["text"])
            won = signatures(text, found, n, BANDS * ROWS)
            keys = np.zeros((n, BANDS), np.uint64)
            for k in range(ROWS):
                keys = mix(keys + won[:, k::ROWS] + BASE * np.arange(BANDS, dtype=np.uint64))
            blank = np.diff(starts) == 0
            whole = [np.array([sequence_hash(hashes[a:b], salt) for a, b in zip(starts[:-1], starts[1:])], np.uint64)
                     for salt in (1, 2)]
            lists = lambda x, kind: pa.ListArray.from_arrays(
                pa.array(np.arange(n + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel().view(kind)))
            columns = [part["node"], *[pa.array(x.view(np.int64), mask=blank) for x in whole],
                       lists(keys, np.int64), lists(won.astype(np.uint8), np.int8)]
            yield pa.RecordBatch.from_arrays(columns, ["node", "first", "second", "bands", "registers"])


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            text, found = shingles(part["text"])
            ends = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["node"], pa.ListArray.from_arrays(pa.array(ends), pa.array(found.view(np.int64)))],
                ["node", "shingles"])


def among(rows: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``rows`` whose ``node`` is in ``nodes``. One bit for each node travels to the rows, so that texts and sets stay in place."""
    bits = nodes.groupBy(F.bitmap_bucket_number("node").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("node")).alias("_bits"))
    at = F.bitmap_bit_position("node").cast("int")
    byte = F.conv(F.hex(F.substring("_bits", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = byte.bitwiseAND(F.expr("shiftleft(1, cast(bitmap_bit_position(node) % 8 as int))")) != 0
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number("node") == F.col("_bucket")) & held, "left_semi")


def _similar(pairs: DataFrame, known: DataFrame, column: str, share, least: float) -> DataFrame:
    """The pairs (a, b) whose values of ``column`` have a share of at least ``least`` in common."""
    left = known.select(F.col("node").alias("a"), F.col(column).alias("_a"))
    right = known.select(F.col("node").alias("b"), F.col(column).alias("_b"))
    return pairs.join(left, "a").join(right, "b").filter(share(F.col("_a"), F.col("_b")) >= least).select("a", "b")


def _jaccard(a, b):
    both = F.size(F.array_intersect(a, b))
    return both / (F.size(a) + F.size(b) - both)


def _agreement(a, b):
    same = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x)
    return same / (BANDS * ROWS)


def _across(entries: DataFrame, roots: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of nodes with different roots; all that share a bucket and are similar enough are among them.

    Two sets of that similarity have a shingle in common even if each keeps only the first of its shingles, in any
    order that is the same for all, and drops as many as both must share, less one. With rare shingles
    first, few other pairs have one. From the first they share, both must have enough left to be similar.
    """
    rooted = entries.join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    mixed = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high")
    nodes, _ = stored(rooted.join(mixed.select("key"), "key").select("node", "root").distinct())
    spread = nodes.join(sets, "node").select("node", "root", F.explode("shingles").alias("shingle"))
    common, _ = stored(spread.groupBy("shingle").agg(F.count(F.lit(1)).alias("texts")).filter(F.col("texts") > RARE))
    ordered = spread.join(common, "shingle", "left").groupBy("node", "root").agg(F.sort_array(F.collect_list(
        F.struct(F.coalesce("texts", F.lit(0)).alias("texts"), "shingle"))).alias("all")).withColumn("size", F.size("all"))
    first = F.col("size") - F.ceil(F.col("size") * similarity - 1e-6).cast("int") + 1
    held, _ = stored(ordered.select("node", "root", "size", F.posexplode(F.slice("all", F.lit(1), first)).alias("at", "one")).select(
        "node", "root", "size", (F.col("size") - F.col("at")).alias("left"), "one.shingle"))
    # One of each pair is outside the component that holds a shingle most often, so that one's own pairs are never made.
    shares = held.groupBy("shingle", "root").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "root")).getField("root").alias("main"), F.count(F.lit(1)).alias("roots")).filter("roots > 1")
    contested, _ = stored(held.join(shares, "shingle").select("shingle", "node", "root", "size", "left", "main"))
    one, other = contested.filter("root != main").alias("x"), contested.alias("y")
    return one.join(other, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & (
        F.least("x.left", "y.left") >= (F.col("x.size") + F.col("y.size")) * (similarity / (1 + similarity)) - 1e-6)).select(
        F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _with_nodes(documents: DataFrame) -> DataFrame:
    """(node, document) for every row. Written once, so that nodes stay the same."""
    return written(documents.select(F.monotonically_increasing_id().alias("node"), F.struct(*documents.columns).alias("document")))


def _classes(rows: DataFrame, similarity: float) -> DataFrame:
    """(node, root) for every row of ``rows`` (node, text); rows of a class have the same ``root``, rows without words none."""
    shared_folder(rows.sparkSession)
    signed = rows.select("node", "text").mapInArrow(_signed, SIGNED).checkpoint()
    usable = signed.filter("first is not null")
    texts = usable.groupBy("first", "second").agg(F.min(F.struct("node", "bands")).alias("one"))
    entries = texts.select(F.explode("one.bands").alias("key"), "one.node")
    entries, tasks = stored(entries.withColumn("members", F.count(F.lit(1)).over(Window.partitionBy("key"))).filter("members > 1"))
    company = entries.groupBy("node").agg(F.sum("members").alias("company"))
    registers, _ = stored(among(usable.select("node", "registers"), entries), 50_000)
    sets, _ = stored(among(rows.select("node", "text"), entries).mapInArrow(_shingled, f"{NODE}, shingles array<long>"), 10_000)
    compared = None

    def verified(pairs: DataFrame) -> DataFrame:
        """The similar ones of ``pairs`` (a < b) that were not compared before."""
        nonlocal compared
        likely = _similar(pairs, registers, "registers", _agreement, similarity - MARGIN)
        if compared is not None:
            likely = likely.join(compared, ["a", "b"], "left_anti")
        likely, _ = stored(likely, 20_000)
        compared = likely if compared is None else compared.union(likely)
        nodes = likely.select(F.explode(F.array("a", "b")).alias("node"))
        return stored(_similar(likely, among(sets, nodes), "shingles", _jaccard, similarity))[0]

    ranked = entries.join(company, "node")
    leaders = ranked.groupBy("key").agg(F.max(F.struct("company", "node")).getField("node").alias("b"))
    pairs = entries.join(leaders, "key").filter("node != b").select(
        F.least("node", "b").alias("a"), F.greatest("node", "b").alias("b")).distinct()
    links = verified(pairs.coalesce(tasks))
    roots = components(links)
    turn, joined = 0, True
    while joined:
        turn += 1
        rooted = entries.join(roots, "node", "left").select(
            "key", "node", F.coalesce("root", "node").alias("root"), F.xxhash64("node", F.lit(turn)).alias("draw")).coalesce(tasks)
        # In a bucket, one member stands for all that are joined already.
        apart = rooted.groupBy("key", "root").agg(F.max(F.struct("draw", "node")).alias("one")).select(
            "key", "root", "one.*")
        drawn = apart.groupBy("key", F.pmod("draw", F.lit(LEADERS)).alias("seat")).agg(
            F.max(F.struct("draw", "node", "root")).alias("leader"))
        pairs = apart.join(drawn, "key").filter("root != leader.root").select(
            F.least("node", "leader.node").alias("a"), F.greatest("node", "leader.node").alias("b")).distinct()
        more = verified(pairs.coalesce(tasks))
        joined = not more.isEmpty()
        if joined:
            links = links.union(more)
            removed(roots)
            roots = components(links)
    last = verified(_across(entries, roots, sets, similarity))
    if not last.isEmpty():
        roots = components(links.union(last))
    for step in (entries, registers, sets):
        removed(step)
    of_text = texts.select("first", "second", F.col("one.node").alias("node")).join(roots, "node", "left").select(
        "first", "second", F.coalesce("root", "node").alias("root"))
    return signed.select("node", "first", "second").join(of_text, ["first", "second"], "left").select("node", "root")


def near_duplicates(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every row; ``class_id`` is the smallest ``doc_id`` of its class.

    A class is what links of ``similarity`` or more join, directly or over others. Every row counts for itself, also if
    it repeats a ``doc_id`` or has none. Texts without words are alike to none: they keep their own id as class.
    """
    rows = _with_nodes(documents.select("doc_id", "text"))
    ids = rows.select("node", F.col("document.doc_id").cast("long").alias("doc_id"))
    classes = _classes(rows.select("node", "document.text"), similarity).join(ids, "node")
    least = classes.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return classes.join(least, "root", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def keep_one(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """One row of each class of ``documents``, that with the smallest ``doc_id``. Texts without words all stay."""
    rows = _with_nodes(documents)
    rank = F.struct(F.coalesce(F.col("document.doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), "node")
    classes = _classes(rows.select("node", "document.text"), similarity).filter("root is not null")
    ranked = classes.join(rows.select("node", rank.alias("rank")), "node")
    kept = ranked.groupBy("root").agg(F.min("rank").getField("node").alias("node")).select("node")
    others = classes.select("node").join(kept, "node", "left_anti")
    return rows.join(others, "node", "left_anti").select("document.*")
