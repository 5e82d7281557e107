"""The trie of conversation prefixes, with totals for every node.

Conversations that begin with the same turns share the nodes of these turns. Turns are reduced to ids (128 bits of hash)
where they are read, and equal conversations to one sequence of ids with a count. Then:

1. *Shard.* The distinct sequences are dealt out by ranges of their order and sorted.
2. *Aggregate.* A task takes them in blocks, as matrices of turn ids padded to the block's greatest depth. A column in which a row
   differs from the row above it starts a node there and in all columns after it. So the change masks, accumulated
   with OR, mark where nodes start, and ``reduceat`` over these starts sums up each depth.
3. *Recombine.* A node may go on in the next block or shard. Such open nodes are few: those on the path of a block's
   first or last row. Their parts are added up, less what the first row of a shard counted anew though the shard before
   held it already.

Totals over subtrees need no walk over the trie. Each row brings what its own path adds to it, summed from the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.llm.storage import written
from appmetrics.llm.words import BASE, mix

#: Cells of a block's matrix; a single longer conversation has a block of its own.
CELLS = 1 << 20
#: Ids of equal conversations are joined for so wide a range of ids at a time.
ID_RANGE = 4096
TURN = "struct<a: long, b: long, words: long>"
SEQUENCE = f"turns array<{TURN}>, members long, least long, ends string"
TOTALS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = ("a long, b long, depth long, least long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends string, "
        "parent_a long, parent_b long, parent_least long, open boolean, parent_open boolean")
PART = f"{NODE}, shard int, first array<{TURN}>, last array<{TURN}>"
EMPTY = hashlib.sha256(b"").hexdigest()


def turn_sequences(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, turns) with the ids and word counts of each conversation's turns, in order."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    of_turn = F.struct(F.xxhash64(F.lit(1), role, text).bitwiseAND((1 << 63) - 1).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
                       F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"))
    rows = turns.select("conv_id", F.struct(F.col("turn").cast("long").alias("turn"), of_turn.alias("of_turn")).alias("entry"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id", F.lit(None).cast(rows.schema["entry"].dataType).alias("entry")))
    return rows.filter("conv_id is not null").groupBy("conv_id").agg(
        F.transform(F.sort_array(F.collect_list("entry")), lambda x: x["of_turn"]).alias("turns"))


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per sequence, from rows sorted by sequence and range of ids."""
    key, done = None, []

    def closed() -> pa.RecordBatch:
        turns, members, least, digests = zip(*done)
        return pa.RecordBatch.from_arrays([pa.concat_arrays(turns), pa.array(members), pa.array(least),
                                           pa.array([d.hexdigest() for d in digests])], ["turns", "members", "least", "ends"])

    for batch in batches:
        columns = [batch[c].to_pylist() for c in ("x", "y", "ids", "members", "least")]
        for k, (x, y, ids, members, least) in enumerate(zip(*columns)):
            if (x, y) == key:
                done[-1][3].update(b"," + ids.encode())
                done[-1][1] += members
            else:
                key = x, y
                done.append([batch["turns"].slice(k, 1), members, least, hashlib.sha256(ids.encode())])
        if len(done) > 1:
            last = done.pop()
            yield closed()
            done = [last]
    if done:
        yield closed()


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Each sequence of ``turn_sequences`` once, with its number of conversations, their least id and a digest of all ids.

    Ids are first joined in ranges, so a sequence that very many conversations share is gathered by many tasks. Only its
    digest, which has to run over all ids in order, is the work of one, and holds a range at a time.
    """
    keyed = conversations.withColumns({"x": F.xxhash64(F.lit(1), "turns"), "y": F.xxhash64(F.lit(2), "turns")})
    ranges = keyed.groupBy("x", "y", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"), F.count(F.lit(1)).alias("members"),
        F.min("conv_id").alias("least"), F.first("turns").alias("turns"))
    return ranges.repartition("x", "y").sortWithinPartitions("x", "y", "range").mapInArrow(_members, SEQUENCE)


def _padded(rows: list[np.ndarray], fill: int) -> np.ndarray:
    lengths = np.array([len(r) for r in rows])
    out = np.full((len(rows), lengths.max(initial=0)), fill, np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate(rows)
    return out


def _path(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of every row's first 0, 1, 2 ... turns, which name its nodes."""
    x, y = (np.zeros((len(a), a.shape[1] + 1), np.uint64) for _ in range(2))
    for k in range(a.shape[1]):
        x[:, k + 1] = mix(x[:, k] * BASE + a[:, k].astype(np.uint64) + np.uint64(1))
        y[:, k + 1] = mix(y[:, k] + b[:, k].astype(np.uint64) * BASE + np.uint64(k + 1))
    return x.view(np.int64), y.view(np.int64)


def _from_end(words: np.ndarray) -> np.ndarray:
    """Words from depth 0, 1, 2 ... to a row's end; two more columns than turns, as the root has no text."""
    sums = np.zeros((len(words), words.shape[1] + 2), np.int64)
    sums[:, 1:-1] = np.cumsum(words[:, ::-1], axis=1)[:, ::-1]
    sums[:, 0] = sums[:, 1]
    return sums


def block_nodes(rows: list[dict], before: dict | None) -> Iterator[pa.RecordBatch]:
    """The nodes of sorted, distinct sequences, by depth; ``before`` is the sequence ahead of the first, if known."""
    above = [before] if before else []
    a, b = (_padded([r[c] for r in above + rows], -1) for c in "ab")
    order = np.lexsort([np.zeros(len(a)), *(column for both in zip(b.T[::-1], a.T[::-1]) for column in both)])
    a, b = a[order], b[order]
    lengths = np.array([len(r["a"]) for r in above + rows])[order]
    inside = np.arange(a.shape[1]) < lengths[:, None]
    starts = np.ones_like(inside)
    starts[1:] = np.logical_or.accumulate((a[1:] != a[:-1]) | (b[1:] != b[:-1]), axis=1)
    starts &= inside
    shared = lengths - starts.sum(axis=1)  # depth up to which a row has the nodes of the row above
    shared[0] = -1
    grown = np.append(False, shared[1:] == lengths[:-1])  # the row above was a leaf until this one
    skip = len(above)
    a, b, lengths, starts, shared, grown = (x[skip:] for x in (a, b, lengths, starts, shared, grown))
    rows = [rows[k - skip] for k in order[skip:]]
    members, least = (np.array([r[c] for r in rows], np.int64) for c in ("members", "least"))
    ends = np.array([r["ends"] for r in rows], object)
    left = _from_end(_padded([r["words"] for r in rows], 0))
    left = np.pad(left, ((0, 0), (0, a.shape[1] + 2 - left.shape[1])))
    x, y = _path(a, b)
    new_left = left[np.arange(len(rows)), shared + 1]
    parent = parent_least = parent_open = None
    for depth in range(int(lengths.max()) + 1):
        here = np.flatnonzero(lengths >= depth)
        opens = starts[here, depth - 1].copy() if depth else np.zeros(len(here), bool)
        opens[0] = True
        first = np.flatnonzero(opens)
        add = lambda values: np.add.reduceat(values.astype(np.int64), first)
        at, up_to = here[first], shared[here]
        last = np.append(here[first[1:] - 1], here[-1])
        node = np.zeros(len(rows), np.int64)
        node[here] = np.cumsum(opens) - 1
        is_open = (at == 0) | (last == len(rows) - 1)
        own_least = np.minimum.reduceat(least[here], first)
        of = parent[at] if depth else np.zeros(len(at), np.int64)
        yield pa.RecordBatch.from_pydict({
            "a": x[at, depth], "b": y[at, depth], "depth": np.full(len(at), depth), "least": own_least,
            "n_convs": add(members[here]), "n_children": add((up_to <= depth) & (lengths[here] > depth)),
            "n_leaves": add(1 - (grown[here] & (depth <= up_to))),
            "saved_tokens": add(members[here] * left[here, depth] - np.where(up_to < depth, left[here, depth], new_left[here])),
            "ends": pa.array(np.where(lengths[at] == depth, ends[at], None), pa.string()),
            "parent_a": pa.array(x[at, depth - 1] if depth else [None]), "parent_b": pa.array(y[at, depth - 1] if depth else [None]),
            "parent_least": pa.array(parent_least[of] if depth else [None]),
            "open": is_open, "parent_open": parent_open[of] if depth else np.zeros(len(at), bool)})
        parent, parent_least, parent_open = node, own_least, is_open


def _nodes(schema: pa.Schema):
    def whole(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([batch[f.name].cast(f.type) if f.name in batch.schema.names else pa.nulls(
            batch.num_rows, f.type) for f in schema], schema=schema)

    def listed(row: dict) -> list[dict]:
        return [dict(zip(("a", "b", "words"), turn)) for turn in zip(*(row[c].tolist() for c in ("a", "b", "words")))]

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, deepest, before, first = [], 0, None, None
        for batch in batches:
            offsets, turns = np.asarray(batch["turns"].offsets), batch["turns"].values
            fields = {c: np.asarray(turns.field(c)) for c in ("a", "b", "words")}
            for k, (members, least, ends) in enumerate(zip(*(batch[c].to_pylist() for c in ("members", "least", "ends")))):
                row = {c: x[offsets[k]:offsets[k + 1]] for c, x in fields.items()} | {
                    "members": members, "least": least, "ends": ends}
                first = first or row
                if rows and (len(rows) + 2) * max(deepest, len(row["a"])) > CELLS:
                    yield from map(whole, block_nodes(rows, before))
                    rows, deepest, before = [], 0, rows[-1]
                rows.append(row)
                deepest = max(deepest, len(row["a"]))
        if rows:
            yield from map(whole, block_nodes(rows, before))
            yield pa.RecordBatch.from_pylist([{"shard": TaskContext.get().partitionId(), "first": listed(first),
                                               "last": listed(rows[-1])}], schema)
    return nodes


def _counted_twice(schema: pa.Schema):
    """What to add to the nodes that a shard's first sequence shares with the last one of the shard before."""
    def corrections(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for before, first in zip(batch["before"].to_pylist(), batch["first"].to_pylist()):
                shared = 0
                while shared < min(len(before), len(first)) and before[shared] == first[shared]:
                    shared += 1
                ids = [np.array([[turn[c] for turn in first[:shared]]], np.int64) for c in "ab"]
                x, y = _path(*ids)
                left = _from_end(np.array([[turn["words"] for turn in first]], np.int64))[0]
                depth = np.arange(shared + 1)
                yield pa.RecordBatch.from_pydict({
                    "a": x[0], "b": y[0], "depth": depth, "n_convs": np.zeros_like(depth), "n_children": -(depth < shared).astype(np.int64),
                    "n_leaves": np.full_like(depth, -(shared == len(before))),
                    "saved_tokens": left[:shared + 1] - left[shared + 1]}, schema)
    return corrections


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the root without turns (depth 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may name more ids, for those without any
    turn. Turns go by ``turn``, null first; turns of equal number go by a hash of their content. A null role or text is
    an empty one. Rows without ``conv_id`` belong to no conversation and are left out. Repeated rows are turns of their own.
    Other columns are ignored. Without conversations there are no rows. The ids of a conversation's turns must fit into a task's memory, its texts needn't.

    ``conv_id`` is a node's smallest member, that is conversation which starts with its turns, and ``parent_conv_id`` that of the
    node above. ``n_convs`` counts the members, ``n_children`` the nodes below it and ``n_leaves`` the childless nodes of its subtree, itself included.
    ``saved_tokens`` are the words that needn't be processed again if a shared prefix is processed once: summed over the
    subtree, the words of a node's last turn for each member but one. ``ends_sha256`` digests the ascending ids of the
    conversations that end at the node, joined by commas.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    sequences = distinct_sequences(turn_sequences(turns, conversations))
    shards = int(sequences.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = to_arrow_schema(StructType.fromDDL(PART))
    parts = written(sequences.repartitionByRange(shards, "turns").sortWithinPartitions("turns").mapInArrow(_nodes(part), PART))
    nodes, edges = parts.filter("shard is null"), parts.filter("shard is not null")

    # One row per shard, so a single task orders them.
    neighbours = edges.select("first", F.lag("last").over(Window.orderBy("shard")).alias("before")).filter("before is not null")
    change = f"a long, b long, depth long, {', '.join(f'{c} long' for c in TOTALS)}"
    corrections = neighbours.mapInArrow(_counted_twice(to_arrow_schema(StructType.fromDDL(change))), change)
    joined = nodes.filter("open").unionByName(corrections, allowMissingColumns=True).groupBy("a", "b", "depth").agg(
        F.min("least").alias("least"), *[F.sum(c).alias(c) for c in TOTALS], F.max("ends").alias("ends"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"))
    joined = written(joined)

    above = joined.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("least").alias("parent_least"))
    closed = nodes.filter("not open")
    columns = ["least", "depth", "parent_least", *TOTALS, "ends"]
    below = closed.filter("parent_open").drop("parent_least").select("parent_a", "parent_b", "least", "depth", *TOTALS, "ends").unionByName(
        joined.select("parent_a", "parent_b", "least", "depth", *TOTALS, "ends"))
    return closed.filter("not parent_open").select(columns).unionByName(
        below.join(above, ["parent_a", "parent_b"], "left").select(columns)).select(
        F.col("least").alias("conv_id"), "depth", F.col("parent_least").alias("parent_conv_id"), *TOTALS,
        F.coalesce("ends", F.lit(EMPTY)).alias("ends_sha256"))
