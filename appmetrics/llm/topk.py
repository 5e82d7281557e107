"""Exact top-k search by inner product with MaxScore pruning.

Vectors are compared as integers: each component is ``floor(scale * x)``. Components play the part of a query's
terms. Candidates are dealt into shards; each shard knows every term's largest
possible contribution there. For each query the terms are split by these bounds. Those
with small bounds, which together cannot lift a candidate to the query's k-th best score, are non-essential. A
shard scores its candidates by the essential terms first and probes the rest only for candidates
whose score could still compete. The shards' best are merged at the end.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries and candidates that one task compares.
QUERY_BLOCK, SHARD_ROWS = 4096, 16384
#: Candidates scored at a time within a shard.
POSTINGS = 1024
RESULT = "query_id long, vec_id long, score long"


def _matrix(table: pa.Table, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors; missing components count as 0."""
    ids = np.asarray(table["vec_id"], dtype=np.int64)
    terms = table["terms"].combine_chunks()
    out = np.zeros((len(ids), width))
    lengths = np.asarray(terms.value_lengths()).astype(np.int64)
    at = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[np.repeat(np.arange(len(ids)), lengths), at] = np.asarray(terms.flatten())
    order = np.argsort(ids, kind="stable")
    return ids[order], out[order]


def best_matches(query_ids, queries, ids, vectors, k: int, essential: float = 0.5):
    """(query row, candidate row, score) of each query's ``k`` best, ties to the smaller id; ``ids`` ascend."""
    exact = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1]) < 2 ** 53
    if not exact:  # too large for a double: integer products, which numpy does without a fast kernel
        queries, vectors = queries.astype(np.int64), vectors.astype(np.int64)
    low, high = (vectors.min(0), vectors.max(0)) if len(vectors) else (0, 0)
    bounds = np.maximum(np.maximum(queries * low, queries * high), 0)
    order = np.argsort(bounds, axis=1)
    reach = np.cumsum(np.take_along_axis(bounds, order, 1), axis=1)
    best = np.full((len(queries), k), -1)
    scores = np.full((len(queries), k), np.iinfo(np.int64).min, dtype=np.int64)
    for start in range(0, len(ids), POSTINGS):
        block = vectors[start:start + POSTINGS]
        least = scores[:, -1]
        full = best[:, -1] >= 0
        # The terms of smallest bound that cannot reach a part of the k-th best score are probed last.
        late = (reach <= essential * np.maximum(least, 0)[:, None].astype(float)) & full[:, None]
        rest = np.where(late, np.take_along_axis(bounds, order, 1), 0).sum(1)
        mask = np.zeros(queries.shape, dtype=bool)
        np.put_along_axis(mask, order, late, 1)
        partial = np.where(mask, 0, queries) @ block.T
        open_ = (partial + rest[:, None] > np.where(full, least, 0)[:, None]) | ~full[:, None]
        open_ &= query_ids[:, None] != ids[None, start:start + POSTINGS]
        q, c = np.nonzero(open_)
        if not len(q):
            continue
        score = partial[q, c]
        for at in range(0, len(q), 1 << 17):  # probe the other terms
            part = slice(at, at + (1 << 17))
            score[part] += np.einsum("ij,ij->i", np.where(mask[q[part]], queries[q[part]], 0), block[c[part]])
        score = score.astype(np.int64)
        keep = (score > least[q]) | ~full[q]
        held_q, held_k = np.nonzero(best >= 0)
        all_q = np.concatenate([held_q, q[keep]])
        all_c = np.concatenate([best[held_q, held_k], c[keep] + start])
        all_s = np.concatenate([scores[held_q, held_k], score[keep]])
        ranked = np.lexsort((all_c, -all_s, all_q))
        all_q, all_c, all_s = all_q[ranked], all_c[ranked], all_s[ranked]
        first = np.searchsorted(all_q, all_q)
        rank = np.arange(len(all_q)) - first
        top = rank < k
        best[all_q[top], rank[top]], scores[all_q[top], rank[top]] = all_c[top], all_s[top]
    q, rank = np.nonzero(best >= 0)
    return q, best[q, rank], scores[q, rank]


def _search(k: int):
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        widths = [np.asarray(t["terms"].combine_chunks().value_lengths()).max(initial=0) for t in (queries, candidates)]
        query_ids, asked = _matrix(queries, max(widths))
        ids, vectors = _matrix(candidates, max(widths))
        q, c, score = best_matches(query_ids, asked, ids, vectors, k)
        return pa.table({"query_id": query_ids[q], "vec_id": ids[c], "score": score})
    return search


def top_k(vectors: DataFrame, is_query, k: int = 5, scale: int = 256, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """The ``k`` candidates of highest integer inner product for each query: query_id, rank, vec_id, score.

    ``is_query`` is a condition on the id. Candidates are all rows but the query's own; ties go to the smaller id. Vectors
    that are null or hold null, infinite or NaN components take no part, nor do rows without an id. Of two vectors of
    unlike length, the shorter is filled with zeros. An empty table gives an empty result.
    """
    x = F.col(vector_column)
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    terms = F.transform(x, lambda v: F.floor(v.cast("double") * scale).cast("double"))
    usable = vectors.filter(F.col(id_column).isNotNull() & x.isNotNull() & sound).select(
        F.col(id_column).cast("long").alias("vec_id"), terms.alias("terms"))
    asked = usable.filter(is_query(F.col("vec_id")))
    counts = usable.agg(F.count(F.lit(1)), F.count_if(is_query(F.col("vec_id")))).first()
    shards, blocks = max(1, math.ceil(counts[0] / SHARD_ROWS)), max(1, math.ceil(counts[1] / QUERY_BLOCK))
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    asked = asked.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"),
                         each(shards).alias("shard"))
    dealt = usable.select("*", each(blocks).alias("block"),
                          F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(shards)).cast("int").alias("shard"))
    found = asked.groupBy("block", "shard").cogroup(dealt.groupBy("block", "shard")).applyInArrow(_search(k), RESULT)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
