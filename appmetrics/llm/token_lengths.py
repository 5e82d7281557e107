"""Exact token counts of a corpus for every context limit.

Documents are counted by their encoded length. This histogram is small, and its suffix sums answer what a
corpus holds in total, its quantiles, and how many tokens are left when documents are truncated at any limit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.llm.encoding import ENCODED, encoder, slices
from appmetrics.llm.storage import written

#: Lengths whose sums are taken together; bounds the rows of a window.
BIN = 4096


def _count(content: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, documents = encoder(content), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(batch, most=ENCODED):
                found = np.bincount(np.diff(words.encode(part["text"])[1]), minlength=len(documents))
                found[:len(documents)] += documents
                documents = found
        lengths = np.flatnonzero(documents)
        yield pa.RecordBatch.from_pydict({"n_tokens": lengths, "documents": documents[lengths]})
    return count


def length_histogram(documents: DataFrame, tokenizer: str) -> DataFrame:
    """(n_tokens, documents) over all texts, null ones as empty; ``tokenizer`` is the JSON of a tokenizer file."""
    return documents.select("text").mapInArrow(_count(tokenizer), "n_tokens long, documents long").groupBy(
        "n_tokens").agg(F.sum("documents").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """One row per length that occurs, read as a context limit.

    ``documents`` have just this length and ``longer`` are above it. ``tokens_within`` are those of documents that fit
    whole. ``tokens_truncated`` is the total once every document is cut at this length. ``quantile`` is the
    share of documents that fit. The last row holds the corpus's totals. An empty table gives no rows.
    """
    binned = written(histogram).withColumn("_bin", F.floor(F.col("n_tokens") / BIN))
    bins = binned.groupBy("_bin").agg(F.sum("documents").alias("_d"),
                                      F.sum(F.col("documents") * F.col("n_tokens")).alias("_t"))
    later = Window.orderBy(F.desc("_bin")).rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    bins = bins.select("_bin", *[F.coalesce(F.sum(c).over(later), F.lit(0)).alias(f"{c}_later") for c in ("_d", "_t")],
                       F.sum("_d").over(every).alias("_all"), F.sum("_t").over(every).alias("_tokens"))
    here = Window.partitionBy("_bin").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    longer = F.coalesce(F.sum("documents").over(here), F.lit(0)) + F.col("_d_later")
    above = F.coalesce(F.sum(F.col("documents") * F.col("n_tokens")).over(here), F.lit(0)) + F.col("_t_later")
    return (binned.join(bins, "_bin").withColumns({"longer": longer, "_above": above})
            .select("n_tokens", "documents", "longer", (F.col("_tokens") - F.col("_above")).alias("tokens_within"),
                    (F.col("_tokens") - F.col("_above") + F.col("longer") * F.col("n_tokens")).alias("tokens_truncated"),
                    (1 - F.col("longer") / F.col("_all")).alias("quantile")))
