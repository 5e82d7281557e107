"""Mixing of sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the mix over its share of the
corpus. Each document is repeated a Poisson number of times with that mean, by inverting the distribution
at a number in [0, 1) that a seeded hash of the document gives. So documents are decided one by one,
without a count to reach, and a rerun repeats the same ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sources whose rates are looked up in a small table; more are joined by a shuffle.
BROADCAST_SOURCES = 10_000


def uniform(*columns, seed: int):
    """A number in [0, 1) with 53 random bits from a hash of the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) * F.lit(2.0 ** -53)


def tempered_rates(documents: DataFrame, source: str, exponent: float, size: float = 1.0,
                   highest: float | None = None) -> DataFrame:
    """(source, rate, short) for weights in proportion to each source's bytes to the power ``exponent``.

    1 keeps the corpus as it is and 0 gives all sources equal parts. ``size`` is the mix's size over the
    corpus's. With ``highest``, no source is repeated more often on average. What such a source lacks goes to the others
    by their weights, so the mix keeps its size unless all are at the limit. ``short`` marks sources at the limit.
    """
    sizes = documents.groupBy(F.col(source).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("double").alias("bytes"))
    sizes = sizes.withColumn("weight", F.pow("bytes", F.lit(exponent)))
    total = sizes.agg(F.sum("bytes").alias("bytes"), F.sum("weight").alias("weight")).first()
    wanted = size * (total.bytes or 1)
    scale = wanted / (total.weight or 1)
    rate = lambda scale: F.col("weight") / F.col("bytes") * F.lit(scale)
    if highest is None:
        return sizes.select("source", rate(scale).alias("rate"), F.lit(False).alias("short"))
    # Each step raises the scale, so a source at the limit stays there.
    limited = -1
    while True:
        short = rate(scale) > highest
        now = sizes.agg(F.count_if(short).alias("n"), F.sum(F.when(short, F.col("bytes"))).alias("bytes"),
                        F.sum(F.when(~short, F.col("weight"))).alias("weight")).first()
        if now.n == limited or not now.weight:
            return sizes.select("source", F.least(rate(scale), F.lit(float(highest))).alias("rate"), short.alias("short"))
        limited, scale = now.n, max(scale, (wanted - highest * (now.bytes or 0)) / now.weight)


def replicate(documents: DataFrame, rates: DataFrame, source: str = "source", seed: int = 17) -> DataFrame:
    """Repeat documents by their source's rate, in random order over the whole result.

    Adds ``rate``, ``copy`` (from 1) and ``position``, a random number that the rows are sorted by. A null source is
    a source too. Sources without a rate, or with a rate that is null, 0 or below, are left out. Equal rows
    without an id are repeated alike. Columns named like a new one are replaced.
    """
    few = rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES
    # Rates above 500 are summed from several draws, as exp(-rate) would vanish.
    draws = F.greatest(F.lit(1), F.ceil(F.col("rate") / 500))
    rates = rates.select(F.col("source").alias("_source"), F.col("rate").cast("double")).filter("rate > 0").withColumns(
        {"_draws": draws, "_mean": F.col("rate") / draws})
    documents = documents.drop("rate", "copy", "position")
    ids = [c for c in ("doc_id", "text") if c in documents.columns]
    joined = documents.withColumn("_key", F.xxhash64(*ids)).join(
        F.broadcast(rates) if few else rates, F.col(source).eqNullSafe(F.col("_source")))
    # P(count <= k) - P(count <= k - 1) is the mean to the power k over k!, times exp(-mean).
    steps = (F.col("_mean") + 12 * F.sqrt("_mean") + 24).cast("int")
    terms = F.transform(F.sequence(F.lit(1), steps), lambda k: F.col("_mean") / k)

    def drawn(draw):
        u = uniform(F.col("_key"), draw, seed=seed)
        start = F.struct(F.exp(-F.col("_mean")).alias("term"), F.exp(-F.col("_mean")).alias("total"),
                         F.lit(0).alias("count"))

        def step(state, ratio):
            term = state["term"] * ratio
            return F.struct(term.alias("term"), (state["total"] + term).alias("total"),
                            (state["count"] + (state["total"] <= u).cast("int")).alias("count"))
        return F.aggregate(terms, start, step, lambda state: state["count"])
    count = F.aggregate(F.sequence(F.lit(1).cast("long"), F.col("_draws")), F.lit(0), lambda n, k: n + drawn(k))
    repeated = joined.withColumn("_count", count).filter("_count > 0").withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.col("_count"))))
    return (repeated.withColumn("position", uniform(F.col("_key"), F.col("copy"), seed=seed + 1))
            .drop("_source", "_draws", "_mean", "_count", "_key").orderBy("position", "copy"))
