"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.llm.storage import removed, stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); ``root`` is the smallest node of its component.

    Each node takes the smallest root among its neighbours' and then that root's own root, so long chains shorten
    by half in a step. Each step is written to the shared checkpoint folder.
    """
    both, tasks = stored(links.select("a", "b").union(links.select("b", "a")).distinct())
    roots, _ = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    step = 0
    while True:
        step += 1
        of_neighbour = both.join(roots, F.col("b") == F.col("node")).coalesce(tasks).groupBy("a").agg(
            F.min("root").alias("near"))
        nearer = roots.join(of_neighbour, F.col("node") == F.col("a")).select(
            "node", "root", F.least("root", "near").alias("next")).coalesce(tasks)
        if step > 2:  # most components are stars and end before this pays
            above = roots.select(F.col("node").alias("next"), F.col("root").alias("top"))
            nearer = nearer.join(above, "next").select("node", "root", F.least("next", "top").alias("next"))
        moved, _ = stored(nearer)
        removed(roots)
        roots = moved.select("node", F.col("next").alias("root"))
        if moved.filter("root != next").isEmpty():
            removed(both)
            return roots
