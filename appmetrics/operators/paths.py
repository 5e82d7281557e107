"""Navigation paths: page-to-page edges within sessions and their levels.

Views are ordered by (start time, id) within each (date, app key, version,
session).  Each view yields one edge to the next view's page, or to the exit
sentinel ``'-999'`` for the last view; ``jump`` is the view's 1-based position.
Edges are kept per date so a recomputed date replaces its edges, and summed
over dates on read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.functions.text import norm

EXIT_PAGE = "-999"
PRODUCT_SK = ["product_id", "channel_id", "version"]


def daily_transitions(page_facts: DataFrame) -> DataFrame:
    """Edge counts per (date, app key, version, from_page, to_page, jump)."""
    w = Window.partitionBy("date", *PRODUCT_SK, "session_id").orderBy("start_millis", "id")
    edges = (page_facts.withColumn("page", norm("page"))
             .select("date", *PRODUCT_SK,
                     F.col("page").alias("from_page"),
                     F.lead("page", 1, EXIT_PAGE).over(w).alias("to_page"),
                     F.row_number().over(w).alias("jump")))
    return edges.groupBy("date", *PRODUCT_SK, "from_page", "to_page", "jump").agg(
        F.count(F.lit(1)).alias("count"))


def page_transitions(daily: DataFrame) -> DataFrame:
    """Edge counts over all dates, from per-date edges."""
    return daily.groupBy(*PRODUCT_SK, "from_page", "to_page", "jump").agg(
        F.sum("count").cast("bigint").alias("count"))


def path_levels(transitions: DataFrame) -> DataFrame:
    """Per page pair: the earliest step it occurs at and its total count."""
    return transitions.groupBy(*PRODUCT_SK, "from_page", "to_page").agg(
        F.min("jump").alias("level"), F.sum("count").cast("bigint").alias("count"))
