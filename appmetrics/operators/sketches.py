"""Approximate distinct devices with mergeable HLL sketches.

Per-(app, date) sketches are small, combine across days by union, and are
exact for small groups (the sketch keeps individual hashes until it grows).
At lg_k = 14 the relative standard error is below 1 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.functions.calendar import month_start

LG_K = 14


def daily_device_sketches(facts: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Binary HLL sketch of launching devices per (product_id, date)."""
    # Hashed, as the sketch would skip an empty id, which is a device like any other.
    device = F.when(F.col("deviceid").isNotNull(), F.xxhash64("deviceid"))
    return facts.groupBy("product_id", "date").agg(F.hll_sketch_agg(device, lg_k).alias("sketch"))


def approx_daily_active_users(sketches: DataFrame) -> DataFrame:
    return sketches.select("product_id", "date",
                           F.hll_sketch_estimate("sketch").cast("double").alias("startusers_estimate"))


def approx_monthly_active_users(sketches: DataFrame) -> DataFrame:
    """Monthly estimates from the union of the month's daily sketches."""
    return (sketches.groupBy("product_id", month_start("date").alias("month_start"))
            .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("activeusers_estimate")))
