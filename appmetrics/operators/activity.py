"""Sessions rebuilt from the gaps in a device's activity, whatever session ids it reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.functions.text import device_or_empty

COUNTS = ("launches", "page_views", "events", "errors")


def _activities(feed: DataFrame, app_keys: DataFrame, key: str, start: str, kind: str, end: str | None = None) -> DataFrame:
    return feed.join(app_keys.select(F.col("productkey").alias(key), "product_id"), key).select(
        "product_id", device_or_empty("deviceid").alias("deviceid"), F.col(start).alias("start"),
        (F.greatest(start, end) if end else F.col(start)).alias("end"),
        *[F.lit(int(c == kind)).cast("bigint").alias(c) for c in COUNTS])


def _merged(spans: DataFrame, scope: list[str], gap_seconds: int) -> DataFrame:
    """Spans of each ``scope`` joined where the next starts at most ``gap_seconds`` after all earlier ones ended."""
    ordered = Window.partitionBy(*scope).orderBy("start")
    latest = F.max("end").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("start") > F.col("latest") + F.expr(f"INTERVAL {int(gap_seconds)} SECONDS"), F.lit(True))
    numbered = spans.withColumn("latest", latest).withColumn("opens", apart.cast("int")).withColumn(
        "number", F.sum("opens").over(ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy(*scope, "number").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *[F.sum(c).alias(c) for c in COUNTS]).drop("number")


def device_sessions(launches: DataFrame, page_views: DataFrame, events: DataFrame, errors: DataFrame, app_keys: DataFrame,
                    gap_seconds: int = 30) -> DataFrame:
    """One row per session of an app on a device: start, end and activities of each feed.

    Activities are joined within each hour first. What is left of an hour lies more than a gap apart, so even a device
    id that very many devices share has few spans when hours are joined to sessions.
    """
    spans = (_activities(launches, app_keys, "productkey", "date", "launches")
             .unionByName(_activities(page_views, app_keys, "appkey", "start_millis", "page_views", "end_millis"))
             .unionByName(_activities(events, app_keys, "productkey", "clientdate", "events"))
             .unionByName(_activities(errors, app_keys, "appkey", "time", "errors")))
    hours = spans.withColumn("day", F.to_date("start")).withColumn("hour", F.hour("start"))
    device = ["product_id", "deviceid"]
    return _merged(_merged(hours, [*device, "day", "hour"], gap_seconds), device, gap_seconds).select(
        *device, F.col("start").alias("session_start"), F.col("end").alias("session_end"), *COUNTS)
