"""Usage alerts: days on which an app's launches deviate from their trailing mean."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def app_daily_launches(launches: DataFrame, app_keys: DataFrame, products: DataFrame) -> DataFrame:
    """Launch rows per active app and event date."""
    apps = products.filter(F.col("active") == 1).select(F.col("id").alias("product_id"))
    k = F.broadcast(app_keys.select("productkey", "product_id").join(apps, "product_id", "inner"))
    return (launches.join(k, "productkey", "inner")
            .groupBy("product_id", F.to_date("date").alias("date"))
            .agg(F.count(F.lit(1)).alias("actual")))


def usage_alerts(launches: DataFrame, app_keys: DataFrame, products: DataFrame,
                 window_days: int = 7, threshold: float = 0.5, spread: float = 4.0) -> DataFrame:
    """Days where launches differ from the mean of the previous ``window_days``
    days (idle days count as 0) by more than ``threshold`` as a fraction, and by
    more than ``spread`` standard deviations of a random count of that size.

    The second test keeps apps with few launches a day quiet, whose counts vary
    by half without any cause. Counts below one a day are taken to vary like one.

    Only days with a full trailing window and a positive expectation are
    judged.  Columns: product_id, date, actual, expected, deviation.
    """
    daily = app_daily_launches(launches, app_keys, products)
    first = daily.groupBy("product_id").agg(F.min("date").alias("lo"))
    hi = daily.select(F.max("date")).scalar()
    spine = first.select("product_id", "lo", F.explode(F.sequence("lo", hi)).alias("date"))
    rows = spine.join(daily, ["product_id", "date"], "left").withColumn("actual", F.coalesce("actual", F.lit(0)))
    w = Window.partitionBy("product_id").orderBy("date").rowsBetween(-window_days, -1)
    rows = rows.withColumn("expected", F.sum("actual").over(w) / F.lit(float(window_days)))
    rows = rows.filter(F.col("date") >= F.date_add("lo", window_days)).filter(F.col("expected") > 0)
    rows = rows.withColumn("deviation", (F.col("actual") - F.col("expected")) / F.col("expected"))
    usual = F.sqrt(F.greatest("expected", F.lit(1.0)) * (1 + 1 / window_days))
    unusual = F.abs(F.col("actual") - F.col("expected")) > spread * usual
    return rows.filter((F.abs("deviation") > threshold) & unusual).select(
        "product_id", "date", F.col("actual").cast("bigint").alias("actual"),
        F.col("expected").cast("double").alias("expected"), F.col("deviation").cast("double").alias("deviation"))
