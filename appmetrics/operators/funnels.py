"""Ordered conversion funnels over custom events.

A funnel is an ordered list of declared events of one app with a unit value.
A device reaches step 1 at its earliest step-1 event and step k at its earliest
step-k event at or after the time it reached step k-1.  Each step is one
grouped aggregate over the events of that step joined to the devices that
reached the previous step, so no per-device state is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.functions.text import device_or_empty


def resolve_events(custom_events: DataFrame, app_keys: DataFrame) -> DataFrame:
    """Custom events with their app: (product_id, deviceid, event_id, clientdate, num)."""
    k = F.broadcast(app_keys.select("productkey", "product_id"))
    return custom_events.join(k, "productkey", "inner").select(
        "product_id", device_or_empty("deviceid").alias("deviceid"), "event_id", "clientdate", "num")


def default_funnels(definitions: DataFrame, unit_value: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """One funnel per app over its active declared events in declaration order.

    Returns ``(funnels, steps)``: funnels is (funnel_id, product_id,
    unit_value); steps is (funnel_id, product_id, step, event_id).
    """
    w = Window.partitionBy("product_id").orderBy("create_date", "event_id")
    steps = (definitions.filter(F.col("active") == 1)
             .select(F.col("product_id").alias("funnel_id"), "product_id", "event_id",
                     F.row_number().over(w).alias("step")))
    funnels = steps.select("funnel_id", "product_id").distinct().withColumn("unit_value", F.lit(float(unit_value)))
    return funnels, steps


def event_funnels(events: DataFrame, funnels: DataFrame, steps: DataFrame) -> DataFrame:
    """Devices reaching each step, conversion from step 1, and value.

    ``value`` is the devices reaching the step times the funnel's unit value.
    Columns: funnel_id, product_id, step, event_id, devices, conversion, value.
    """
    depth = steps.agg(F.max("step")).first()[0] or 0
    # Events of funnel steps, read by every step below: materialised once so
    # the event scan and its deduplication are not repeated per step.
    tagged = events.join(F.broadcast(steps), ["product_id", "event_id"], "inner").checkpoint(eager=True)
    key = ["funnel_id", "product_id", "deviceid"]
    reached = (tagged.filter(F.col("step") == 1).groupBy(*key)
               .agg(F.min("clientdate").alias("reached_at")))
    counts = [reached.groupBy("funnel_id", "product_id").agg(F.count(F.lit(1)).alias("devices"))
              .withColumn("step", F.lit(1))]
    for k in range(2, depth + 1):
        cand = (tagged.filter(F.col("step") == k)
                .join(reached.withColumnRenamed("reached_at", "prev_at"), key, "inner")
                .filter(F.col("clientdate") >= F.col("prev_at")))
        # Written at each step, so that a step does not repeat all steps before it.
        reached = cand.groupBy(*key).agg(F.min("clientdate").alias("reached_at")).checkpoint(eager=True)
        counts.append(reached.groupBy("funnel_id", "product_id").agg(F.count(F.lit(1)).alias("devices"))
                      .withColumn("step", F.lit(k)))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    # Steps nobody reached still get a row with 0 devices.
    grid = steps.join(funnels, ["funnel_id", "product_id"], "inner")
    out = grid.join(out, ["funnel_id", "product_id", "step"], "left").withColumn(
        "devices", F.coalesce("devices", F.lit(0)).cast("bigint"))
    w = Window.partitionBy("funnel_id", "product_id")
    first = F.max(F.when(F.col("step") == 1, F.col("devices"))).over(w)
    return out.select(
        "funnel_id", "product_id", "step", "event_id", "devices",
        F.when(first > 0, F.col("devices") / first).cast("double").alias("conversion"),
        (F.col("devices") * F.col("unit_value")).cast("double").alias("value"))
