"""Which devices can be reached by push messages, and which are worth reaching."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REACHABLE = "deviceid != '' and pushid != ''"


def device_push_map(registrations: DataFrame) -> DataFrame:
    """Distinct (deviceid, pushid) pairs with first and last registration; rows that lack either are left out."""
    return registrations.filter(REACHABLE).groupBy("deviceid", "pushid").agg(
        F.min("insertdate").alias("first_seen"), F.max("insertdate").alias("last_seen"),
        F.count(F.lit(1)).alias("registrations"))


def reengagement_audience(launches: DataFrame, registrations: DataFrame, app_keys: DataFrame, as_of: str,
                          quiet_days: int = 30) -> DataFrame:
    """Devices that last launched an app more than ``quiet_days`` before ``as_of``, with the push id to reach them by.

    A push id belongs to the device that registered it last with the app, so no message reaches a device's former
    owner. Both choices are grouped maxima, which combine before the shuffle.
    """
    day = F.lit(as_of).cast("date")
    day_after = dt.datetime.fromisoformat(as_of).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1)
    known = registrations.filter(REACHABLE).filter(F.col("insertdate") < F.lit(day_after))
    known = known.join(app_keys.select(F.col("productkey").alias("appkey"), "product_id"), "appkey")
    owners = known.groupBy("product_id", "pushid").agg(F.max(F.struct("insertdate", "id", "deviceid")).alias("last"))
    current = owners.groupBy("product_id", F.col("last.deviceid").alias("deviceid")).agg(
        F.max(F.struct("last.insertdate", "last.id", "pushid")).getField("pushid").alias("pushid"))
    idle = (launches.filter(F.col("date") <= day).groupBy("product_id", "deviceid").agg(F.max("date").alias("last_date"))
            .withColumn("idle_days", F.date_diff(day, "last_date")).filter(F.col("idle_days") > quiet_days))
    return idle.join(current, ["product_id", "deviceid"]).select(
        "product_id", "deviceid", "pushid", "last_date", "idle_days")
