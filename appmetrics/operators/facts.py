"""Fact loads: launches, page views, error reports and custom events.

Each load resolves a collapsed feed against the catalogue (a checked broadcast)
and against the set of (app key, version) pairs ever seen in launches.  All
joins are inner, so a row that does not resolve is left out; for launches the
left-out rows are kept apart with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from appmetrics.functions.text import device_or_empty, norm, strip_trailing, unknown_if_blank
from appmetrics.operators.catalogue import active, resolvable

# Launch attributes that must be present for a launch to load, in check order.
REQUIRED_LAUNCH_ATTRIBUTES = ("osversion", "devicename", "resolution", "language",
                              "service_supplier", "network", "country")

# Reasons a launch is rejected, in the order they are tested.
REJECT_REASONS = ("unknown_key", "inactive", "catalogue_gap", "no_version", "missing_attribute")

LAUNCH_FACT_COLUMNS = ("id", "event_time", "date", "hour", "product_id", "channel_id", "version",
                       "deviceid", "osversion", "devicename", "resolution", "language",
                       "service_supplier", "network", "country", "region", "city",
                       "isnew", "isnew_channel")


def classify_launches(launches: DataFrame, keys: DataFrame) -> DataFrame:
    """Launches joined to their key, with ``reject_reason`` NULL for rows that load."""
    k = keys.withColumn("key_found", F.lit(True))
    j = launches.join(k, "productkey", "left")
    is_active = F.coalesce((F.col("product_active") == 1) & (F.col("channel_active") == 1), F.lit(False))
    has_catalogue = F.coalesce(F.col("has_category") & F.col("has_platform"), F.lit(False))
    missing_attr = F.lit(False)
    for a in REQUIRED_LAUNCH_ATTRIBUTES:
        missing_attr = missing_attr | F.col(a).isNull()
    reason = (F.when(F.col("key_found").isNull(), F.lit("unknown_key"))
              .when(~is_active, F.lit("inactive"))
              .when(~has_catalogue, F.lit("catalogue_gap"))
              .when(F.col("version").isNull(), F.lit("no_version"))
              .when(missing_attr, F.lit("missing_attribute")))
    return j.withColumn("reject_reason", reason)


def rejected_launches(classified: DataFrame) -> DataFrame:
    """Quarantine rows: (id, reason) for every launch the fact load drops."""
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "id", F.col("reject_reason").alias("reason"))


def shape_launch_facts(classified: DataFrame) -> DataFrame:
    """Kept launches with normalised attributes, before new-user flags."""
    kept = classified.filter(F.col("reject_reason").isNull())
    return kept.select(
        "id",
        F.col("date").alias("event_time"),
        F.to_date("date").alias("date"),
        F.hour("date").alias("hour"),
        "product_id", "channel_id",
        strip_trailing("version").alias("version"),
        device_or_empty("deviceid").alias("deviceid"),
        *[norm(a).alias(a) for a in REQUIRED_LAUNCH_ATTRIBUTES],
        norm(unknown_if_blank("region")).alias("region"),
        norm(unknown_if_blank("city")).alias("city"),
    )


def flag_new_users(facts: DataFrame) -> DataFrame:
    """Set ``isnew`` on the first launch per (app, device) and ``isnew_channel``
    on the first per (app, channel, device).

    A device's first launch of an app is also its first on that channel, so
    one aggregate finds both. The join is on the unique ``id``, so it is free
    of device skew."""
    firsts = facts.groupBy("product_id", "channel_id", "deviceid").agg(F.min(F.struct("date", "id")).alias("first"))
    of_app = F.min("first").over(Window.partitionBy("product_id", "deviceid"))
    flags = firsts.withColumn("of_app", of_app).select(
        F.col("first.id").alias("id"), (F.col("first") == F.col("of_app")).cast("int").alias("isnew"),
        F.lit(1).alias("isnew_channel"))
    return facts.join(flags, "id", "left").fillna(0, ["isnew", "isnew_channel"])


def launch_facts(launches: DataFrame, keys: DataFrame) -> DataFrame:
    """Resolved, active launches with normalised attributes and new-user flags."""
    return flag_new_users(shape_launch_facts(classify_launches(launches, keys))).select(*LAUNCH_FACT_COLUMNS)


def launch_versions(launches: DataFrame) -> DataFrame:
    """Distinct (productkey, normalised version) pairs over all launch rows."""
    return (launches.filter(F.col("version").isNotNull())
            .select("productkey", norm("version").alias("version_key")).distinct())


def launch_members(launches: DataFrame, column: str) -> DataFrame:
    """Distinct normalised values of a launch attribute (NULL makes no member)."""
    return launches.filter(F.col(column).isNotNull()).select(norm(column).alias("member")).distinct()


def page_view_facts(page_views: DataFrame, launches: DataFrame | None, keys: DataFrame,
                    versions: DataFrame | None = None) -> DataFrame:
    """Page views resolved to app, channel and version; active flags are ignored.

    The (app key, version) pairs come from ``launches``, or from ``versions``
    (the output of :func:`launch_versions`) when a caller keeps them as state.
    """
    k = resolvable(keys).select(F.col("productkey").alias("appkey"), "product_id", "channel_id")
    pv = page_views.join(k, "appkey", "inner").withColumn("version_key", norm("version"))
    versions = (versions if versions is not None else launch_versions(launches)).withColumnRenamed(
        "productkey", "appkey")
    pv = pv.join(versions, ["appkey", "version_key"], "left_semi")
    return pv.select(
        "id", "session_id", "product_id", "channel_id", strip_trailing("version").alias("version"),
        F.col("activities").alias("page"), F.to_date("start_millis").alias("date"),
        "start_millis", "end_millis", "duration")


def error_facts(errors: DataFrame, launches: DataFrame, keys: DataFrame, keep_device: bool = False) -> DataFrame:
    """Active error reports whose version, OS and device name were seen in launches.

    With ``keep_device`` the reporting ``deviceid`` ('' if NULL), ``appkey`` and ``session_id`` are carried along.
    """
    k = active(keys).select(F.col("productkey").alias("appkey"), "product_id", "channel_id")
    e = (errors.join(k, "appkey", "inner")
         .withColumn("version_key", norm("version"))
         .withColumn("os_key", norm("os_version"))
         .withColumn("device_key", norm("device")))
    versions = launch_versions(launches).withColumnRenamed("productkey", "appkey")
    e = e.join(versions, ["appkey", "version_key"], "left_semi")
    e = e.join(launch_members(launches, "osversion").withColumnRenamed("member", "os_key"), "os_key", "left_semi")
    e = e.join(launch_members(launches, "devicename").withColumnRenamed("member", "device_key"), "device_key",
               "left_semi")
    cols = ["id", "product_id", "channel_id", strip_trailing("version").alias("version"),
            F.to_date("time").alias("date"), "time", F.col("activity").alias("page"), "title", "stacktrace",
            "isfix", F.col("os_key").alias("os_version"), F.col("device_key").alias("device")]
    if keep_device:
        cols += [device_or_empty("deviceid").alias("deviceid"), "appkey", "session_id"]
    return e.select(*cols)


def event_facts(events: DataFrame, launches: DataFrame, keys: DataFrame, definitions: DataFrame) -> DataFrame:
    """Active custom events of declared types whose declaration belongs to the key's app."""
    k = active(keys).select("productkey", "product_id", "channel_id")
    d = definitions.select("event_id", F.col("product_id").alias("def_product_id"))
    ev = events.join(k, "productkey", "inner").withColumn("version_key", norm("version"))
    ev = ev.join(launch_versions(launches), ["productkey", "version_key"], "left_semi")
    ev = ev.join(d, "event_id", "inner").filter(F.col("def_product_id") == F.col("product_id"))
    return ev.select(
        "id", "product_id", "channel_id", strip_trailing("version").alias("version"), "event_id",
        F.to_date("clientdate").alias("date"), "clientdate", device_or_empty("deviceid").alias("deviceid"),
        "num", "label", "attachment")
