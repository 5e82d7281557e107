"""Dimension maintenance.

Every dimension grows by :func:`extend_dimension`: the distinct normalised
members of a source that the current dimension lacks are appended, and existing
members keep their keys and attributes.  Keys come from a hash of the natural
key (:mod:`appmetrics.functions.keys`), so they are stable across reruns and
input growth.  The product and event dimensions also overwrite attributes in
place from the catalogue (type-1 refresh).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.functions.calendar import month_start, weekday_sunday0, week_of_year, week_start
from appmetrics.functions.keys import surrogate_key
from appmetrics.functions.text import fold_ascii, norm, strip_trailing, unknown_if_blank
from appmetrics.operators.catalogue import resolvable


def extend_dimension(current: DataFrame | None, members: DataFrame, natural_key: list[str]) -> DataFrame:
    """Append members of ``members`` whose natural key ``current`` lacks.

    ``members`` must already be distinct on ``natural_key`` and carry every
    column of the dimension.  With no current dimension the members are the
    dimension.
    """
    if current is None:
        return members
    new = members.join(current.select(*natural_key), natural_key, "left_anti")
    return current.unionByName(new.select(*current.columns))


def _single_member_dim(launches: DataFrame, column: str, namespace: str, current: DataFrame | None,
                       fold=norm) -> DataFrame:
    members = (launches.filter(F.col(column).isNotNull())
               .select(fold(column).alias(column)).distinct()
               .withColumn("sk", surrogate_key(column, namespace=namespace)))
    return extend_dimension(current, members, [column])


def dim_device_brand(launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct device names. Only A-Z are folded, so names that differ in other letters' case stay apart."""
    return _single_member_dim(launches, "devicename", "brand", current, fold_ascii)


def dim_os_version(launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _single_member_dim(launches, "osversion", "os", current)


def dim_language(launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _single_member_dim(launches, "language", "language", current)


def dim_resolution(launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _single_member_dim(launches, "resolution", "resolution", current)


def dim_network(launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    return _single_member_dim(launches, "network", "network", current)


def dim_location(launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct (country, region, city) after blank regions and cities become 'unknown'."""
    members = (launches.filter(F.col("country").isNotNull())
               .select(norm("country").alias("country"),
                       norm(unknown_if_blank("region")).alias("region"),
                       norm(unknown_if_blank("city")).alias("city"))
               .distinct()
               .withColumn("sk", surrogate_key("country", "region", "city", namespace="location")))
    return extend_dimension(current, members, ["country", "region", "city"])


def dim_carrier(carriers: DataFrame, launches: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """The carrier lookup plus every launch carrier code it lacks, named 'unknown'.

    Codes compare ignoring case and trailing blanks and are stored without
    trailing blanks.  Members already in ``current`` keep their names and keys.
    """
    def keyed(df: DataFrame) -> DataFrame:
        return df.withColumn("code_key", norm("mccmnc"))

    seeded = keyed(carriers.select(strip_trailing("mccmnc").alias("mccmnc"),
                                   F.col("devicesupplier_name").alias("name")))
    if current is not None:
        cur = keyed(current.select("mccmnc", "name", "sk"))
        seeded = seeded.join(cur.select("code_key"), "code_key", "left_anti")
        seeded = seeded.withColumn("sk", surrogate_key("code_key", namespace="carrier"))
        base = cur.unionByName(seeded.select(*cur.columns))
    else:
        base = seeded.withColumn("sk", surrogate_key("code_key", namespace="carrier"))
    seen = (launches.filter(F.col("service_supplier").isNotNull())
            .groupBy(norm("service_supplier").alias("code_key"))
            .agg(F.min(strip_trailing("service_supplier")).alias("mccmnc")))
    new = (seen.join(base.select("code_key"), "code_key", "left_anti")
           .select("mccmnc", F.lit("unknown").alias("name"), surrogate_key("code_key", namespace="carrier").alias("sk")))
    return base.select("mccmnc", "name", "sk").unionByName(new)


def dim_page(page_views: DataFrame, app_keys: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct (app, page) over page views whose key resolves to an app."""
    keys = F.broadcast(app_keys.select(F.col("productkey").alias("appkey"), "product_id"))
    members = (page_views.select("appkey", norm("activities").alias("page"))
               .distinct()
               .join(keys, "appkey", "inner")
               .select("product_id", "page").distinct()
               .withColumn("sk", surrogate_key("product_id", "page", namespace="page")))
    return extend_dimension(current, members, ["product_id", "page"])


def dim_error_title(errors: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Distinct error titles (leading blanks count), each new one marked not fixed."""
    members = (errors.filter(F.col("title").isNotNull())
               .select(norm("title").alias("title")).distinct()
               .withColumn("isfix", F.lit(0))
               .withColumn("sk", surrogate_key("title", namespace="error_title")))
    return extend_dimension(current, members, ["title"])


PRODUCT_DIM_COLUMNS = ("productkey", "version", "product_id", "product_name", "category_name", "channel_id",
                       "channel_name", "platform_name", "user_id", "product_active", "channel_active",
                       "version_active", "sk")


def dim_product(launches: DataFrame, keys: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """One member per (app key, version) seen in launches, with current catalogue attributes.

    New members get ``version_active = 1``; the attributes of every member are
    overwritten from ``keys`` (the resolved key catalogue) on each run, and an
    existing member keeps its ``version_active``.
    """
    seen = (launches.filter(F.col("version").isNotNull())
            .groupBy("productkey", norm("version").alias("version_key"))
            .agg(F.min(strip_trailing("version")).alias("version")))
    if current is not None:
        old = current.select("productkey", norm("version").alias("version_key"),
                             F.col("version").alias("old_version"), F.col("version_active").alias("old_va"))
        seen = (seen.join(old, ["productkey", "version_key"], "full_outer")
                .select("productkey", "version_key", F.coalesce("old_version", "version").alias("version"),
                        "old_va"))
    else:
        seen = seen.withColumn("old_va", F.lit(None).cast("int"))
    k = resolvable(keys).select("productkey", "product_id", "product_name", "category_name", "channel_id",
                                "channel_name", "platform_name", "user_id", "product_active", "channel_active")
    out = seen.join(F.broadcast(k), "productkey", "inner")
    out = out.withColumn("version_active", F.coalesce("old_va", F.lit(1)))
    out = out.withColumn("sk", surrogate_key("productkey", "version_key", namespace="product"))
    return out.select(*PRODUCT_DIM_COLUMNS)


EVENT_DIM_COLUMNS = ("event_id", "event_identifier", "event_name", "product_id", "active")


def dim_event(definitions: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Exactly one row per declared event_id, carrying its current declaration.

    Declarations insert unseen events and overwrite the attributes of known
    ones; events no longer declared keep their last values.
    """
    src = definitions.select(*EVENT_DIM_COLUMNS).dropDuplicates(["event_id"])
    if current is None:
        return src
    kept = current.select(*EVENT_DIM_COLUMNS).join(src.select("event_id"), "event_id", "left_anti")
    return kept.unionByName(src)


def dim_date(dates: DataFrame, column: str = "date") -> DataFrame:
    """Every calendar date from the earliest to the latest of ``dates[column]``, no gaps."""
    bounds = dates.agg(F.min(column).alias("lo"), F.max(column).alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return calendar_attributes(days)


def calendar(start, end) -> "DataFrame":
    """Calendar rows for the literal range [start, end]."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    days = spark.range(1).select(F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("date"))
    return calendar_attributes(days)


def calendar_attributes(days: DataFrame) -> DataFrame:
    d = F.col("date")
    return days.select(
        d, F.year(d).alias("year"), F.quarter(d).alias("quarter"), F.month(d).alias("month"),
        week_of_year(d).alias("week"), weekday_sunday0(d).cast("int").alias("dayofweek"),
        F.dayofmonth(d).alias("day"), week_start(d).alias("week_start"), month_start(d).alias("month_start"))


def hours(spark) -> DataFrame:
    """The 24 hours of a day, 0 to 23."""
    return spark.range(24).select(F.col("id").cast("int").alias("hour"))
