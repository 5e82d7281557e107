"""Engagement summaries: sessions, session-length and launch-frequency
distributions, page statistics, attribute breakdowns, event totals and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.functions.buckets import LAUNCH_COUNT_BUCKETS, duration_bucket, launch_count_bucket
from appmetrics.functions.text import norm

SESSION_KEY = ["product_id", "channel_id", "version", "date", "session_id"]
PRODUCT_SK = ["product_id", "channel_id", "version"]


def session_durations(page_facts: DataFrame) -> DataFrame:
    """Summed page-view duration per session and date, with its half-open bucket.

    A session that crosses midnight yields one row per date.
    """
    s = page_facts.groupBy(*SESSION_KEY).agg(F.sum("duration").alias("duration"))
    return s.withColumn("bucket", duration_bucket("duration"))


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of session rows per (app, date, duration bucket)."""
    return sessions.groupBy("product_id", "date", "bucket").agg(F.count(F.lit(1)).alias("sessions"))


def launch_frequency(facts: DataFrame) -> DataFrame:
    """Devices per (app key, version, date) in each of the six launch-count buckets.

    Every group gets all six buckets.  The buckets are counted by conditional
    sums in one aggregate and unfolded with ``inline``, so no scaffold join is
    needed.
    """
    group = [*PRODUCT_SK, "date"]
    per_device = (facts.groupBy(*group, "deviceid").agg(F.count(F.lit(1)).alias("launches"))
                  .withColumn("bucket", launch_count_bucket("launches")))
    counts = per_device.groupBy(*group).agg(
        *[F.count(F.when(F.col("bucket") == b, True)).alias(f"b{b}") for b, _, _ in LAUNCH_COUNT_BUCKETS])
    cells = F.array(*[F.struct(F.lit(b).alias("bucket"), F.col(f"b{b}").alias("devices"))
                      for b, _, _ in LAUNCH_COUNT_BUCKETS])
    return counts.select(*group, F.inline(cells))


def page_stats(page_facts: DataFrame, active_pairs: DataFrame) -> DataFrame:
    """Views, time spent and exits per (date, app key, version, page).

    ``active_pairs`` lists the (product_id, channel_id) pairs whose app and
    channel are active; only their views count as access.  Exits count over
    all views: per (date, session_id) the view with the latest end time (ties:
    highest id) is the exit.  Access and exit counts meet by a union and one
    aggregate rather than a full outer join.
    """
    pf = page_facts.withColumn("page", norm("page"))
    group = ["date", *PRODUCT_SK, "page"]
    access = (pf.join(F.broadcast(active_pairs), ["product_id", "channel_id"], "left_semi")
              .groupBy(*group).agg(F.count(F.lit(1)).alias("accesscount"), F.sum("duration").alias("totaltime"))
              .withColumn("exitcount", F.lit(0).cast("bigint")))
    exit_view = F.max_by(F.struct(*PRODUCT_SK, "page"), F.struct("end_millis", "id"))
    exits = (pf.groupBy("date", "session_id").agg(exit_view.alias("v"))
             .select("date", "v.*")
             .groupBy(*group).agg(F.count(F.lit(1)).alias("exitcount"))
             .withColumn("accesscount", F.lit(0).cast("bigint"))
             .withColumn("totaltime", F.lit(0).cast("bigint")))
    both = access.unionByName(exits)
    return both.groupBy(*group).agg(
        F.sum("accesscount").cast("bigint").alias("accesscount"),
        F.sum("totaltime").cast("bigint").alias("totaltime"),
        F.sum("exitcount").cast("bigint").alias("exitcount"))


BREAKDOWNS = {
    "location": ["country", "region", "city"],
    "brand": ["devicename"],
    "os": ["osversion"],
    "resolution": ["resolution"],
    "carrier": ["service_supplier"],
    "network": ["network"],
}


def breakdown(facts: DataFrame, by: str) -> DataFrame:
    """Launches and new devices per (app, date, member of ``by``).

    Each device has exactly one ``isnew = 1`` row per app, so the distinct new
    devices of a group are the sum of ``isnew``; no distinct aggregate is needed.
    """
    members = BREAKDOWNS[by]
    return facts.groupBy("product_id", "date", *members).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("isnew").cast("bigint").alias("newusers"))


def event_totals(event_facts: DataFrame) -> DataFrame:
    """Sum of reported counts and number of events per (app key, version, date, event)."""
    return event_facts.groupBy(*PRODUCT_SK, "date", "event_id").agg(
        F.sum("num").cast("bigint").alias("total"), F.count(F.lit(1)).alias("events"))


def error_daily_counts(error_facts: DataFrame) -> DataFrame:
    """Reports, distinct devices and unfixed reports per (app, version, OS, device, title, date).

    ``error_facts`` must carry ``deviceid``.  Distinct devices come from a
    two-level aggregate (per device first), which combines map-side.
    """
    group = ["product_id", "version", "os_version", "device", "title", "date"]
    e = error_facts.withColumn("title", norm("title"))
    per_device = e.groupBy(*group, "deviceid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.coalesce(F.col("isfix"), F.lit(0)) == 0, True)).alias("u"))
    return per_device.groupBy(*group).agg(
        F.sum("n").cast("bigint").alias("errors"), F.count(F.lit(1)).alias("devices"),
        F.sum("u").cast("bigint").alias("unfixed"))


def error_rate_by_version(error_facts: DataFrame, launch_facts: DataFrame) -> DataFrame:
    """Errors per launch for each (app, version, date) that has launches or errors."""
    group = ["product_id", "version", "date"]
    errs = error_facts.groupBy(*group).agg(F.count(F.lit(1)).alias("errors")).withColumn(
        "sessions", F.lit(0).cast("bigint"))
    launches = launch_facts.groupBy(*group).agg(F.count(F.lit(1)).alias("sessions")).withColumn(
        "errors", F.lit(0).cast("bigint"))
    both = errs.unionByName(launches).groupBy(*group).agg(
        F.sum("errors").cast("bigint").alias("errors"), F.sum("sessions").cast("bigint").alias("sessions"))
    return both.withColumn(
        "rate", F.when(F.col("sessions") > 0, F.col("errors").cast("double") / F.col("sessions")))
