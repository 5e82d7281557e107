"""Report queries over one table root.

Each function takes a SparkSession and the root holding the feed and catalogue
tables, and returns a lazy DataFrame over the whole history.  Parameterised
reports (date ranges, as-of dates) use the full extent of the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.operators import activity, crashes, engagement, kpis, paths, push, retention, sketches, users
from appmetrics.operators import dimensions as dims
from appmetrics.operators.alerts import usage_alerts as _usage_alerts
from appmetrics.operators.catalogue import bounded_broadcast
from appmetrics.operators.funnels import default_funnels, event_funnels as _event_funnels, resolve_events
from appmetrics.plans.feedset import FeedSet


# -- typed reads ------------------------------------------------------------
def read_launches(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).launches


def read_page_views(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).page_views


def read_custom_events(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).custom_events


def read_error_reports(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).error_reports


# -- dimensions -------------------------------------------------------------
def dim_location(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_location(FeedSet(spark, root).launches_raw)


def dim_device_brand(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_device_brand(FeedSet(spark, root).launches_raw)


def dim_os_version(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_os_version(FeedSet(spark, root).launches_raw)


def dim_language(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_language(FeedSet(spark, root).launches_raw)


def dim_resolution(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_resolution(FeedSet(spark, root).launches_raw)


def dim_network(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_network(FeedSet(spark, root).launches_raw)


def dim_carrier(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return dims.dim_carrier(fs.table("carriers"), fs.launches_raw)


def dim_page(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return dims.dim_page(fs.table("page_views"), fs.table("app_keys"))


def dim_error_title(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_error_title(FeedSet(spark, root).table("error_reports"))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return dims.dim_product(fs.launches_raw, fs.keys)


def dim_event(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_event(FeedSet(spark, root).table("event_definitions"))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return dims.dim_date(FeedSet(spark, root).loaded_launches)


# -- facts ------------------------------------------------------------------
def launch_facts(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).launch_facts


def rejected_launches(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).rejected_launches


def page_view_facts(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).page_view_facts


def error_facts(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).error_facts.drop("deviceid", "appkey", "session_id")


def event_facts(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).event_facts


# -- devices ----------------------------------------------------------------
def device_first_seen(spark: SparkSession, root: str) -> DataFrame:
    return users.device_first_seen(FeedSet(spark, root).loaded_launches)


def device_user_map(spark: SparkSession, root: str) -> DataFrame:
    return users.device_user_map(FeedSet(spark, root).launches)


def device_push_map(spark: SparkSession, root: str) -> DataFrame:
    return push.device_push_map(FeedSet(spark, root).push_registrations)


def reengagement_audience(spark: SparkSession, root: str, as_of: str = "2026-06-30") -> DataFrame:
    fs = FeedSet(spark, root)
    return push.reengagement_audience(fs.loaded_launches, fs.push_registrations, bounded_broadcast(fs.table("app_keys")),
                                      as_of)


def device_sessions(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return activity.device_sessions(fs.launches, fs.page_views, fs.custom_events, fs.error_reports,
                                    bounded_broadcast(fs.table("app_keys")))


# -- errors -------------------------------------------------------------------
def crash_context(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return crashes.crash_context(fs.error_facts, fs.page_views, fs.custom_events)


def error_facts_by_device(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return crashes.errors_by_device(fs.error_facts, fs.loaded_launches)


# -- daily and hourly KPIs ----------------------------------------------------
def app_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return kpis.daily_kpis(fs.launch_facts, fs.sessions, "app")


def channel_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return kpis.daily_kpis(fs.launch_facts, fs.sessions, "channel")


def version_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return kpis.daily_kpis(fs.launch_facts, fs.sessions, "version")


def hourly_kpis(spark: SparkSession, root: str) -> DataFrame:
    return kpis.hourly_kpis(FeedSet(spark, root).loaded_launches)


# -- engagement -------------------------------------------------------------
def session_durations(spark: SparkSession, root: str) -> DataFrame:
    return FeedSet(spark, root).sessions


def session_length_histogram(spark: SparkSession, root: str) -> DataFrame:
    return engagement.session_length_histogram(FeedSet(spark, root).sessions)


def launch_frequency(spark: SparkSession, root: str) -> DataFrame:
    return engagement.launch_frequency(FeedSet(spark, root).loaded_launches)


def page_stats(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return engagement.page_stats(fs.page_view_facts, fs.active_pairs)


def page_transitions(spark: SparkSession, root: str) -> DataFrame:
    return paths.page_transitions(FeedSet(spark, root).daily_transitions)


def path_levels(spark: SparkSession, root: str) -> DataFrame:
    return paths.path_levels(paths.page_transitions(FeedSet(spark, root).daily_transitions))


def location_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return engagement.breakdown(FeedSet(spark, root).launch_facts, "location")


def brand_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return engagement.breakdown(FeedSet(spark, root).launch_facts, "brand")


def os_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return engagement.breakdown(FeedSet(spark, root).launch_facts, "os")


def resolution_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return engagement.breakdown(FeedSet(spark, root).launch_facts, "resolution")


def carrier_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return engagement.breakdown(FeedSet(spark, root).launch_facts, "carrier")


def network_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return engagement.breakdown(FeedSet(spark, root).launch_facts, "network")


def event_totals(spark: SparkSession, root: str) -> DataFrame:
    return engagement.event_totals(FeedSet(spark, root).event_facts)


def error_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    return engagement.error_daily_counts(FeedSet(spark, root).error_facts)


def error_rate_by_version(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return engagement.error_rate_by_version(fs.error_facts, fs.loaded_launches)


# -- retention and active users ----------------------------------------------
def daily_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return retention.cohort_retention(fs.launch_facts, fs.channel_names, "day")


def weekly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return retention.cohort_retention(fs.launch_facts, fs.channel_names, "week")


def monthly_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return retention.cohort_retention(fs.launch_facts, fs.channel_names, "month")


def weekly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return retention.active_users(FeedSet(spark, root).loaded_launches, "week")


def monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return retention.active_users(FeedSet(spark, root).loaded_launches, "month")


def weekly_channel_active_users(spark: SparkSession, root: str) -> DataFrame:
    return retention.active_users(FeedSet(spark, root).loaded_launches, "week", by_channel=True)


def monthly_channel_active_users(spark: SparkSession, root: str) -> DataFrame:
    return retention.active_users(FeedSet(spark, root).loaded_launches, "month", by_channel=True)


def active_users_snapshot(spark: SparkSession, root: str) -> DataFrame:
    f = FeedSet(spark, root).loaded_launches
    return retention.active_users_snapshot(retention.active_users(f, "week"), retention.active_users(f, "month"), f)


# -- estimates, funnels, alerts ---------------------------------------------
def approx_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_daily_active_users(sketches.daily_device_sketches(FeedSet(spark, root).loaded_launches))


def approx_monthly_active_users(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_monthly_active_users(sketches.daily_device_sketches(FeedSet(spark, root).loaded_launches))


def event_funnels(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    definitions = fs.table("event_definitions")
    funnels, steps = default_funnels(definitions)
    events = resolve_events(fs.custom_events, fs.table("app_keys"))
    return _event_funnels(events, funnels, steps)


def usage_alerts(spark: SparkSession, root: str) -> DataFrame:
    fs = FeedSet(spark, root)
    return _usage_alerts(fs.launches, fs.table("app_keys"), fs.table("products"))
