"""Job runs over one table root, each in a fresh warehouse in the checkpoint folder.

Each function takes a SparkSession and the root holding the feed and catalogue
tables, runs one warehouse job (or a short sequence that the job needs before
it, such as loading facts before a close) and returns a DataFrame describing
what it stored: the rows per table, the run log, or the resulting table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.plans import jobs
from appmetrics.plans.feedset import FeedSet
from appmetrics.sources.warehouse import Warehouse, scratch_warehouse

FACT_TABLES = ["launch_facts", "rejected_launches", "page_view_facts", "error_facts", "event_facts"]
DIMENSION_TABLES = [*jobs.DIMENSION_KEYS, "dim_product", "dim_event"]
SUMMARY_TABLES = ["session_durations", "app_daily_kpis", "channel_daily_kpis", "version_daily_kpis",
                  "hourly_kpis", "session_length_histogram", "launch_frequency", "page_stats",
                  *[f"{b}_breakdown" for b in ("location", "brand", "os", "resolution", "carrier", "network")],
                  "event_totals", "error_daily_counts", "error_rate_by_version"]
CLOSE_TABLES = ["page_transitions_daily", *jobs.PERIOD_TABLES.values(), "weekly_active_users",
                "monthly_active_users", "weekly_channel_active_users", "monthly_channel_active_users",
                "device_first_seen", "path_levels", jobs.SNAPSHOT]


def _setup(spark: SparkSession, root: str, job: str) -> tuple[FeedSet, Warehouse]:
    wh = scratch_warehouse(spark, job)
    wh.job = job
    return FeedSet(spark, root), wh


def _last_arrival_day(fs: FeedSet) -> dt.date:
    """The day before the latest arrival, as a nightly run would see it (one small aggregate)."""
    latest = fs.launches_raw.agg(F.max("insertdate")).first()[0]
    return (latest - dt.timedelta(days=1)).date()


def _last_event_day(fs: FeedSet, wh: Warehouse) -> dt.date:
    """The latest launch-fact date on or before the latest arrival day; later
    event dates come from device clocks set ahead."""
    lf = jobs.launch_fact_table(wh)
    return lf.filter(F.col("date") <= F.lit(_last_arrival_day(fs))).agg(F.max("date")).first()[0]


def refresh_dimensions(spark: SparkSession, root: str) -> DataFrame:
    """Build every dimension, then rerun (which adds nothing); members per dimension."""
    fs, wh = _setup(spark, root, "refresh_dimensions")
    jobs.refresh_dimensions(fs, wh)
    jobs.refresh_dimensions(fs, wh)
    return wh.table_counts(DIMENSION_TABLES)


def load_facts(spark: SparkSession, root: str) -> DataFrame:
    """Load the four fact tables over two overlapping arrival windows covering all rows."""
    fs, wh = _setup(spark, root, "load_facts")
    windows = jobs.arrival_windows(fs, 2)
    for start, end in windows:
        jobs.load_facts(fs, wh, start, end)
    return wh.table_counts(FACT_TABLES)


def summarize_dates(spark: SparkSession, root: str) -> DataFrame:
    """Load facts, then summarise the last week of event dates, twice (the second run changes nothing)."""
    fs, wh = _setup(spark, root, "summarize_dates")
    jobs.load_facts(fs, wh)
    hi = _last_event_day(fs, wh)
    lo = hi - dt.timedelta(days=6)
    jobs.summarize_dates(fs, wh, lo, hi)
    jobs.summarize_dates(fs, wh, lo, hi)
    return wh.table_counts(SUMMARY_TABLES)


def close_day(spark: SparkSession, root: str) -> DataFrame:
    """Load facts, then close the latest event day."""
    fs, wh = _setup(spark, root, "close_day")
    jobs.load_facts(fs, wh)
    jobs.close_day(fs, wh, _last_event_day(fs, wh))
    return wh.table_counts(["page_transitions_daily", "path_levels", "daily_cohort_retention", "launch_facts"])


def close_week(spark: SparkSession, root: str) -> DataFrame:
    """Load facts, then close the last full week of event dates."""
    fs, wh = _setup(spark, root, "close_week")
    jobs.load_facts(fs, wh)
    jobs.close_week(fs, wh, _last_event_day(fs, wh) - dt.timedelta(days=7))
    return wh.table_counts(["weekly_cohort_retention", "weekly_active_users", "weekly_channel_active_users", jobs.SNAPSHOT])


def close_month(spark: SparkSession, root: str) -> DataFrame:
    """Load facts, then close the last full month of event dates."""
    fs, wh = _setup(spark, root, "close_month")
    jobs.load_facts(fs, wh)
    jobs.close_month(fs, wh, _last_event_day(fs, wh).replace(day=1) - dt.timedelta(days=1))
    return wh.table_counts(["monthly_cohort_retention", "monthly_active_users", "monthly_channel_active_users", jobs.SNAPSHOT])


def repair_new_user_flags(spark: SparkSession, root: str) -> DataFrame:
    """Load rows in two arrival windows (late rows second), repair the flags of
    the last eight days, and return the launch facts."""
    fs, wh = _setup(spark, root, "repair_new_user_flags")
    for start, end in jobs.arrival_windows(fs, 2):
        jobs.load_facts(fs, wh, start, end)
    jobs.repair_new_user_flags(wh, _last_event_day(fs, wh))
    return jobs.launch_fact_table(wh)


def reprocess_late_data(spark: SparkSession, root: str) -> DataFrame:
    """Load and summarise rows that arrived in the first three quarters of the
    arrival range, then reprocess the rest as late data."""
    fs, wh = _setup(spark, root, "reprocess_late_data")
    windows = jobs.arrival_windows(fs, 4, overlap=dt.timedelta(0))
    early_end = windows[2][1]
    jobs.load_facts(fs, wh, windows[0][0], early_end)
    hi = _last_event_day(fs, wh)
    jobs.summarize_dates(fs, wh, hi - dt.timedelta(days=6), hi)
    jobs.reprocess_late_data(fs, wh, early_end, windows[3][1], until=_last_event_day(fs, wh))
    return wh.table_counts([*FACT_TABLES, *SUMMARY_TABLES, *jobs.PERIOD_TABLES.values()])


def full_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild everything from the whole history; rows per stored table."""
    fs, wh = _setup(spark, root, "full_backfill")
    jobs.full_backfill(fs, wh)
    return wh.table_counts([*DIMENSION_TABLES, *FACT_TABLES, *SUMMARY_TABLES, *CLOSE_TABLES])


def run_log(spark: SparkSession, root: str) -> DataFrame:
    """The audit log of a fact load followed by a nightly close."""
    fs, wh = _setup(spark, root, "load_and_close")
    jobs.load_facts(fs, wh)
    jobs.close_day(fs, wh, _last_event_day(fs, wh))
    return wh.run_log()


def incremental_launch_load(spark: SparkSession, root: str) -> DataFrame:
    """Launch facts loaded over six overlapping arrival windows, taken out of
    order and with one window replayed."""
    fs, wh = _setup(spark, root, "incremental_launch_load")
    windows = jobs.arrival_windows(fs, 6)
    order = windows[1::2] + windows[0::2] + windows[:1]
    return jobs.incremental_launch_load(fs, wh, order)
