"""Stream launches, page views, custom events and error reports into the warehouse and keep summaries current.

Feeds land as Parquet files in one folder per feed.  Each folder is read as a
file stream with the feed's declared schema and processed with
``foreachBatch`` under a checkpoint, so a stopped job resumes with the first
file it had not committed.

There is no watermark and no streaming aggregation state: first-seen state,
running totals and dimensions live in warehouse tables, so a row is never
dropped for being late, however old its event time.  Every micro-batch goes
through the same replay-safe loaders as the batch jobs (append only ids not
loaded yet, rewrite only the dates a batch changed), so a batch that is
replayed after a failure changes nothing.

What a batch changes is recorded in the table of changed dates before it is written, and
only then summarised; the record is cleared after the summaries are written.
A job that dies between the two steps therefore finishes the work on its
next batch or on :meth:`StreamingWarehouse.refresh`.

Error reports and custom events are staged first. They are loaded as soon as launches have shown their
version, and for errors their OS version and device name, whichever feed arrives first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.operators import dimensions as dims
from appmetrics.operators import engagement, kpis
from appmetrics.functions.text import norm
from appmetrics.operators import facts as fx
from appmetrics.plans.loads import (
    FIRST_APP,
    changed_dates,
    clear_changed,
    distinct_dates,
    launch_fact_table,
    load_launch_slice,
    mark_changed,
    on_dates,
    unseen_rows,
)
from appmetrics.sources.feeds import collapse_copies
from appmetrics.sources.schemas import TABLES
from appmetrics.sources.warehouse import Warehouse

SUMMARIES = ("hourly_kpis", "app_daily_kpis")

# Small state tables kept by the stream.
VERSIONS = "launch_versions"
PAGE_VIEW_STAGE = "page_view_stage"
MEMBERS = "launch_members"

# Feeds that wait for launches: their stage, fact table and event time.
WAITING = {"error_reports": ("error_report_stage", "error_facts", "time"),
           "custom_events": ("custom_event_stage", "event_facts", "clientdate")}

# Kinds of changed date: a launch-fact date whose rows or flags changed, and a
# date whose sessions must be recomputed.
LAUNCH_DATE, SESSION_DATE = "launch_facts", PAGE_VIEW_STAGE

# Launch-derived dimensions a micro-batch extends, with their natural keys.
LAUNCH_DIMENSIONS = {
    "dim_location": (dims.dim_location, ["country", "region", "city"]),
    "dim_device_brand": (dims.dim_device_brand, ["devicename"]),
    "dim_os_version": (dims.dim_os_version, ["osversion"]),
    "dim_language": (dims.dim_language, ["language"]),
    "dim_resolution": (dims.dim_resolution, ["resolution"]),
    "dim_network": (dims.dim_network, ["network"]),
}


def feed_stream(spark: SparkSession, landing: str, feed: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``landing`` with the declared schema of ``feed``."""
    reader = spark.readStream.schema(TABLES[feed])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing)


def run_available(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process every file present now in micro-batches, then stop.

    Started again with the same ``checkpoint``, the query continues with the
    files that arrived since.
    """
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


class StreamingWarehouse:
    """Micro-batch handlers that load feeds into ``wh`` and refresh ``summaries``.

    ``keys`` is the resolved key catalogue.  ``summaries`` is a subset of
    :data:`SUMMARIES`; ``dimensions`` also extends the launch-derived
    dimensions with every batch.  ``definitions`` declares the custom events
    and is needed to load them.
    """

    def __init__(self, wh: Warehouse, keys: DataFrame, summaries: Iterable[str] = (),
                 dimensions: bool = False, definitions: DataFrame | None = None):
        unknown = set(summaries) - set(SUMMARIES)
        if unknown:
            raise ValueError(f"unknown summaries {sorted(unknown)}; expected some of {SUMMARIES}")
        self.wh = wh
        self.keys = keys
        self.summaries = tuple(summaries)
        self.dimensions = dimensions
        self.definitions = definitions

    # -- micro-batch handlers ------------------------------------------------------
    def on_launches(self, batch: DataFrame, batch_id: int) -> None:
        launches = collapse_copies(batch).checkpoint(eager=True)
        if self.dimensions:
            self._extend_dimensions(launches)
        load_launch_slice(self.wh, launches, self.keys)
        self._add_versions(launches)
        self._add_members(launches)
        self.refresh()

    def on_page_views(self, batch: DataFrame, batch_id: int) -> None:
        rows = collapse_copies(batch).withColumn("date", F.to_date("start_millis"))
        rows = rows.checkpoint(eager=True)
        mark_changed(self.wh, SESSION_DATE, distinct_dates(rows))
        self.wh.append(PAGE_VIEW_STAGE, unseen_rows(self.wh, PAGE_VIEW_STAGE, rows), "date", step="append page_view_stage")
        self.refresh()

    def on_error_reports(self, batch: DataFrame, batch_id: int) -> None:
        self._stage("error_reports", batch)

    def on_custom_events(self, batch: DataFrame, batch_id: int) -> None:
        if self.definitions is None:
            raise ValueError("custom events need their definitions")
        self._stage("custom_events", batch)

    # -- rows that wait for launches ---------------------------------------------------
    def _stage(self, feed: str, batch: DataFrame) -> None:
        stage, _, time = WAITING[feed]
        rows = collapse_copies(batch).withColumn("date", F.to_date(time))
        new = unseen_rows(self.wh, stage, rows).checkpoint(eager=True)
        self.wh.append(stage, new, "date", step=f"append {stage}")
        members = self.wh.read(MEMBERS)
        if members is not None:
            self._load_waiting(feed, members)

    def _load_waiting(self, feed: str, members: DataFrame) -> None:
        """Append the facts of staged rows that ``members`` make loadable and that are not loaded yet."""
        stage, table, _ = WAITING[feed]
        rows, loaded = self.wh.read(stage), self.wh.read(table)
        if rows is None:
            return
        rows = collapse_copies(rows.drop("date"))
        if loaded is not None:
            rows = rows.join(loaded.select("id"), "id", "left_anti")
        if feed == "error_reports":
            facts = fx.error_facts(rows, members, self.keys, keep_device=True)
        else:
            facts = fx.event_facts(rows, members, self.keys, self.definitions)
        self.wh.append(table, facts.checkpoint(eager=True), "date", step=f"append {table}")

    def _add_members(self, launches: DataFrame) -> None:
        """Record versions, OS versions and device names not seen before, after loading the rows that waited for them."""
        columns = ["productkey", "version", "osversion", "devicename"]
        known = fx.launch_versions(launches).withColumnRenamed("version_key", "version")
        for column in ("osversion", "devicename"):
            known = known.unionByName(fx.launch_members(launches, column).withColumnRenamed("member", column),
                                      allowMissingColumns=True)
        known, current = known.select(*columns), self.wh.read(MEMBERS)
        new = (known if current is None else known.subtract(current.select(*columns))).checkpoint(eager=True)
        if new.isEmpty():
            return
        members = new if current is None else current.select(*columns).unionByName(new)
        for feed in WAITING:
            if feed != "custom_events" or self.definitions is not None:
                self._load_waiting(feed, members)
        self.wh.append(MEMBERS, new, step="append launch_members")

    # -- state ---------------------------------------------------------------------------
    def _add_versions(self, launches: DataFrame) -> None:
        """Record (app key, version) pairs not seen before, after marking the dates of staged page views that they make resolvable."""
        pairs = fx.launch_versions(launches)
        current = self.wh.read(VERSIONS)
        if current is not None:
            pairs = pairs.join(current, ["productkey", "version_key"], "left_anti")
        pairs = pairs.checkpoint(eager=True)
        if pairs.isEmpty():
            return
        stage = self.wh.read(PAGE_VIEW_STAGE)
        if stage is not None:
            hit = (stage.withColumn("version_key", norm("version"))
                   .join(pairs.withColumnRenamed("productkey", "appkey"), ["appkey", "version_key"], "left_semi"))
            mark_changed(self.wh, SESSION_DATE, distinct_dates(hit))
        self.wh.append(VERSIONS, pairs, step="append launch_versions")

    def _extend_dimensions(self, launches: DataFrame) -> None:
        for name, (build, key) in LAUNCH_DIMENSIONS.items():
            current = self.wh.read(name)
            if current is None:
                self.wh.replace(name, build(launches), step=f"create {name}")
                continue
            new = build(launches, current).join(current.select(*key), key, "left_anti")
            self.wh.append(name, new.select(*current.columns), step=f"extend {name}")

    # -- summaries ---------------------------------------------------------------------
    def refresh(self) -> None:
        """Recompute what the recorded dates changed, then clear the record."""
        dirty = changed_dates(self.wh)
        if not dirty[LAUNCH_DATE] and not dirty[SESSION_DATE]:
            return
        if dirty[SESSION_DATE] and "app_daily_kpis" in self.summaries:
            self._refresh_sessions(dirty[SESSION_DATE])
        lf = launch_fact_table(self.wh)
        if lf is None:
            return
        if dirty[LAUNCH_DATE] and "hourly_kpis" in self.summaries:
            first = self.wh.read(FIRST_APP).select("product_id", "deviceid", F.col("date").alias("first_date"))
            self.wh.overwrite_partitions("hourly_kpis", kpis.hourly_kpis(on_dates(lf, dirty[LAUNCH_DATE]), first),
                                         step="hourly_kpis")
        if "app_daily_kpis" in self.summaries:
            self._refresh_app_kpis(lf, min(dirty[LAUNCH_DATE] | dirty[SESSION_DATE]))
        clear_changed(self.wh)

    def _refresh_sessions(self, dates: set) -> None:
        stage, versions = self.wh.read(PAGE_VIEW_STAGE), self.wh.read(VERSIONS)
        if stage is None or versions is None:
            return
        pv = on_dates(stage, dates).drop("date")
        facts = fx.page_view_facts(pv, None, self.keys, versions=versions)
        self.wh.overwrite_partitions("session_durations", engagement.session_durations(facts),
                                     step="session_durations")

    def sessions(self, lf: DataFrame) -> DataFrame:
        got = self.wh.read("session_durations")
        if got is not None:
            return got
        return lf.limit(0).select("product_id", "channel_id", "version", "date",
                                  F.lit(0).cast("bigint").alias("duration"))

    def _refresh_app_kpis(self, lf: DataFrame, lo: dt.date) -> None:
        """Rewrite app KPI years from ``lo`` to the latest date; running totals
        from ``lo`` on move, and a later latest date adds rows to every app."""
        sessions = self.sessions(lf)
        hi = lf.select("date").unionByName(sessions.select("date")).agg(F.max("date")).first()[0]
        stored = self.wh.read("app_daily_kpis")
        if stored is not None:
            old_hi = stored.agg(F.max("date")).first()[0]
            if old_hi is not None and hi > old_hi:
                lo = min(lo, old_hi + dt.timedelta(days=1))
        lo = lo.replace(month=1, day=1)
        rows = kpis.daily_kpis(lf, sessions, "app", lo, hi).withColumn("year", F.year("date"))
        self.wh.overwrite_partitions("app_daily_kpis", rows, "year", step="app_daily_kpis")

    def table(self, name: str) -> DataFrame | None:
        got = launch_fact_table(self.wh) if name == "launch_facts" else self.wh.read(name)
        return None if got is None else (got.drop("year") if name == "app_daily_kpis" else got)
