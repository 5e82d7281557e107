"""All inputs of one table root, and the star schema derived from them.

A :class:`FeedSet` reads the feeds and catalogue under ``root`` with declared
schemas and builds the derived frames (facts, sessions, ...) on first use.
Frames are lazy DataFrames, except the key catalogue, which every fact load
joins several times: it is written once with ``checkpoint()`` into the
session's checkpoint folder, so plans scan it instead of repeating its
five-table join in each branch.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.operators import engagement, facts, paths
from appmetrics.operators.catalogue import Catalogue, active, bounded_broadcast, key_catalogue
from appmetrics.sources.feeds import arrived_between, collapse_copies, read_feed, read_table
from appmetrics.sources.warehouse import checkpoint_root


class FeedSet:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    # -- raw inputs ---------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def feed(self, name: str) -> DataFrame:
        return read_feed(self.spark, self.root, name)

    def arrivals(self, name: str, start=None, end=None) -> DataFrame:
        """Feed rows that arrived in ``[start, end]``; open bounds take every row.

        Copies share their arrival time, so the scan is filtered before copies are collapsed.
        """
        rows = self.table(name)
        if start is not None or end is not None:
            rows = arrived_between(rows, start or dt.datetime(1, 1, 1), end or dt.datetime(9999, 12, 31))
        return collapse_copies(rows)

    @cached_property
    def launches(self) -> DataFrame:
        return self.feed("launches")

    @cached_property
    def page_views(self) -> DataFrame:
        return self.feed("page_views")

    @cached_property
    def custom_events(self) -> DataFrame:
        return self.feed("custom_events")

    @cached_property
    def error_reports(self) -> DataFrame:
        return self.feed("error_reports")

    @cached_property
    def push_registrations(self) -> DataFrame:
        return self.feed("push_registrations")

    @cached_property
    def launches_raw(self) -> DataFrame:
        """Launch rows without collapsing copies; enough for distinct-member sets."""
        return self.table("launches")

    @cached_property
    def catalogue(self) -> Catalogue:
        return Catalogue(products=self.table("products"), channels=self.table("channels"),
                         app_keys=self.table("app_keys"), categories=self.table("categories"),
                         platforms=self.table("platforms"))

    @cached_property
    def keys(self) -> DataFrame:
        """Resolved key catalogue, broadcast when its size allows."""
        checkpoint_root(self.spark)
        return bounded_broadcast(key_catalogue(self.catalogue).checkpoint(eager=True))

    @cached_property
    def channel_names(self) -> DataFrame:
        return self.table("channels").select("channel_id", "channel_name")

    @cached_property
    def active_pairs(self) -> DataFrame:
        return active(self.keys).select("product_id", "channel_id").distinct()

    # -- facts --------------------------------------------------------------
    @cached_property
    def classified_launches(self) -> DataFrame:
        return facts.classify_launches(self.launches, self.keys)

    @cached_property
    def loaded_launches(self) -> DataFrame:
        """Launch facts without the new-user flags, which cost an aggregate and a join."""
        return facts.shape_launch_facts(self.classified_launches)

    @cached_property
    def launch_facts(self) -> DataFrame:
        return facts.flag_new_users(self.loaded_launches).select(*facts.LAUNCH_FACT_COLUMNS)

    @cached_property
    def rejected_launches(self) -> DataFrame:
        return facts.rejected_launches(self.classified_launches)

    @cached_property
    def page_view_facts(self) -> DataFrame:
        return facts.page_view_facts(self.page_views, self.launches_raw, self.keys)

    @cached_property
    def error_facts(self) -> DataFrame:
        return facts.error_facts(self.error_reports, self.launches_raw, self.keys, keep_device=True)

    @cached_property
    def event_facts(self) -> DataFrame:
        return facts.event_facts(self.custom_events, self.launches_raw, self.keys, self.table("event_definitions"))

    # -- derived ------------------------------------------------------------
    @cached_property
    def sessions(self) -> DataFrame:
        return engagement.session_durations(self.page_view_facts)

    @cached_property
    def daily_transitions(self) -> DataFrame:
        return paths.daily_transitions(self.page_view_facts)

    def fact_date_bounds(self) -> tuple:
        """Earliest and latest launch-fact or session date (one small job)."""
        lf = self.launch_facts.select("date")
        sd = self.sessions.select("date")
        row = lf.unionByName(sd).agg(F.min("date"), F.max("date")).first()
        return row[0], row[1]
