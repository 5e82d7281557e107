"""Incremental fact loads: one arrival slice at a time, safe to replay.

A slice's rows are appended only if their ``id`` is not loaded yet.  Rows that
share an id are identical, so they share an event date, and the "already
loaded?" test only needs the date partitions the slice touches.

New-user flags are kept exact after every slice.  Two small state tables hold
the first launch (by date, then id) per (app, device) and per (app, channel,
device), and a slice can only move these earlier.  Facts are stored without flags and
never written again; readers set the flags by a
join on the unique launch id, so a device that holds a large share of all
launches does not concentrate work in one task.

What a slice changes is recorded before it is written, in the table of changed dates. So the dates whose summaries
are due outlast a stop of the job.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.operators import facts as fx
from appmetrics.sources.warehouse import Warehouse

FIRST_APP = "first_launch_app"
FIRST_CHANNEL = "first_launch_channel"
#: Dates whose rows changed since their summaries were last written.
CHANGED = "changed_dates"
SCOPES = {FIRST_APP: ["product_id"], FIRST_CHANNEL: ["product_id", "channel_id"]}
FLAGS = {FIRST_APP: "isnew", FIRST_CHANNEL: "isnew_channel"}


@dataclass
class LoadResult:
    """What a slice changed: launch dates with new rows or moved flags, other fact dates with new rows, rows per table."""
    launch_dates: set = field(default_factory=set)
    fact_dates: set = field(default_factory=set)
    appended: dict = field(default_factory=dict)


def distinct_dates(df: DataFrame, column: str = "date") -> set[dt.date]:
    """Distinct dates of a frame; bounded by the calendar, not by row volume."""
    return {r[0] for r in df.select(column).distinct().collect() if r[0] is not None}


def on_dates(df: DataFrame, dates: set, column: str = "date") -> DataFrame:
    """Rows on the given dates; a literal IN list prunes partitions at planning time."""
    return df.filter(F.col(column).isin(sorted(dates))) if dates else df.limit(0)


def unseen_rows(wh: Warehouse, table: str, rows: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose id is not in ``table`` yet (checked within their dates only)."""
    current = wh.read(table)
    if current is None:
        return rows
    dates = distinct_dates(rows)
    loaded = on_dates(current, dates).select("id")
    return rows.join(loaded, "id", "left_anti")


def _first_launches(rows: DataFrame, scope: list[str]) -> DataFrame:
    return (rows.groupBy(*scope, "deviceid")
            .agg(F.min(F.struct("date", "id")).alias("f"))
            .select(*scope, "deviceid", F.col("f.date").alias("date"), F.col("f.id").alias("id")))


def mark_changed(wh: Warehouse, table: str, dates: set) -> None:
    """Record dates of ``table`` whose summaries are due. Loads do so before they write the rows, so a stop loses none."""
    if dates:
        rows = wh.spark.createDataFrame([(table, d) for d in sorted(dates)], "table string, date date")
        wh.append(CHANGED, rows.coalesce(1), step=f"mark dates of {table}")


def changed_dates(wh: Warehouse) -> dict[str, set]:
    """The dates per fact table that :func:`mark_changed` recorded since the last :func:`clear_changed`."""
    stored, dates = wh.read(CHANGED), defaultdict(set)
    for table, date in stored.distinct().collect() if stored is not None else []:
        dates[table].add(date)
    return dates


def clear_changed(wh: Warehouse) -> None:
    """Forget all recorded dates, once their summaries are stored."""
    wh.replace(CHANGED, wh.spark.createDataFrame([], "table string, date date"), step="clear changed dates")


def merge_first_launches(wh: Warehouse, rows: DataFrame, result: LoadResult) -> dict[str, DataFrame]:
    """The first-launch states that ``rows`` change, with their new content; notes the dates whose flags move."""
    changed = {}
    for state, scope in SCOPES.items():
        key, batch, old = [*scope, "deviceid"], _first_launches(rows, scope), wh.read(state)
        if old is None:
            changed[state] = batch
            continue
        known = old.select(*key, F.struct("date", "id").alias("known"))
        better = batch.join(known, key, "left").filter(
            F.col("known").isNull() | (F.struct("date", "id") < F.col("known"))).checkpoint(eager=True)
        if not better.isEmpty():
            result.launch_dates |= distinct_dates(better) | distinct_dates(better.select("known.date"))
            changed[state] = old.join(better.select(*key), key, "left_anti").unionByName(better.drop("known"))
    return changed


def load_launch_slice(wh: Warehouse, launches: DataFrame, keys: DataFrame, result: LoadResult | None = None
                      ) -> LoadResult:
    """Append the slice's loadable launches and rejected launches, and keep the first launches exact.

    New-user flags follow from the first launches (see :func:`launch_fact_table`), so no stored fact is written again.
    A replay after a stop appends what is missing and reports the dates of the whole slice again.
    """
    result = result or LoadResult()
    classified = fx.classify_launches(launches, keys)
    rejected = classified.filter(F.col("reject_reason").isNotNull()).select(
        "id", F.col("reject_reason").alias("reason"), F.to_date("date").alias("date"))
    result.appended["rejected_launches"] = wh.append("rejected_launches", unseen_rows(wh, "rejected_launches", rejected), "date",
                                                     step="append rejected_launches")

    shaped = fx.shape_launch_facts(classified).checkpoint(eager=True)
    result.launch_dates |= distinct_dates(shaped)
    firsts = merge_first_launches(wh, shaped, result)
    mark_changed(wh, "launch_facts", result.launch_dates)
    result.appended["launch_facts"] = wh.append("launch_facts", unseen_rows(wh, "launch_facts", shaped), "date",
                                                step="append launch_facts")
    for state, rows in firsts.items():
        wh.replace(state, rows, step=f"update {state}")
    return result


def load_feed_slice(wh: Warehouse, table: str, rows: DataFrame, result: LoadResult | None = None) -> LoadResult:
    """Append fact rows (page views, errors, events) whose id is not loaded yet; reports the dates of the whole slice."""
    result = result or LoadResult()
    rows = rows.checkpoint(eager=True)
    dates = distinct_dates(rows)
    result.fact_dates |= dates
    mark_changed(wh, table, dates)
    result.appended[table] = wh.append(table, unseen_rows(wh, table, rows), "date", step=f"append {table}")
    return result


def launch_fact_table(wh: Warehouse) -> DataFrame | None:
    """The stored launch facts with their new-user flags, in their declared column order.

    A launch is flagged if it is the first of its scope. Dates are part of the join, so a filter on them reaches both sides.
    """
    rows = wh.read("launch_facts")
    if rows is None:
        return None
    for state, flag in FLAGS.items():
        firsts = wh.read(state)
        if firsts is None:  # a load stopped before it wrote the first ones
            rows = rows.withColumn(flag, F.lit(0))
        else:
            rows = rows.join(firsts.select("date", "id", F.lit(1).alias(flag)), ["date", "id"], "left")
    return rows.fillna(0, list(FLAGS.values())).select(*fx.LAUNCH_FACT_COLUMNS)
