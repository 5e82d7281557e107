"""Stored tables after stops, late data and repeated summaries, on a few made-up launches."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import pytest
from compare import canon_rows
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from appmetrics.operators.sketches import approx_daily_active_users, daily_device_sketches
from appmetrics.plans import jobs
from appmetrics.plans.feedset import FeedSet
from appmetrics.plans.loads import FIRST_APP, changed_dates, launch_fact_table, load_launch_slice
from appmetrics.sources.feeds import collapse_copies
from appmetrics.sources.warehouse import Warehouse


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / uuid.uuid4().hex))


class Stop(Exception):
    """Stands for a job that is ended from outside."""


def stop_after(monkeypatch, wh, steps):
    """Let ``wh`` close so many steps and then stop."""
    record, left = wh.record, [steps]

    def counted(*step):
        record(*step)
        left[0] -= 1
        if left[0] == 0:
            raise Stop
    monkeypatch.setattr(wh, "record", counted)


class SomeFeeds(FeedSet):
    """The given tables with a small part of each feed, all of it on a few days."""

    def table(self, name):
        rows = super().table(name)
        time = {"launches": "date", "page_views": "start_millis", "error_reports": "time", "custom_events": "clientdate"}.get(name)
        if time is None:
            return rows
        return rows.filter(F.to_date(time).between("2026-01-05", "2026-01-13")).coalesce(1)

    def feed(self, name):
        return collapse_copies(self.table(name))


def test_a_load_stopped_after_any_write_is_made_good_by_its_replay(spark, data_dir, wh, monkeypatch):
    fs = SomeFeeds(spark, f"{data_dir}/sf0.001")
    launches = fs.launches.checkpoint()
    early, late = launches.filter("id % 2 = 0").checkpoint(), launches.filter("id % 2 = 1").checkpoint()
    want = canon_rows(fs.launch_facts.select("id", "date", "isnew", "isnew_channel").collect())
    assert len(want) > 15
    for part in (late, early):  # the second part moves first launches to earlier dates
        for steps in range(1, 20):
            with monkeypatch.context() as patch:
                stop_after(patch, wh, steps)
                try:
                    load_launch_slice(wh, part, fs.keys)
                    break
                except Stop:
                    continue
    assert canon_rows(launch_fact_table(wh).select("id", "date", "isnew", "isnew_channel").collect()) == want
    assert {r.date for r in launch_fact_table(wh).collect()} <= changed_dates(wh)["launch_facts"]
    open_or_closed = wh.run_log().select("step", F.col("end").isNotNull().alias("closed"))
    assert open_or_closed.filter("closed").count() > 6


def test_repair_moves_flags_that_point_to_a_later_launch(spark, wh):
    day = lambda k: dt.date(2026, 1, k)
    facts = [(1, day(1), 7, 1, "a"), (2, day(5), 7, 1, "a"), (3, day(6), 7, 1, "b"), (4, day(9), 7, 2, "b")]
    wh.append("launch_facts", spark.createDataFrame(facts, "id long, date date, product_id long, channel_id long, deviceid string"), "date")
    wrong = [(7, "a", day(1), 1), (7, "b", day(9), 4)]  # the second ought to be launch 3
    wh.replace(FIRST_APP, spark.createDataFrame(wrong, "product_id long, deviceid string, date date, id long"))
    assert jobs.repair_new_user_flags(wh, day(9), lookback=5) == 2
    assert {(r.deviceid, r.id) for r in wh.read(FIRST_APP).collect()} == {("a", 1), ("b", 3)}
    assert jobs.repair_new_user_flags(wh, day(9), lookback=5) == 0


def unfinished(self, path, *args, write=DataFrameWriter.parquet, **options):
    """A write that stops just before it is complete."""
    write(self, path, *args, **options)
    os.remove(os.path.join(path, "_SUCCESS"))
    raise Stop


@pytest.mark.parametrize("write", [
    lambda wh, rows: wh.replace("t", rows), lambda wh, rows: wh.upsert("t", rows, ["k"]), lambda wh, rows: wh.overwrite_partitions("t", rows, "k")])
def test_a_write_that_stops_leaves_the_old_table_or_the_new(spark, wh, monkeypatch, write):
    table = lambda *rows: spark.createDataFrame(rows, "k int, v int")
    found = lambda: sorted((r.k, r.v) for r in Warehouse(spark, wh.root).read("t").collect())
    wh.overwrite_partitions("t", table((1, 10), (2, 20)), "k")
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(DataFrameWriter, "parquet", unfinished)
        write(wh, table((2, 21)))
    assert found() == [(1, 10), (2, 20)]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        stop_after(patch, wh, 1)
        write(wh, table((2, 21)))
    assert found() == ([(2, 21)] if wh.read("t").count() == 1 else [(1, 10), (2, 21)])
    write(wh, wh.read("t").withColumn("v", F.col("v") + 1).select("k", "v"))  # from the table itself
    assert (2, 22) in found()


def test_a_date_is_replaced_alone_though_months_share_files(spark, wh):
    day = lambda k: dt.date(2026, 1, 1) + dt.timedelta(days=k)
    table = lambda rows: spark.createDataFrame(rows, "date date, v int")
    found = lambda: {r.date: r.v for r in wh.read("t").collect()}
    wh.append("t", table([(day(k), k) for k in range(90)] + [(None, -1)]), "date")
    assert len(wh.read("t").inputFiles()) < 30
    assert wh.read("t").columns == ["date", "v"]
    wh.overwrite_partitions("t", table([(day(3), 100), (day(40), 101), (day(95), 102)]))
    assert found() == {day(k): k for k in range(90)} | {None: -1, day(3): 100, day(40): 101, day(95): 102}
    wh.overwrite_partitions("t", table([(None, -2)]))
    wh.overwrite_partitions("t", table([]))
    wh.overwrite_partitions("t", wh.read("t").filter("v = 101").withColumn("v", F.col("v") + 1))
    assert found() == {day(k): k for k in range(90)} | {None: -2, day(3): 100, day(40): 102, day(95): 102}
    assert wh.read("t").count() == 92


def test_upsert_keeps_nulls_in_other_columns(spark, wh):
    wh.replace("t", spark.createDataFrame([(1, None, 5)], "k int, a int, b int"))
    wh.upsert("t", spark.createDataFrame([(1, 6), (2, 7)], "k int, b int"), ["k"], ["b"])
    assert sorted(map(tuple, wh.read("t").collect())) == [(1, None, 6), (2, 0, 7)]


def test_small_sketches_are_exact_and_count_the_empty_device(spark):
    day = dt.date(2026, 1, 1)
    rows = [(1, day, f"d{k}") for k in range(98)] + [(1, day, ""), (2, day, ""), (3, day, None)]
    facts = spark.createDataFrame(rows, "product_id int, date date, deviceid string")
    got = {r.product_id: round(r.startusers_estimate) for r in
           approx_daily_active_users(daily_device_sketches(facts)).collect()}
    assert got == {1: 99, 2: 1, 3: 0}
