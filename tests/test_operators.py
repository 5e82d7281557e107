"""Small hand-worked cases for the rules that define each metric."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from appmetrics.functions.buckets import duration_bucket, launch_count_bucket
from appmetrics.functions.calendar import week_of_year, week_start
from appmetrics.operators import facts, paths

D = dt.date


def _facts(spark, rows):
    """Launch facts from (id, date, product_id, channel_id, version, deviceid)."""
    df = spark.createDataFrame(rows, "id bigint, date date, product_id bigint, channel_id bigint, "
                                     "version string, deviceid string")
    return facts.flag_new_users(df)


def test_first_launch_is_earliest_date_then_lowest_id(spark):
    got = _facts(spark, [
        (5, D(2025, 1, 2), 1, 10, "1.0", "a"),
        (9, D(2025, 1, 1), 1, 10, "1.0", "a"),   # earlier date wins over lower id
        (7, D(2025, 1, 1), 1, 20, "1.0", "a"),   # same date, lower id: first for the app
        (3, D(2025, 1, 3), 1, 10, "1.0", ""),    # the empty device is one device
        (4, D(2025, 1, 3), 1, 10, "1.0", ""),
    ])
    flags = {r.id: (r.isnew, r.isnew_channel) for r in got.collect()}
    assert flags == {5: (0, 0), 9: (0, 1), 7: (1, 1), 3: (1, 1), 4: (0, 0)}


def _sessions(spark, rows=()):
    return spark.createDataFrame(list(rows), "product_id bigint, channel_id bigint, version string, date date, "
                                             "duration bigint")


def test_bucket_bounds(spark):
    df = spark.createDataFrame([(v,) for v in (-5, 0, 2999, 3000, 1800000, 2147483647)], "v bigint")
    assert [r[0] for r in df.select(duration_bucket("v")).collect()] == [0, 1, 1, 2, 8, 0]
    n = spark.createDataFrame([(v,) for v in (0, 1, 2, 3, 9, 10, 50)], "v bigint")
    assert [r[0] for r in n.select(launch_count_bucket("v")).collect()] == [0, 1, 1, 2, 3, 4, 6]


def test_weeks_start_on_sunday(spark):
    df = spark.createDataFrame([(D(2025, 1, 4),), (D(2025, 1, 5),), (D(2025, 1, 11),)], "d date")
    got = df.select(week_start("d").alias("ws"), week_of_year("d").alias("wk")).collect()
    assert [(r.ws, r.wk) for r in got] == [(D(2024, 12, 29), 0), (D(2025, 1, 5), 1), (D(2025, 1, 5), 1)]


def test_transitions_follow_start_time_then_id_and_end_in_exit(spark):
    t0 = dt.datetime(2025, 1, 1, 10, 0, 0)
    views = spark.createDataFrame([
        (2, "s", 1, 10, "1.0", "Home", D(2025, 1, 1), t0),
        (1, "s", 1, 10, "1.0", "Login", D(2025, 1, 1), t0),           # same start, lower id first
        (3, "s", 1, 10, "1.0", "cart ", D(2025, 1, 1), t0 + dt.timedelta(seconds=5)),
    ], "id bigint, session_id string, product_id bigint, channel_id bigint, version string, page string, "
       "date date, start_millis timestamp_ntz")
    edges = {(r.from_page, r.to_page, r.jump): r["count"]
             for r in paths.page_transitions(paths.daily_transitions(views)).collect()}
    assert edges == {("login", "home", 1): 1, ("home", "cart", 2): 1, ("cart", paths.EXIT_PAGE, 3): 1}


def test_edge_counts_sum_to_page_views(spark):
    views = spark.createDataFrame(
        [(i, f"s{i % 3}", 1, 10, "1.0", f"p{i % 4}", D(2025, 1, 1 + i % 2), dt.datetime(2025, 1, 1, 0, i))
         for i in range(20)],
        "id bigint, session_id string, product_id bigint, channel_id bigint, version string, page string, "
        "date date, start_millis timestamp_ntz")
    total = paths.page_transitions(paths.daily_transitions(views)).agg(F.sum("count")).first()[0]
    assert total == 20


def test_device_names_fold_ascii_letters_only(spark):
    from appmetrics.operators.dimensions import dim_device_brand

    launches = spark.createDataFrame([("LUMÉ 5 ",), ("lumé 5",), ("Lumé 5",), ("lumÉ 5",), ("",), (None,)], "devicename string")
    first = dim_device_brand(launches)
    assert {r.devicename for r in first.collect()} == {"lumÉ 5", "lumé 5", ""}
    assert sorted(dim_device_brand(launches, first).collect()) == sorted(first.collect())
