"""Queries with no reference SQL, checked against brute-force versions."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from appmetrics.operators import alerts, funnels, sketches
from appmetrics.plans import reports
from appmetrics.plans.feedset import FeedSet


def test_sketch_estimates_are_close_to_exact(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    lf = FeedSet(spark, root).launch_facts
    exact = lf.groupBy("product_id", "date").agg(F.countDistinct("deviceid").alias("exact"))
    est = sketches.approx_daily_active_users(sketches.daily_device_sketches(lf))
    j = exact.join(est, ["product_id", "date"], "full_outer").collect()
    assert all(r.exact is not None and r.startusers_estimate is not None for r in j)
    assert all(abs(r.startusers_estimate - r.exact) <= 0.02 * r.exact + 1 for r in j)


def _brute_funnels(events: list[tuple], steps: dict[int, list[int]]) -> dict[tuple, int]:
    """Devices reaching each step, walking each device's events in time order."""
    out = {}
    for app, seq in steps.items():
        devices = {d for (p, d, _, _) in events if p == app}
        reached = {k: 0 for k in range(1, len(seq) + 1)}
        for d in devices:
            mine = sorted((t, e) for (p, dd, e, t) in events if p == app and dd == d)
            at, k = None, 1
            while k <= len(seq):
                hits = [t for (t, e) in mine if e == seq[k - 1] and (at is None or t >= at)]
                if not hits:
                    break
                at = min(hits)
                reached[k] += 1
                k += 1
        for k, n in reached.items():
            out[(app, k)] = n
    return out


def test_funnels_match_brute_force(spark):
    t = dt.datetime(2025, 1, 1)
    # Made-up events: (product_id, deviceid, event_id, clientdate).
    events = [
        (1, "a", 10, t), (1, "a", 11, t + dt.timedelta(minutes=1)), (1, "a", 12, t + dt.timedelta(minutes=2)),
        (1, "b", 11, t), (1, "b", 10, t + dt.timedelta(minutes=1)),          # step 2 before step 1: stops at 1
        (1, "c", 10, t), (1, "c", 11, t),                                    # same instant counts
        (1, "", 10, t), (1, "", 12, t),                                      # skips step 2
        (2, "a", 20, t), (2, "a", 21, t - dt.timedelta(days=1)),
        (2, "d", 21, t),
    ]
    steps = {1: [10, 11, 12], 2: [20, 21]}
    ev = spark.createDataFrame([(p, d, e, c, 1) for (p, d, e, c) in events],
                               "product_id bigint, deviceid string, event_id bigint, clientdate timestamp_ntz, "
                               "num bigint")
    st = spark.createDataFrame([(p, p, k + 1, e) for p, seq in steps.items() for k, e in enumerate(seq)],
                               "funnel_id bigint, product_id bigint, step int, event_id bigint")
    fn = spark.createDataFrame([(p, p, 2.5) for p in steps], "funnel_id bigint, product_id bigint, unit_value double")
    got = {(r.product_id, r.step): (r.devices, r.value) for r in funnels.event_funnels(ev, fn, st).collect()}
    want = _brute_funnels(events, steps)
    assert {k: v[0] for k, v in got.items()} == want
    assert all(v[1] == v[0] * 2.5 for v in got.values())


def test_alerts_tell_a_surge_from_chance(spark):
    # Made-up launches: a busy app that triples on its last day, and a small one that goes from 1 to 3.
    day = dt.datetime(2025, 1, 1)
    rows = [(key, day + dt.timedelta(days=d)) for key, usual in (("busy", 40), ("small", 1)) for d in range(9)
            for _ in range(usual * (3 if d == 8 else 1))]
    launches = spark.createDataFrame(rows, "productkey string, date timestamp_ntz")
    keys = spark.createDataFrame([("busy", 1), ("small", 2)], "productkey string, product_id bigint")
    products = spark.createDataFrame([(1, 1), (2, 1)], "id bigint, active int")
    got = alerts.usage_alerts(launches, keys, products).collect()
    assert [(r.product_id, r.date, r.actual) for r in got] == [(1, dt.date(2025, 1, 9), 120)]


def test_estimates_are_exact_for_few_devices_and_count_the_empty_id(spark):
    # Made-up launches over two days of one month, one of them without a device id.
    facts = spark.createDataFrame([(1, dt.date(2025, 1, d), x) for d, x in ((1, ""), (1, "a"), (2, ""), (2, "b"))],
                                  "product_id bigint, date date, deviceid string")
    days = sketches.daily_device_sketches(facts)
    assert [round(r.startusers_estimate) for r in sketches.approx_daily_active_users(days).collect()] == [2, 2]
    assert [round(r.activeusers_estimate) for r in sketches.approx_monthly_active_users(days).collect()] == [3]


def test_usage_alerts_match_brute_force(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fs = FeedSet(spark, root)
    got = reports.usage_alerts(spark, root).toPandas()
    daily = alerts.app_daily_launches(fs.launches, fs.table("app_keys"), fs.table("products")).toPandas()
    hi = daily["date"].max()
    want = []
    for app, g in daily.groupby("product_id"):
        counts = dict(zip(g["date"], g["actual"]))
        lo = g["date"].min()
        d = lo + dt.timedelta(days=7)
        while d <= hi:
            expected = sum(counts.get(d - dt.timedelta(days=i), 0) for i in range(1, 8)) / 7.0
            actual = counts.get(d, 0)
            usual = (max(expected, 1.0) * 8 / 7) ** 0.5
            if expected > 0 and abs(actual - expected) / expected > 0.5 and abs(actual - expected) > 4 * usual:
                want.append((app, d, actual))
            d += dt.timedelta(days=1)
    got_rows = sorted((int(r.product_id), r.date, int(r.actual)) for r in got.itertuples())
    assert got_rows == sorted((int(a), d, int(n)) for a, d, n in want)
