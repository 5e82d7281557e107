"""A file stream with a stop and restart ends with the batch result, and replays change nothing."""

from __future__ import annotations

import os
import uuid

from compare import canon_rows
from pyspark.sql import functions as F

from appmetrics.operators import facts as fx
from appmetrics.operators.catalogue import bounded_broadcast, key_catalogue
from appmetrics.plans import reports
from appmetrics.plans.feedset import FeedSet
from appmetrics.sources.warehouse import Warehouse, checkpoint_root
from appmetrics.streaming.ingest import StreamingWarehouse, feed_stream, run_available

HOURLY = ["product_id", "channel_id", "version", "date", "hour", "sessions", "startusers", "newusers"]


def test_stream_with_restart_equals_batch(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    fs = FeedSet(spark, root)
    base = os.path.join(checkpoint_root(spark), f"stream-test-{uuid.uuid4().hex[:8]}")
    landing, ckpt = os.path.join(base, "landing"), os.path.join(base, "ckpt")
    sw = StreamingWarehouse(Warehouse(spark, os.path.join(base, "wh")),
                            bounded_broadcast(key_catalogue(fs.catalogue)), ["hourly_kpis"])
    raw = fs.table("launches")
    bucket = F.pmod(F.xxhash64("id"), F.lit(4))
    for first, last in ((0, 2), (2, 4)):
        for b in range(first, last):
            raw.filter(bucket == b).coalesce(1).write.mode("append").parquet(landing)
        run_available(feed_stream(spark, landing, "launches", files_per_batch=1), sw.on_launches, ckpt)

    batch = reports.hourly_kpis(spark, root)
    assert canon_rows(sw.table("hourly_kpis").select(*HOURLY).collect()) == canon_rows(batch.collect())
    flags = sw.table("launch_facts").select("id", "isnew", "isnew_channel")
    want = reports.launch_facts(spark, root).select("id", "isnew", "isnew_channel")
    assert canon_rows(flags.collect()) == canon_rows(want.collect())

    # Replaying a batch (as after a failure) appends nothing and keeps the flags.
    before = sw.table("launch_facts").count()
    sw.on_launches(raw.filter(bucket == 1), 99)
    assert sw.table("launch_facts").count() == before
    assert canon_rows(sw.table("launch_facts").select("id", "isnew", "isnew_channel").collect()) == canon_rows(
        want.collect())


def test_errors_and_events_wait_for_their_launches(spark, data_dir):
    fs = FeedSet(spark, os.path.join(data_dir, "sf0.001"))
    some = lambda feed: fs.feed(feed).filter(F.pmod(F.xxhash64("id"), F.lit(20)) == 0).checkpoint()
    launches, errors, events = some("launches"), some("error_reports"), some("custom_events")
    definitions = fs.table("event_definitions")
    sw = StreamingWarehouse(Warehouse(spark, os.path.join(checkpoint_root(spark), f"waiting-{uuid.uuid4().hex[:8]}")),
                            fs.keys, definitions=definitions)
    half = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(2)) == 0
    sw.on_error_reports(errors, 0)
    sw.on_custom_events(events.filter(half), 0)
    sw.on_launches(launches.filter(half), 0)
    sw.on_custom_events(events, 1)  # repeats the rows of the first batch
    sw.on_launches(launches.filter(~half), 1)
    want = {"error_facts": fx.error_facts(errors, launches, fs.keys, keep_device=True),
            "event_facts": fx.event_facts(events, launches, fs.keys, definitions)}
    for table, rows in want.items():
        assert rows.count() > 0
        assert canon_rows(sw.table(table).select(*rows.columns).collect()) == canon_rows(rows.collect())
