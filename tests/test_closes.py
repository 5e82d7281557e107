"""Tables that the closes keep up to date, against the same tables computed from all rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
import random
import uuid

import pytest
from compare import canon_rows

from appmetrics.operators import paths
from appmetrics.operators.facts import LAUNCH_FACT_COLUMNS
from appmetrics.plans import jobs
from appmetrics.sources.warehouse import Warehouse

LAUNCHES = "id long, date date, product_id long, channel_id long, deviceid string"
VIEWS = "id long, date date, product_id long, channel_id long, version string, session_id string, start_millis long, page string"


@pytest.fixture
def wh(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / uuid.uuid4().hex))


def day(month: int, number: int) -> dt.date:
    return dt.date(2026, month, number)


def close(wh, period: str, start: dt.date) -> None:
    """The part of a close that concerns active users."""
    jobs.refresh_active_users(wh, period, start, start)
    jobs.refresh_snapshot(wh, period, jobs._shift(jobs._shift(start, period, 1), "day", -1))


def test_levels_after_a_date_is_redone_equal_a_full_run(spark, wh):
    rng = random.Random(2)

    def views(date, first_id):
        return [(first_id + k, date, 1, 1, rng.choice(["1", "2"]), rng.choice(["s", "t", ""]), rng.randint(0, 9), rng.choice("ABC"))
                for k in range(12)]
    monday, tuesday, again = views(day(2, 2), 0), views(day(2, 3), 100), views(day(2, 2), 200)[:4]
    for rows in (monday, tuesday, again):
        jobs.store_paths(wh, spark.createDataFrame(rows, VIEWS))
    want = paths.path_levels(paths.page_transitions(paths.daily_transitions(spark.createDataFrame(tuesday + again, VIEWS))))
    assert canon_rows(wh.read("path_levels").select(*want.columns).collect()) == canon_rows(want.collect())
