"""Warehouse jobs: the hourly load, the nightly and period closes, late data and backfill.

Every job reads the raw feeds through a :class:`~appmetrics.plans.feedset.FeedSet`
and the warehouse tables through a :class:`~appmetrics.sources.warehouse.Warehouse`,
writes with replay-safe modes (append of unseen ids, dynamic partition
overwrite of the dates it recomputes, upsert by key) and logs every write in
the ``run_log`` table.

* :func:`refresh_dimensions` - add unseen members to every dimension,
  overwrite product and event attributes from the catalogue.
* :func:`load_facts` - load the four fact tables from one arrival window.
* :func:`summarize_dates` - sessions, daily and hourly KPIs, launch
  frequency, pages, breakdowns and event and error totals for a date range.
* :func:`close_day` / :func:`close_week` / :func:`close_month` - paths,
  cohort retention and active users for a closed period.
* :func:`repair_new_user_flags` - clear new-user flags that late rows made wrong.
* :func:`reprocess_late_data` - refresh whatever late-arriving rows changed.
* :func:`full_backfill` - rebuild everything from the whole feed history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appmetrics.operators import dimensions as dims
from appmetrics.operators import engagement, facts as fx, kpis, paths, retention, users
from appmetrics.plans.feedset import FeedSet
from appmetrics.plans.loads import (
    FIRST_APP,
    LoadResult,
    changed_dates,
    clear_changed,
    launch_fact_table,
    load_feed_slice,
    load_launch_slice,
    mark_changed,
    merge_first_launches,
    on_dates,
)
from appmetrics.sources.warehouse import Warehouse

PERIOD_TABLES = {
    "day": "daily_cohort_retention",
    "week": "weekly_cohort_retention",
    "month": "monthly_cohort_retention",
}
MOVES = "page_transitions_daily"
SNAPSHOT = "active_users_snapshot"
RETENTION_KEY = ["cohort_start", "product_id", "version", "channel_name"]


def _as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d)[:10])


def _between(df: DataFrame, start, end, column: str = "date") -> DataFrame:
    return df.filter((F.col(column) >= F.lit(_as_date(start))) & (F.col(column) <= F.lit(_as_date(end))))


# -- dimensions -------------------------------------------------------------------


# Natural key of each append-only dimension.
DIMENSION_KEYS = {
    "dim_location": ["country", "region", "city"],
    "dim_device_brand": ["devicename"],
    "dim_os_version": ["osversion"],
    "dim_language": ["language"],
    "dim_resolution": ["resolution"],
    "dim_network": ["network"],
    "dim_carrier": ["mccmnc"],
    "dim_page": ["product_id", "page"],
    "dim_error_title": ["title"],
}


def refresh_dimensions(fs: FeedSet, wh: Warehouse) -> None:
    """Add unseen members to every dimension; overwrite product and event attributes.

    Append-only dimensions write just their new members, so existing members
    keep their keys and attributes.  The product and event dimensions are
    rewritten whole (they are catalogue-sized).
    """
    launches = fs.launches_raw
    builders = {
        "dim_location": lambda cur: dims.dim_location(launches, cur),
        "dim_device_brand": lambda cur: dims.dim_device_brand(launches, cur),
        "dim_os_version": lambda cur: dims.dim_os_version(launches, cur),
        "dim_language": lambda cur: dims.dim_language(launches, cur),
        "dim_resolution": lambda cur: dims.dim_resolution(launches, cur),
        "dim_network": lambda cur: dims.dim_network(launches, cur),
        "dim_carrier": lambda cur: dims.dim_carrier(fs.table("carriers"), launches, cur),
        "dim_page": lambda cur: dims.dim_page(fs.table("page_views"), fs.table("app_keys"), cur),
        "dim_error_title": lambda cur: dims.dim_error_title(fs.table("error_reports"), cur),
    }
    for name, build in builders.items():
        current = wh.read(name)
        if current is None:
            wh.replace(name, build(None), step=f"create {name}")
            continue
        key = DIMENSION_KEYS[name]
        new = build(current).join(current.select(*key), key, "left_anti")
        wh.append(name, new.select(*current.columns), step=f"extend {name}")
    wh.replace("dim_product", dims.dim_product(launches, fs.keys, wh.read("dim_product")), step="refresh dim_product")
    wh.replace("dim_event", dims.dim_event(fs.table("event_definitions"), wh.read("dim_event")),
               step="refresh dim_event")


# -- facts -------------------------------------------------------------------------


def load_facts(fs: FeedSet, wh: Warehouse, start=None, end=None) -> LoadResult:
    """Load launches, page views, errors and custom events that arrived in ``[start, end]``.

    Open bounds take every row.  Page views, errors and events are resolved
    against every launch of the feed (loaded or not), as their fact rules say.
    """
    result = load_launch_slice(wh, fs.arrivals("launches", start, end), fs.keys)
    load_feed_slice(wh, "page_view_facts",
                    fx.page_view_facts(fs.arrivals("page_views", start, end), fs.launches_raw, fs.keys), result)
    load_feed_slice(wh, "error_facts",
                    fx.error_facts(fs.arrivals("error_reports", start, end), fs.launches_raw, fs.keys, keep_device=True), result)
    load_feed_slice(wh, "event_facts",
                    fx.event_facts(fs.arrivals("custom_events", start, end), fs.launches_raw, fs.keys,
                                   fs.table("event_definitions")), result)
    return result


def fact_date_bounds(wh: Warehouse) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest date over the launch and page-view facts."""
    parts = [t.select("date") for t in (wh.read("launch_facts"), wh.read("page_view_facts")) if t is not None]
    if not parts:
        return None, None
    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    row = u.agg(F.min("date"), F.max("date")).first()
    return row[0], row[1]


# -- summaries -----------------------------------------------------------------------


def summarize_dates(fs: FeedSet, wh: Warehouse, start, end) -> None:
    """Recompute every per-date summary for dates in ``[start, end]``; safe to repeat.

    Running totals in the daily KPIs include all history before ``start``.
    """
    lf = launch_fact_table(wh)
    pvf = wh.read("page_view_facts")
    if lf is None or pvf is None:
        return
    # Setting the flags takes joins, so the range's launches are stored once for all its summaries.
    lf_r, pvf_r = _between(lf, start, end).checkpoint(eager=True), _between(pvf, start, end)
    sessions = engagement.session_durations(pvf_r)
    wh.overwrite_partitions("session_durations", sessions, step="session_durations")
    all_sessions = wh.read("session_durations")
    # Daily KPI rows exist for idle dates too, over decades if a clock is wrong, so these tables hold one partition per
    # year. The other dates of the first and last year are written back as stored.
    first, last = _as_date(start), _as_date(end)
    for grain, table in (("app", "app_daily_kpis"), ("channel", "channel_daily_kpis"),
                         ("version", "version_daily_kpis")):
        rows = kpis.daily_kpis(lf, all_sessions, grain, first, last).withColumn("year", F.year("date"))
        stored = wh.read(table)
        if stored is not None:
            outside = (F.col("date") < F.lit(first)) | (F.col("date") > F.lit(last))
            rows = rows.unionByName(stored.filter(F.col("year").isin([first.year, last.year]) & outside))
        wh.overwrite_partitions(table, rows, "year", step=table)
    first_dates = wh.read(FIRST_APP).select("product_id", "deviceid", F.col("date").alias("first_date"))
    wh.overwrite_partitions("hourly_kpis", kpis.hourly_kpis(lf_r, first_dates), step="hourly_kpis")
    wh.overwrite_partitions("session_length_histogram", engagement.session_length_histogram(sessions),
                            step="session_length_histogram")
    wh.overwrite_partitions("launch_frequency", engagement.launch_frequency(lf_r), step="launch_frequency")
    wh.overwrite_partitions("page_stats", engagement.page_stats(pvf_r, fs.active_pairs), step="page_stats")
    for by in engagement.BREAKDOWNS:
        wh.overwrite_partitions(f"{by}_breakdown", engagement.breakdown(lf_r, by), step=f"{by}_breakdown")
    evf = wh.read("event_facts")
    if evf is not None:
        wh.overwrite_partitions("event_totals", engagement.event_totals(_between(evf, start, end)),
                                step="event_totals")
    ef = wh.read("error_facts")
    if ef is not None:
        ef_r = _between(ef, start, end)
        wh.overwrite_partitions("error_daily_counts", engagement.error_daily_counts(ef_r),
                                step="error_daily_counts")
        wh.overwrite_partitions("error_rate_by_version", engagement.error_rate_by_version(ef_r, lf_r),
                                step="error_rate_by_version")


# -- closes ------------------------------------------------------------------------------


def _shift(d: dt.date, period: str, n: int) -> dt.date:
    if period == "day":
        return d + dt.timedelta(days=n)
    if period == "week":
        return d + dt.timedelta(days=7 * n)
    m = d.year * 12 + d.month - 1 + n
    return dt.date(m // 12, m % 12 + 1, 1)


def _period_of(d: dt.date, period: str) -> dt.date:
    if period == "day":
        return d
    if period == "week":
        return d - dt.timedelta(days=(d.weekday() + 1) % 7)
    return d.replace(day=1)


def refresh_retention(fs: FeedSet, wh: Warehouse, period: str, first: dt.date, last: dt.date,
                      depth: int = retention.RETENTION_DEPTH) -> None:
    """Recompute the cohorts of periods ``first..last`` and upsert their rows.

    Only launches from the first cohort period to ``depth`` periods after the
    last can contribute, so the facts are pruned to that date range.
    """
    lo, hi = _period_of(first, period), _period_of(last, period)
    lf = launch_fact_table(wh)
    if lf is None:
        return
    horizon = _shift(_shift(hi, period, depth + 1), "day", -1)
    cells = retention.cohort_retention(_between(lf, lo, horizon), fs.channel_names, period, depth)
    cells = _between(cells, lo, hi, "cohort_start")
    table = PERIOD_TABLES[period]
    current = wh.read(table)
    if current is None:
        wh.replace(table, cells, step=f"{table} {lo}..{hi}")
        return
    kept = current.filter(~((F.col("cohort_start") >= F.lit(lo)) & (F.col("cohort_start") <= F.lit(hi))))
    wh.replace(table, kept.unionByName(cells), step=f"{table} {lo}..{hi}")


def refresh_active_users(wh: Warehouse, period: str, first: dt.date, last: dt.date) -> None:
    """Upsert active users per app and per app and channel for periods ``first..last``."""
    lf = launch_fact_table(wh)
    if lf is None:
        return
    lo, hi = _period_of(first, period), _period_of(last, period)
    end = _shift(_shift(hi, period, 1), "day", -1)
    upto = lf.filter(F.col("date") <= F.lit(end))
    for by_channel in (False, True):
        name = f"{period}ly_{'channel_' if by_channel else ''}active_users"
        scope = ["product_id", "channel_id"] if by_channel else ["product_id"]
        rows = _between(retention.active_users(upto, period, by_channel), lo, hi, "period_start")
        wh.upsert(name, rows, [*scope, "period_start"], step=f"{name} {lo}..{hi}")


def refresh_snapshot(wh: Warehouse, period: str, as_of=None) -> None:
    """Give each app in the snapshot of active users its latest ``period`` that ended by ``as_of`` and is stored.

    Only the columns of ``period`` are touched, and an app never goes back to an earlier period. Without ``as_of``,
    the latest period in the snapshot is refreshed, or nothing if there is none.
    """
    begin, devices, percent = f"{period}_start", f"{period}_activeuser", f"{period}_percent"
    stored, periods, firsts = wh.read(SNAPSHOT), wh.read(f"{period}ly_active_users"), wh.read(FIRST_APP)
    if as_of is None and stored is not None:
        latest = stored.agg(F.max(begin)).first()[0]
        as_of = latest and _shift(_shift(latest, period, 1), "day", -1)
    if as_of is None or periods is None or firsts is None:
        return
    rows = retention.latest_active_users(periods, firsts, period, as_of)
    if stored is not None:
        known = stored.select("product_id", F.col(begin).alias("known_start"))
        rows = rows.join(known, "product_id", "left").filter(
            F.col("known_start").isNull() | (F.col(begin) >= F.col("known_start"))).drop("known_start")
    other = "month" if period == "week" else "week"
    rows = rows.select("*", F.lit(None).cast("date").alias(f"{other}_start"), F.lit(0).cast("bigint").alias(f"{other}_activeuser"),
                       F.lit(0.0).alias(f"{other}_percent"))
    wh.upsert(SNAPSHOT, rows, ["product_id"], [begin, devices, percent], step=f"{SNAPSHOT} {period} {as_of}")


def store_paths(wh: Warehouse, views: DataFrame) -> None:
    """Store the page moves of all dates in ``views``, and the levels over every stored date.

    ``views`` holds these dates whole. Levels are minima, which can't be taken back when a date is redone, so they come
    from the stored moves per date; page views of other dates aren't read.
    """
    wh.overwrite_partitions(MOVES, paths.daily_transitions(views), step=MOVES)
    moves = wh.read(MOVES)
    if moves is not None:
        wh.replace("path_levels", paths.path_levels(moves), step="path_levels")


def close_day(fs: FeedSet, wh: Warehouse, day, lookback: int = 7) -> None:
    """Nightly close: page paths of the day and path levels, day cohorts whose cells the day can
    change, and the repair of new-user flags over the last ``lookback`` days."""
    day = _as_date(day)
    pvf = wh.read("page_view_facts")
    if pvf is not None:
        store_paths(wh, _between(pvf, day, day))
    repair_new_user_flags(wh, day, lookback)
    refresh_retention(fs, wh, "day", day - dt.timedelta(days=retention.RETENTION_DEPTH), day)


def close_week(fs: FeedSet, wh: Warehouse, week_start) -> None:
    """Weekly close: the week's cohort and the earlier cohorts it returns to, active users and their snapshot."""
    ws = _period_of(_as_date(week_start), "week")
    refresh_retention(fs, wh, "week", _shift(ws, "week", -retention.RETENTION_DEPTH), ws)
    refresh_active_users(wh, "week", ws, ws)
    refresh_snapshot(wh, "week", _shift(ws, "day", 6))


def close_month(fs: FeedSet, wh: Warehouse, month_start) -> None:
    """Monthly close: the month's cohort and the earlier cohorts it returns to, active users and their snapshot."""
    ms = _period_of(_as_date(month_start), "month")
    refresh_retention(fs, wh, "month", _shift(ms, "month", -retention.RETENTION_DEPTH), ms)
    refresh_active_users(wh, "month", ms, ms)
    refresh_snapshot(wh, "month", _shift(_shift(ms, "month", 1), "day", -1))


def repair_new_user_flags(wh: Warehouse, day, lookback: int = 7) -> int:
    """Move new-user flags to the earliest launch wherever ``[day - lookback, day]`` holds an earlier one than
    the stored first launch. Reads only these dates; returns the number of dates whose flags moved."""
    day, facts = _as_date(day), wh.read("launch_facts")
    if facts is None:
        return 0
    found = LoadResult()
    firsts = merge_first_launches(wh, _between(facts, day - dt.timedelta(days=lookback), day), found)
    mark_changed(wh, "launch_facts", found.launch_dates)
    for state, rows in firsts.items():
        wh.replace(state, rows, step="repair new-user flags")
    return len(found.launch_dates)


# -- late data and backfill -----------------------------------------------------------------


def reprocess_late_data(fs: FeedSet, wh: Warehouse, start, end, until=None) -> LoadResult:
    """Load rows that arrived in ``[start, end]`` and refresh what they changed.

    Summaries are recomputed from the earliest date a late row touched to
    ``until`` (default: the latest fact date) or the latest such date, since
    running totals move. A return launch counts in the cohorts of the periods
    before it, so these are refreshed from that many periods earlier.

    What earlier loads changed and no run has summarised since is refreshed as well, so a run that stopped is made good by the next.
    """
    result = load_facts(fs, wh, start, end)
    hi = _as_date(until) if until is not None else fact_date_bounds(wh)[1]
    due = changed_dates(wh)
    touched = set().union(*due.values())
    if not touched:
        return result
    lo, hi = min(touched), max(hi, *touched)
    summarize_dates(fs, wh, lo, hi)
    for period in ("day", "week", "month"):
        earliest = max(_period_of(lo, period), dt.date(1, 12, 31))
        refresh_retention(fs, wh, period, _shift(earliest, period, -retention.RETENTION_DEPTH), hi)
    for period in ("week", "month"):
        refresh_active_users(wh, period, lo, hi)
        refresh_snapshot(wh, period)
    views = wh.read("page_view_facts")
    if views is not None and due["page_view_facts"]:
        store_paths(wh, on_dates(views, due["page_view_facts"]))
    wh.replace("device_first_seen", users.device_first_seen(launch_fact_table(wh)), step="device_first_seen")
    clear_changed(wh)
    return result


def full_backfill(fs: FeedSet, wh: Warehouse) -> None:
    """Rebuild every dimension, fact and summary from the whole feed history."""
    refresh_dimensions(fs, wh)
    load_facts(fs, wh)
    lo, hi = fact_date_bounds(wh)
    if lo is None:
        return
    summarize_dates(fs, wh, lo, hi)
    store_paths(wh, wh.read("page_view_facts"))
    lf = launch_fact_table(wh)
    for period, table in PERIOD_TABLES.items():
        wh.replace(table, retention.cohort_retention(lf, fs.channel_names, period), step=table)
    for period in ("week", "month"):
        for by_channel in (False, True):
            name = f"{period}ly_{'channel_' if by_channel else ''}active_users"
            wh.replace(name, retention.active_users(lf, period, by_channel), step=name)
        refresh_snapshot(wh, period, hi)
    wh.replace("device_first_seen", users.device_first_seen(lf), step="device_first_seen")
    clear_changed(wh)


def arrival_windows(fs: FeedSet, count: int, overlap: dt.timedelta = dt.timedelta(days=1)) -> list:
    """``count`` arrival windows covering the launch feed's whole arrival range,
    each overlapping the next by ``overlap`` (one small aggregate job)."""
    row = fs.launches_raw.agg(F.min("insertdate"), F.max("insertdate")).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return []
    step = (hi - lo) / count
    out = []
    for i in range(count):
        s = lo + step * i
        e = hi if i == count - 1 else lo + step * (i + 1) + overlap
        out.append((s, e))
    return out


def incremental_launch_load(fs: FeedSet, wh: Warehouse, windows: list) -> DataFrame:
    """Load launch facts window by window of arrival time; return the fact table.

    Windows may overlap, share bounds, repeat or come in any order: ids
    already loaded are skipped and flags are recomputed after each window.
    """
    for start, end in windows:
        load_launch_slice(wh, fs.arrivals("launches", start, end), fs.keys)
    lf = launch_fact_table(wh)
    return lf.select("id", "date", "product_id", "channel_id", "version", "deviceid", "isnew", "isnew_channel")


def period_starts(lo: dt.date, hi: dt.date, period: str) -> list[dt.date]:
    out, p = [], _period_of(lo, period)
    while p <= hi:
        out.append(p)
        p = _shift(p, period, 1)
    return out
