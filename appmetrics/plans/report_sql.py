"""Reference SQL for the report queries, written plainly for DuckDB.

Each constant is one self-contained statement over the input tables registered
as views under their own names (``launches``, ``app_keys``, ...).  They restate
what each report returns in the most direct relational form -- window
functions, correlated filters, generated date series -- with no regard for
scale, so the Spark operators can be checked against them on small tables.

Reports whose output holds hash keys or estimates have no constant here; their
tests check laws instead (uniqueness, stability, error bounds).
"""

from __future__ import annotations

# -- shared building blocks ---------------------------------------------------
# Each block is one or more CTEs; ``_with`` joins the blocks a statement needs.


def _with(*blocks: str) -> str:
    return "WITH " + ",\n".join(b.strip() for b in blocks) + "\n"


# One row per app key with its app, channel and catalogue-validity flags.
_KEYS = """
keys AS (
  SELECT ak.productkey, ak.product_id, ak.channel_id, p.active AS product_active,
         c.active AS channel_active, c.channel_name,
         (cg.id IS NOT NULL AND pf.id IS NOT NULL) AS resolvable
  FROM app_keys ak
  LEFT JOIN products p ON p.id = ak.product_id
  LEFT JOIN channels c ON c.channel_id = ak.channel_id
  LEFT JOIN categories cg ON cg.id = p.category
  LEFT JOIN platforms pf ON pf.id = c.platform
)"""

# Distinct (productkey, normalised version) pairs over every launch row.
_LAUNCH_VERSIONS = """
launch_versions AS (
  SELECT DISTINCT productkey, lower(rtrim(version)) AS vkey FROM launches WHERE version IS NOT NULL
)"""

# Distinct launches with their key and the first reason each fails to load (NULL if it loads).
_CLASSIFIED = """
dl AS (SELECT DISTINCT ON (id) * FROM launches),
classified AS (
  SELECT dl.*, k.product_id, k.channel_id,
         CASE
           WHEN k.productkey IS NULL THEN 'unknown_key'
           WHEN coalesce(k.product_active = 1 AND k.channel_active = 1, false) = false THEN 'inactive'
           WHEN NOT k.resolvable THEN 'catalogue_gap'
           WHEN dl.version IS NULL THEN 'no_version'
           WHEN dl.osversion IS NULL OR dl.devicename IS NULL OR dl.resolution IS NULL
                OR dl.language IS NULL OR dl.service_supplier IS NULL OR dl.network IS NULL
                OR dl.country IS NULL THEN 'missing_attribute'
         END AS reason
  FROM dl LEFT JOIN keys k ON k.productkey = dl.productkey
)"""

# Launch facts ``lf``; needs _KEYS and _CLASSIFIED.
_LF = """
lf0 AS (
  SELECT id, date AS event_time, CAST(date AS DATE) AS date, CAST(hour(date) AS INTEGER) AS hour,
         product_id, channel_id, rtrim(version) AS version, coalesce(deviceid, '') AS deviceid,
         lower(rtrim(osversion)) AS osversion, lower(rtrim(devicename)) AS devicename,
         lower(rtrim(resolution)) AS resolution, lower(rtrim(language)) AS language,
         lower(rtrim(service_supplier)) AS service_supplier, lower(rtrim(network)) AS network,
         lower(rtrim(country)) AS country,
         CASE WHEN coalesce(rtrim(region), '') = '' THEN 'unknown' ELSE lower(rtrim(region)) END AS region,
         CASE WHEN coalesce(rtrim(city), '') = '' THEN 'unknown' ELSE lower(rtrim(city)) END AS city
  FROM classified WHERE reason IS NULL
),
lf AS (
  SELECT *,
         CASE WHEN row_number() OVER (PARTITION BY product_id, deviceid ORDER BY date, id) = 1
              THEN 1 ELSE 0 END AS isnew,
         CASE WHEN row_number() OVER (PARTITION BY product_id, channel_id, deviceid ORDER BY date, id) = 1
              THEN 1 ELSE 0 END AS isnew_channel
  FROM lf0
)"""

_LAUNCH_FACTS = (_KEYS, _CLASSIFIED, _LF)

# Page-view facts ``pvf``; needs _KEYS and _LAUNCH_VERSIONS.
_PVF = """
pvf AS (
  SELECT pv.id, pv.session_id, k.product_id, k.channel_id, rtrim(pv.version) AS version,
         pv.activities AS page, CAST(pv.start_millis AS DATE) AS date, pv.start_millis, pv.end_millis,
         pv.duration
  FROM (SELECT DISTINCT ON (id) * FROM page_views) pv
  JOIN keys k ON k.productkey = pv.appkey AND k.resolvable
  WHERE EXISTS (SELECT 1 FROM launch_versions v
                WHERE v.productkey = pv.appkey AND v.vkey = lower(rtrim(pv.version)))
)"""

_PAGE_VIEW_FACTS = (_KEYS, _LAUNCH_VERSIONS, _PVF)

# Error facts ``ef`` (with the reporting device); needs _KEYS and _LAUNCH_VERSIONS.
_EF = """
ef AS (
  SELECT e.id, k.product_id, k.channel_id, rtrim(e.version) AS version, CAST(e.time AS DATE) AS date,
         e.time, e.activity AS page, e.title, e.stacktrace, e.isfix,
         lower(rtrim(e.os_version)) AS os_version, lower(rtrim(e.device)) AS device,
         coalesce(e.deviceid, '') AS deviceid, e.appkey, e.session_id
  FROM (SELECT DISTINCT ON (id) * FROM error_reports) e
  JOIN keys k ON k.productkey = e.appkey AND k.resolvable AND k.product_active = 1 AND k.channel_active = 1
  WHERE EXISTS (SELECT 1 FROM launch_versions v
                WHERE v.productkey = e.appkey AND v.vkey = lower(rtrim(e.version)))
    AND EXISTS (SELECT 1 FROM launches l WHERE lower(rtrim(l.osversion)) = lower(rtrim(e.os_version)))
    AND EXISTS (SELECT 1 FROM launches l WHERE lower(rtrim(l.devicename)) = lower(rtrim(e.device)))
)"""

_ERROR_FACTS = (_KEYS, _LAUNCH_VERSIONS, _EF)

# Custom-event facts ``evf``; needs _KEYS and _LAUNCH_VERSIONS.
_EVF = """
evf AS (
  SELECT ce.id, k.product_id, k.channel_id, rtrim(ce.version) AS version, ce.event_id,
         CAST(ce.clientdate AS DATE) AS date, ce.clientdate, coalesce(ce.deviceid, '') AS deviceid,
         ce.num, ce.label, ce.attachment
  FROM (SELECT DISTINCT ON (id) * FROM custom_events) ce
  JOIN keys k ON k.productkey = ce.productkey AND k.resolvable AND k.product_active = 1 AND k.channel_active = 1
  JOIN event_definitions d ON d.event_id = ce.event_id AND d.product_id = k.product_id
  WHERE EXISTS (SELECT 1 FROM launch_versions v
                WHERE v.productkey = ce.productkey AND v.vkey = lower(rtrim(ce.version)))
)"""

_EVENT_FACTS = (_KEYS, _LAUNCH_VERSIONS, _EVF)

# Sessions with duration buckets; needs ``pvf``.
_SESSIONS = """
sd AS (
  SELECT product_id, channel_id, version, date, session_id, sum(duration) AS duration
  FROM pvf GROUP BY ALL
),
sessions AS (
  SELECT *, CASE
      WHEN duration >= 0 AND duration < 3000 THEN 1
      WHEN duration >= 3000 AND duration < 10000 THEN 2
      WHEN duration >= 10000 AND duration < 30000 THEN 3
      WHEN duration >= 30000 AND duration < 60000 THEN 4
      WHEN duration >= 60000 AND duration < 180000 THEN 5
      WHEN duration >= 180000 AND duration < 600000 THEN 6
      WHEN duration >= 600000 AND duration < 1800000 THEN 7
      WHEN duration >= 1800000 AND duration < 2147483647 THEN 8
      ELSE 0 END AS bucket
  FROM sd
)"""

# -- typed reads ----------------------------------------------------------------

READ_LAUNCHES = """
SELECT DISTINCT ON (id) id, date, insertdate, productkey, version, deviceid, useridentifier, session_id,
       osversion, devicename, resolution, language, service_supplier, network, country, region, city,
       lib_version
FROM launches"""

READ_PAGE_VIEWS = """
SELECT DISTINCT ON (id) id, session_id, start_millis, end_millis, duration, activities, appkey, version,
       deviceid, insertdate
FROM page_views"""

READ_CUSTOM_EVENTS = """
SELECT DISTINCT ON (id) id, deviceid, category, event, label, attachment, clientdate, productkey, num,
       event_id, version, session_id, insertdate
FROM custom_events"""

READ_ERROR_REPORTS = """
SELECT DISTINCT ON (id) id, appkey, device, os_version, activity, time, title, stacktrace, version, isfix,
       session_id, deviceid, insertdate
FROM error_reports"""

# -- dimensions without hash keys ---------------------------------------------------

DIM_EVENT = """
SELECT event_id, event_identifier, event_name, product_id, active FROM event_definitions"""

_WEEK_START = "CAST(date - CAST(dayofweek(date) AS INTEGER) AS DATE)"
_MONTH_START = "CAST(date_trunc('month', date) AS DATE)"

DIM_DATE = _with(*_LAUNCH_FACTS, """
days AS (
  SELECT CAST(d AS DATE) AS date
  FROM (SELECT min(date) AS lo, max(date) AS hi FROM lf) b,
       generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
)""") + f"""
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(month(date) AS INTEGER) AS month, CAST(strftime(date, '%U') AS INTEGER) AS week,
       CAST(dayofweek(date) AS INTEGER) AS dayofweek, CAST(day(date) AS INTEGER) AS day,
       {_WEEK_START} AS week_start, {_MONTH_START} AS month_start
FROM days"""

# -- facts ----------------------------------------------------------------------------

LAUNCH_FACTS = _with(*_LAUNCH_FACTS) + """
SELECT id, event_time, date, hour, product_id, channel_id, version, deviceid, osversion, devicename,
       resolution, language, service_supplier, network, country, region, city, isnew, isnew_channel
FROM lf"""

# The launch facts' keys and new-user flags: what incremental and streaming loads must end with.
LAUNCH_FACT_FLAGS = _with(*_LAUNCH_FACTS) + """
SELECT id, date, product_id, channel_id, version, deviceid, isnew, isnew_channel
FROM lf"""

REJECTED_LAUNCHES = _with(_KEYS, _CLASSIFIED) + """
SELECT id, reason FROM classified WHERE reason IS NOT NULL"""

PAGE_VIEW_FACTS = _with(*_PAGE_VIEW_FACTS) + """
SELECT id, session_id, product_id, channel_id, version, page, date, start_millis, end_millis, duration
FROM pvf"""

ERROR_FACTS = _with(*_ERROR_FACTS) + """
SELECT id, product_id, channel_id, version, date, time, page, title, stacktrace, isfix, os_version, device
FROM ef"""

EVENT_FACTS = _with(*_EVENT_FACTS) + """
SELECT id, product_id, channel_id, version, event_id, date, clientdate, deviceid, num, label, attachment
FROM evf"""

# -- devices ------------------------------------------------------------------------------

DEVICE_FIRST_SEEN = _with(*_LAUNCH_FACTS) + """
SELECT product_id, deviceid,
       max(CASE WHEN isnew = 1 THEN id END) AS first_id,
       max(CASE WHEN isnew = 1 THEN date END) AS first_date,
       max(CASE WHEN isnew = 1 THEN channel_id END) AS first_channel_id,
       max(CASE WHEN isnew = 1 THEN version END) AS first_version,
       max(date) AS last_date, count(*) AS launches
FROM lf GROUP BY product_id, deviceid"""

DEVICE_USER_MAP = """
SELECT deviceid, useridentifier, min(date) AS first_seen, max(date) AS last_seen, count(*) AS launches
FROM (SELECT DISTINCT ON (id) * FROM launches)
WHERE deviceid IS NOT NULL AND deviceid <> '' AND useridentifier IS NOT NULL AND useridentifier <> ''
GROUP BY deviceid, useridentifier"""

# -- daily and hourly KPIs -------------------------------------------------------------------


def _on(cols: list[str], a: str, b: str) -> str:
    return " AND ".join(f"{a}.{c} = {b}.{c}" for c in cols)


def _daily_kpis(group: list[str], new_flag: str, history: list[str]) -> str:
    """KPI statement for one grain.

    ``group`` is the grain's key columns and ``history`` the scope within
    which a device's launches on earlier dates are searched for a smaller
    version (the upgrade test).
    """
    g = ", ".join(group)
    sg = ", ".join(f"s.{c}" for c in group)
    return _with(*_LAUNCH_FACTS, _LAUNCH_VERSIONS, _PVF, _SESSIONS, f"""
launch_day AS (
  SELECT {g}, date, count(*) AS sessions, count(DISTINCT deviceid) AS startusers,
         sum({new_flag}) AS newusers
  FROM lf GROUP BY {g}, date
),
upgraded AS (
  SELECT {g}, date, count(DISTINCT deviceid) AS upgradeusers
  FROM lf t
  WHERE EXISTS (SELECT 1 FROM lf h WHERE {_on(history, 'h', 't')} AND h.deviceid = t.deviceid
                AND h.date < t.date AND h.version < t.version)
  GROUP BY {g}, date
),
usage AS (SELECT {g}, date, sum(duration) AS usingtime FROM sessions GROUP BY {g}, date),
active_dates AS (SELECT {g}, date FROM launch_day UNION SELECT {g}, date FROM usage),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM active_dates),
firsts AS (SELECT {g}, min(date) AS first_date FROM active_dates GROUP BY {g}),
spine AS (
  SELECT f.*, CAST(d AS DATE) AS date
  FROM firsts f, bounds b,
       generate_series(CAST(greatest(f.first_date, b.lo) AS TIMESTAMP), CAST(b.hi AS TIMESTAMP),
                       INTERVAL 1 DAY) g(d)
),
allrows AS (
  SELECT {sg}, s.date,
         coalesce(a.sessions, 0) AS sessions, coalesce(a.startusers, 0) AS startusers,
         coalesce(a.newusers, 0) AS newusers, coalesce(u.upgradeusers, 0) AS upgradeusers,
         coalesce(x.usingtime, 0) AS usingtime
  FROM spine s
  LEFT JOIN launch_day a ON {_on(group, 's', 'a')} AND a.date = s.date
  LEFT JOIN upgraded u ON {_on(group, 's', 'u')} AND u.date = s.date
  LEFT JOIN usage x ON {_on(group, 's', 'x')} AND x.date = s.date
)""") + f"""
SELECT {g}, date, sessions, startusers, newusers, upgradeusers,
       sum(newusers) OVER (PARTITION BY {g} ORDER BY date) AS allusers,
       sum(sessions) OVER (PARTITION BY {g} ORDER BY date) AS allsessions,
       usingtime
FROM allrows"""


APP_DAILY_KPIS = _daily_kpis(["product_id"], "isnew", ["product_id"])
CHANNEL_DAILY_KPIS = _daily_kpis(["product_id", "channel_id"], "isnew_channel", ["product_id", "channel_id"])
VERSION_DAILY_KPIS = _daily_kpis(["product_id", "version"], "isnew", ["product_id"])

HOURLY_KPIS = _with(*_LAUNCH_FACTS, """
firsts AS (SELECT product_id, deviceid, min(date) AS first_date FROM lf GROUP BY ALL)""") + """
SELECT product_id, channel_id, version, date, hour, count(*) AS sessions,
       count(DISTINCT deviceid) AS startusers,
       count(DISTINCT CASE WHEN f.first_date = lf.date THEN lf.deviceid END) AS newusers
FROM lf JOIN firsts f USING (product_id, deviceid)
GROUP BY product_id, channel_id, version, date, hour"""

# -- engagement -----------------------------------------------------------------------------

SESSION_DURATIONS = _with(*_PAGE_VIEW_FACTS, _SESSIONS) + """
SELECT product_id, channel_id, version, date, session_id, duration, bucket FROM sessions"""

SESSION_LENGTH_HISTOGRAM = _with(*_PAGE_VIEW_FACTS, _SESSIONS) + """
SELECT product_id, date, bucket, count(*) AS sessions FROM sessions GROUP BY ALL"""

LAUNCH_FREQUENCY = _with(*_LAUNCH_FACTS, """
per_device AS (
  SELECT product_id, channel_id, version, date, deviceid, count(*) AS n FROM lf GROUP BY ALL
),
buckets(bucket, lo, hi) AS (VALUES (1, 1, 2), (2, 3, 5), (3, 6, 9), (4, 10, 19), (5, 20, 49),
                                   (6, 50, 2147483647)),
groups AS (SELECT DISTINCT product_id, channel_id, version, date FROM per_device)""") + """
SELECT g.product_id, g.channel_id, g.version, g.date, b.bucket,
       (SELECT count(*) FROM per_device p
        WHERE p.product_id = g.product_id AND p.channel_id = g.channel_id AND p.version = g.version
          AND p.date = g.date AND p.n BETWEEN b.lo AND b.hi) AS devices
FROM groups g, buckets b"""

PAGE_STATS = _with(*_PAGE_VIEW_FACTS, """
v AS (
  SELECT pvf.*, lower(rtrim(page)) AS npage,
         EXISTS (SELECT 1 FROM keys k WHERE k.product_id = pvf.product_id AND k.channel_id = pvf.channel_id
                 AND k.product_active = 1 AND k.channel_active = 1) AS is_active
  FROM pvf
),
access AS (
  SELECT date, product_id, channel_id, version, npage AS page, count(*) AS accesscount,
         sum(duration) AS totaltime
  FROM v WHERE is_active GROUP BY ALL
),
exits AS (
  SELECT date, product_id, channel_id, version, npage AS page, count(*) AS exitcount
  FROM (SELECT *, row_number() OVER (PARTITION BY date, session_id ORDER BY end_millis DESC, id DESC) AS rn
        FROM v) x
  WHERE rn = 1
  GROUP BY ALL
)""") + """
SELECT date, product_id, channel_id, version, page, coalesce(a.accesscount, 0) AS accesscount,
       coalesce(a.totaltime, 0) AS totaltime, coalesce(e.exitcount, 0) AS exitcount
FROM access a FULL OUTER JOIN exits e USING (date, product_id, channel_id, version, page)"""

_TRANSITIONS = """
edges AS (
  SELECT product_id, channel_id, version, lower(rtrim(page)) AS from_page,
         coalesce(lead(lower(rtrim(page))) OVER w, '-999') AS to_page,
         CAST(row_number() OVER w AS INTEGER) AS jump
  FROM pvf
  WINDOW w AS (PARTITION BY date, product_id, channel_id, version, session_id ORDER BY start_millis, id)
),
transitions AS (
  SELECT product_id, channel_id, version, from_page, to_page, jump, count(*) AS count
  FROM edges GROUP BY ALL
)"""

PAGE_TRANSITIONS = _with(*_PAGE_VIEW_FACTS, _TRANSITIONS) + """
SELECT product_id, channel_id, version, from_page, to_page, jump, count FROM transitions"""

PATH_LEVELS = _with(*_PAGE_VIEW_FACTS, _TRANSITIONS) + """
SELECT product_id, channel_id, version, from_page, to_page, min(jump) AS level, sum(count) AS count
FROM transitions GROUP BY product_id, channel_id, version, from_page, to_page"""


def _breakdown(members: str) -> str:
    return _with(*_LAUNCH_FACTS) + f"""
SELECT product_id, date, {members}, count(*) AS sessions,
       count(DISTINCT CASE WHEN isnew = 1 THEN deviceid END) AS newusers
FROM lf GROUP BY product_id, date, {members}"""


LOCATION_BREAKDOWN = _breakdown("country, region, city")
BRAND_BREAKDOWN = _breakdown("devicename")
OS_BREAKDOWN = _breakdown("osversion")
RESOLUTION_BREAKDOWN = _breakdown("resolution")
CARRIER_BREAKDOWN = _breakdown("service_supplier")
NETWORK_BREAKDOWN = _breakdown("network")

EVENT_TOTALS = _with(*_EVENT_FACTS) + """
SELECT product_id, channel_id, version, date, event_id, sum(num) AS total, count(*) AS events
FROM evf GROUP BY ALL"""

ERROR_DAILY_COUNTS = _with(*_ERROR_FACTS) + """
SELECT product_id, version, os_version, device, lower(rtrim(title)) AS title, date, count(*) AS errors,
       count(DISTINCT deviceid) AS devices, count(*) FILTER (WHERE coalesce(isfix, 0) = 0) AS unfixed
FROM ef GROUP BY product_id, version, os_version, device, lower(rtrim(title)), date"""

ERROR_RATE_BY_VERSION = _with(_KEYS, _LAUNCH_VERSIONS, _EF, _CLASSIFIED, _LF, """
e AS (SELECT product_id, version, date, count(*) AS errors FROM ef GROUP BY ALL),
s AS (SELECT product_id, version, date, count(*) AS sessions FROM lf GROUP BY ALL)""") + """
SELECT product_id, version, date, coalesce(errors, 0) AS errors, coalesce(sessions, 0) AS sessions,
       CASE WHEN coalesce(sessions, 0) > 0 THEN coalesce(errors, 0) / sessions END AS rate
FROM e FULL OUTER JOIN s USING (product_id, version, date)"""

# -- retention and active users -------------------------------------------------------------

_PERIOD_START = {"day": "date", "week": _WEEK_START, "month": _MONTH_START}
_PERIOD_STEP = {"day": "INTERVAL 1 DAY", "week": "INTERVAL 7 DAY", "month": "INTERVAL 1 MONTH"}
_PERIOD_END = {
    "day": "{p}",
    "week": "CAST({p} + INTERVAL 6 DAY AS DATE)",
    "month": "CAST(last_day({p}) AS DATE)",
}

# The five grouping sets of the retention reports.
_RETENTION_SETS = (("product_id", "version", "channel_name"), ("product_id", "version"),
                   ("product_id", "channel_name"), ("product_id",), ())


def _cohort_retention(period: str) -> str:
    step = _PERIOD_STEP[period]
    which = " ".join(f"WHEN r.period = CAST(c.cohort_start + {k} * {step} AS DATE) THEN {k}" for k in range(1, 9))
    cells = []
    for s in _RETENTION_SETS:
        p = "product_id" if "product_id" in s else "CAST(-1 AS BIGINT)"
        v = "version" if "version" in s else "'all'"
        ch = "channel_name" if "channel_name" in s else "'all'"
        cells.append(f"SELECT cohort_start, {p} AS product_id, {v} AS version, {ch} AS channel_name, k, deviceid "
                     f"FROM visits")
    union = "\n  UNION ALL\n  ".join(cells)
    counts = ",\n       ".join(
        ["count(DISTINCT CASE WHEN k = 0 THEN deviceid END) AS usercount"]
        + [f"count(DISTINCT CASE WHEN k = {k} THEN deviceid END) AS {period}{k}" for k in range(1, 9)])
    return _with(*_LAUNCH_FACTS, f"""
f AS (
  SELECT lf.*, c.channel_name, {_PERIOD_START[period]} AS period FROM lf JOIN channels c USING (channel_id)
),
cohort_members AS (
  SELECT period AS cohort_start, product_id, version, channel_name, deviceid FROM f WHERE isnew = 1
),
returns AS (
  SELECT c.cohort_start, r.product_id, r.version, r.channel_name, r.deviceid, CASE {which} END AS k
  FROM cohort_members c JOIN f r ON r.product_id = c.product_id AND r.deviceid = c.deviceid
  WHERE r.period > c.cohort_start
),
visits AS (
  SELECT cohort_start, product_id, version, channel_name, deviceid, 0 AS k FROM cohort_members
  UNION ALL
  SELECT cohort_start, product_id, version, channel_name, deviceid, k FROM returns WHERE k IS NOT NULL
),
cells AS (
  {union}
)""") + f"""
SELECT cohort_start, product_id, version, channel_name,
       {counts}
FROM cells
GROUP BY cohort_start, product_id, version, channel_name"""


DAILY_COHORT_RETENTION = _cohort_retention("day")
WEEKLY_COHORT_RETENTION = _cohort_retention("week")
MONTHLY_COHORT_RETENTION = _cohort_retention("month")


def _active_users(period: str, by_channel: bool) -> str:
    scope = ["product_id", "channel_id"] if by_channel else ["product_id"]
    sc = ", ".join(scope)
    end = _PERIOD_END[period].format(p="a.period_start")
    total = f"(SELECT count(*) FROM fs WHERE {_on(scope, 'fs', 'a')} AND fs.first_date <= {end})"
    flag = f", {0 if period == 'week' else 1} AS flag" if by_channel else ""
    return _with(*_LAUNCH_FACTS, f"""
f AS (SELECT {sc}, deviceid, date, {_PERIOD_START[period]} AS period_start FROM lf),
a AS (SELECT {sc}, period_start, count(DISTINCT deviceid) AS activeusers FROM f GROUP BY ALL),
fs AS (SELECT {sc}, deviceid, min(date) AS first_date FROM f GROUP BY ALL)""") + f"""
SELECT {", ".join(f"a.{c}" for c in scope)}, a.period_start, a.activeusers, {total} AS totalusers,
       a.activeusers / {total} AS percent{flag}
FROM a"""


WEEKLY_ACTIVE_USERS = _active_users("week", False)
MONTHLY_ACTIVE_USERS = _active_users("month", False)
WEEKLY_CHANNEL_ACTIVE_USERS = _active_users("week", True)
MONTHLY_CHANNEL_ACTIVE_USERS = _active_users("month", True)

# As of the latest launch-fact date.
ACTIVE_USERS_SNAPSHOT = _with(*_LAUNCH_FACTS, f"""
as_of AS (SELECT max(date) AS d FROM lf),
wk AS (
  SELECT product_id, {_WEEK_START} AS ps, count(DISTINCT deviceid) AS au FROM lf GROUP BY ALL
),
mo AS (
  SELECT product_id, {_MONTH_START} AS ps, count(DISTINCT deviceid) AS au FROM lf GROUP BY ALL
),
fs AS (SELECT product_id, deviceid, min(date) AS first_date FROM lf GROUP BY ALL),
wk_last AS (
  SELECT product_id, max(ps) AS ps FROM wk, as_of WHERE ps + INTERVAL 6 DAY <= as_of.d GROUP BY product_id
),
mo_last AS (
  SELECT product_id, max(ps) AS ps FROM mo, as_of WHERE last_day(ps) <= as_of.d GROUP BY product_id
)""") + """
SELECT apps.product_id,
       coalesce(w.au, 0) AS week_activeuser,
       coalesce(w.au / (SELECT count(*) FROM fs WHERE fs.product_id = apps.product_id
                        AND fs.first_date <= wl.ps + INTERVAL 6 DAY), 0.0) AS week_percent,
       coalesce(m.au, 0) AS month_activeuser,
       coalesce(m.au / (SELECT count(*) FROM fs WHERE fs.product_id = apps.product_id
                        AND fs.first_date <= last_day(ml.ps)), 0.0) AS month_percent
FROM (SELECT DISTINCT product_id FROM lf, as_of WHERE lf.date <= as_of.d) apps
LEFT JOIN wk_last wl ON wl.product_id = apps.product_id
LEFT JOIN wk w ON w.product_id = wl.product_id AND w.ps = wl.ps
LEFT JOIN mo_last ml ON ml.product_id = apps.product_id
LEFT JOIN mo m ON m.product_id = ml.product_id AND m.ps = ml.ps"""


# -- errors in context, push messages, rebuilt sessions ---------------------------

CRASH_CONTEXT = _with(*_ERROR_FACTS, """
pv AS (SELECT DISTINCT ON (id) * FROM page_views),
ce AS (SELECT DISTINCT ON (id) * FROM custom_events),
p AS (
  SELECT ef.id, arg_max(pv.activities, (pv.start_millis, pv.id)) AS last_page, count(*) AS pages
  FROM ef JOIN pv ON pv.appkey = ef.appkey AND pv.session_id = ef.session_id AND pv.start_millis <= ef.time
  GROUP BY ef.id
),
e AS (
  SELECT ef.id, arg_max(ce.event_id, (ce.clientdate, ce.id)) AS last_event, count(*) AS events
  FROM ef JOIN ce ON ce.productkey = ef.appkey AND ce.session_id = ef.session_id AND ce.clientdate <= ef.time
  GROUP BY ef.id
)""") + """
SELECT ef.id, ef.product_id, ef.title, p.last_page, e.last_event, coalesce(p.pages, 0) AS pages,
       coalesce(e.events, 0) AS events
FROM ef LEFT JOIN p ON p.id = ef.id LEFT JOIN e ON e.id = ef.id"""

ERROR_FACTS_BY_DEVICE = _with(*_LAUNCH_FACTS, _LAUNCH_VERSIONS, _EF, """
d AS (SELECT deviceid, date, count(*) AS errors FROM ef GROUP BY ALL),
t AS (
  SELECT d.*,
         (SELECT count(*) FROM ef WHERE ef.deviceid = d.deviceid AND ef.date <= d.date) AS errors_to_date,
         (SELECT count(*) FROM lf WHERE lf.deviceid = d.deviceid AND lf.date <= d.date) AS launches_to_date,
         (SELECT min(lf.date) FROM lf WHERE lf.deviceid = d.deviceid) AS first_launch
  FROM d
),
r AS (SELECT *, CASE WHEN launches_to_date > 0 THEN errors_to_date / launches_to_date END AS rate FROM t)""") + """
SELECT *, rank() OVER (PARTITION BY date ORDER BY rate DESC NULLS LAST) AS rank FROM r"""

DEVICE_PUSH_MAP = """
SELECT deviceid, pushid, min(insertdate) AS first_seen, max(insertdate) AS last_seen, count(DISTINCT id) AS registrations
FROM push_registrations WHERE deviceid <> '' AND pushid <> '' GROUP BY deviceid, pushid"""

REENGAGEMENT_AUDIENCE = _with(*_LAUNCH_FACTS, """
r AS (
  SELECT DISTINCT k.product_id, pr.id, pr.deviceid, pr.pushid, pr.insertdate
  FROM push_registrations pr JOIN app_keys k ON k.productkey = pr.appkey
  WHERE pr.deviceid <> '' AND pr.pushid <> '' AND pr.insertdate < TIMESTAMPTZ '2026-07-01 00:00:00+00'
),
owned AS (
  SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY product_id, pushid ORDER BY insertdate DESC, id DESC) = 1
),
cur AS (
  SELECT * FROM owned
  QUALIFY row_number() OVER (PARTITION BY product_id, deviceid ORDER BY insertdate DESC, id DESC) = 1
),
idle AS (
  SELECT product_id, deviceid, max(date) AS last_date FROM lf WHERE date <= DATE '2026-06-30' GROUP BY ALL
)""") + """
SELECT idle.product_id, idle.deviceid, cur.pushid, idle.last_date,
       CAST(DATE '2026-06-30' - idle.last_date AS INTEGER) AS idle_days
FROM idle JOIN cur ON cur.product_id = idle.product_id AND cur.deviceid = idle.deviceid
WHERE DATE '2026-06-30' - idle.last_date > 30"""

DEVICE_SESSIONS = """
WITH a AS (
  SELECT DISTINCT 'l' AS kind, id, productkey AS k, deviceid, date AS s, date AS e FROM launches
  UNION ALL SELECT DISTINCT 'p', id, appkey, deviceid, start_millis, greatest(start_millis, end_millis) FROM page_views
  UNION ALL SELECT DISTINCT 'e', id, productkey, deviceid, clientdate, clientdate FROM custom_events
  UNION ALL SELECT DISTINCT 'x', id, appkey, deviceid, time, time FROM error_reports
),
b AS (SELECT a.*, product_id, coalesce(deviceid, '') AS dev FROM a JOIN app_keys ON productkey = a.k),
c AS (
  SELECT *, max(e) OVER (PARTITION BY product_id, dev ORDER BY s, kind, id
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM b
),
n AS (
  SELECT *, sum(CASE WHEN latest IS NULL OR s > latest + INTERVAL 30 SECONDS THEN 1 ELSE 0 END)
            OVER (PARTITION BY product_id, dev ORDER BY s, kind, id ROWS UNBOUNDED PRECEDING) AS number FROM c
)
SELECT product_id, dev AS deviceid, min(s) AS session_start, max(e) AS session_end,
       count(*) FILTER (kind = 'l') AS launches, count(*) FILTER (kind = 'p') AS page_views,
       count(*) FILTER (kind = 'e') AS events, count(*) FILTER (kind = 'x') AS errors
FROM n GROUP BY product_id, dev, number"""


# Report name -> reference statement.
REPORT_SQL = {
    "read_launches": READ_LAUNCHES,
    "read_page_views": READ_PAGE_VIEWS,
    "read_custom_events": READ_CUSTOM_EVENTS,
    "read_error_reports": READ_ERROR_REPORTS,
    "dim_event": DIM_EVENT,
    "dim_date": DIM_DATE,
    "launch_facts": LAUNCH_FACTS,
    "rejected_launches": REJECTED_LAUNCHES,
    "page_view_facts": PAGE_VIEW_FACTS,
    "error_facts": ERROR_FACTS,
    "event_facts": EVENT_FACTS,
    "device_first_seen": DEVICE_FIRST_SEEN,
    "device_user_map": DEVICE_USER_MAP,
    "app_daily_kpis": APP_DAILY_KPIS,
    "channel_daily_kpis": CHANNEL_DAILY_KPIS,
    "version_daily_kpis": VERSION_DAILY_KPIS,
    "hourly_kpis": HOURLY_KPIS,
    "session_durations": SESSION_DURATIONS,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM,
    "launch_frequency": LAUNCH_FREQUENCY,
    "page_stats": PAGE_STATS,
    "page_transitions": PAGE_TRANSITIONS,
    "path_levels": PATH_LEVELS,
    "location_breakdown": LOCATION_BREAKDOWN,
    "brand_breakdown": BRAND_BREAKDOWN,
    "os_breakdown": OS_BREAKDOWN,
    "resolution_breakdown": RESOLUTION_BREAKDOWN,
    "carrier_breakdown": CARRIER_BREAKDOWN,
    "network_breakdown": NETWORK_BREAKDOWN,
    "event_totals": EVENT_TOTALS,
    "error_daily_counts": ERROR_DAILY_COUNTS,
    "error_rate_by_version": ERROR_RATE_BY_VERSION,
    "daily_cohort_retention": DAILY_COHORT_RETENTION,
    "weekly_cohort_retention": WEEKLY_COHORT_RETENTION,
    "monthly_cohort_retention": MONTHLY_COHORT_RETENTION,
    "weekly_active_users": WEEKLY_ACTIVE_USERS,
    "monthly_active_users": MONTHLY_ACTIVE_USERS,
    "weekly_channel_active_users": WEEKLY_CHANNEL_ACTIVE_USERS,
    "monthly_channel_active_users": MONTHLY_CHANNEL_ACTIVE_USERS,
    "active_users_snapshot": ACTIVE_USERS_SNAPSHOT,
    "crash_context": CRASH_CONTEXT,
    "error_facts_by_device": ERROR_FACTS_BY_DEVICE,
    "device_push_map": DEVICE_PUSH_MAP,
    "reengagement_audience": REENGAGEMENT_AUDIENCE,
    "device_sessions": DEVICE_SESSIONS,
    "incremental_launch_load": LAUNCH_FACT_FLAGS,
}
