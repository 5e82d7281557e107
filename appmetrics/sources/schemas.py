"""Declared schemas of every input table; nothing is inferred at read time.

Event times are zone-less device clock times (``timestamp_ntz``); ``insertdate``
is the server's arrival instant (``timestamp``, read in UTC).
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, NTZ, TS = StringType(), LongType(), IntegerType(), TimestampNTZType(), TimestampType()

LAUNCHES = _schema(
    ("id", L), ("date", NTZ), ("insertdate", TS), ("productkey", S), ("version", S),
    ("deviceid", S), ("useridentifier", S), ("session_id", S), ("osversion", S),
    ("devicename", S), ("resolution", S), ("language", S), ("service_supplier", S),
    ("network", S), ("country", S), ("region", S), ("city", S), ("lib_version", S),
)

PAGE_VIEWS = _schema(
    ("id", L), ("session_id", S), ("start_millis", NTZ), ("end_millis", NTZ), ("duration", L),
    ("activities", S), ("appkey", S), ("version", S), ("deviceid", S), ("insertdate", TS),
)

CUSTOM_EVENTS = _schema(
    ("id", L), ("deviceid", S), ("category", S), ("event", S), ("label", S), ("attachment", S),
    ("clientdate", NTZ), ("productkey", S), ("num", L), ("event_id", L), ("version", S),
    ("session_id", S), ("insertdate", TS),
)

ERROR_REPORTS = _schema(
    ("id", L), ("appkey", S), ("device", S), ("os_version", S), ("activity", S), ("time", NTZ),
    ("title", S), ("stacktrace", S), ("version", S), ("isfix", I), ("session_id", S),
    ("deviceid", S), ("insertdate", TS),
)

PUSH_REGISTRATIONS = _schema(
    ("id", L), ("deviceid", S), ("pushid", S), ("appkey", S), ("useridentifier", S), ("insertdate", TS),
)

PRODUCTS = _schema(
    ("id", L), ("name", S), ("description", S), ("date", NTZ), ("user_id", L),
    ("product_platform", L), ("category", L), ("active", I),
)

CHANNELS = _schema(
    ("channel_id", L), ("channel_name", S), ("create_date", NTZ), ("user_id", L), ("type", S),
    ("platform", L), ("active", I),
)

APP_KEYS = _schema(
    ("productkey", S), ("product_id", L), ("channel_id", L), ("user_id", L), ("date", NTZ),
)

EVENT_DEFINITIONS = _schema(
    ("event_id", L), ("event_identifier", S), ("event_name", S), ("product_id", L),
    ("active", I), ("create_date", TS),
)

CATEGORIES = _schema(("id", L), ("name", S))
PLATFORMS = _schema(("id", L), ("name", S))
CARRIERS = _schema(("mccmnc", S), ("devicesupplier_name", S), ("countrycode", S), ("countryname", S))

# Feed name -> (schema, event-time column).  Feeds repeat rows across export
# windows; rows sharing an ``id`` are identical copies.
FEEDS = {
    "launches": (LAUNCHES, "date"),
    "page_views": (PAGE_VIEWS, "start_millis"),
    "custom_events": (CUSTOM_EVENTS, "clientdate"),
    "error_reports": (ERROR_REPORTS, "time"),
    "push_registrations": (PUSH_REGISTRATIONS, "insertdate"),
}

CATALOGUE = {
    "products": PRODUCTS,
    "channels": CHANNELS,
    "app_keys": APP_KEYS,
    "event_definitions": EVENT_DEFINITIONS,
    "categories": CATEGORIES,
    "platforms": PLATFORMS,
    "carriers": CARRIERS,
}

TABLES = {**{name: schema for name, (schema, _) in FEEDS.items()}, **CATALOGUE}
