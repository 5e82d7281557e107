"""Typed reads of feeds and catalogue tables, and the partitioned feed sink.

``read_table`` scans one table with its declared schema, so column pruning and
filters reach the Parquet reader.  ``read_feed`` additionally collapses the
copies that overlapping export windows produce: rows that share an ``id`` are
identical, so one per id is kept.  The dedup is a hash aggregate on ``id``
(partial aggregation map-side, then one shuffle by ``id``), which later joins
on ``id`` reuse.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from appmetrics.sources.schemas import FEEDS, TABLES


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``: ``<root>/<name>.parquet`` or ``<root>/<name>``."""
    single = os.path.join(root, f"{name}.parquet")
    if "://" in root or os.path.exists(single):
        return single
    return os.path.join(root, name)


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan ``name`` under ``root`` with its declared schema (no inference)."""
    if name not in TABLES:
        raise KeyError(f"unknown table {name!r}")
    path = table_path(root, name) if fmt == "parquet" else os.path.join(root, name)
    return spark.read.schema(TABLES[name]).format(fmt).load(path)


def read_jdbc(spark: SparkSession, url: str, name: str, properties: dict[str, str],
              num_partitions: int = 64, bounds: tuple[int, int] | None = None) -> DataFrame:
    """Scan ``name`` from an operational database, split on ``id`` ranges.

    Feeds are split into ``num_partitions`` parallel range queries on their
    ``id``; catalogue tables are small and read in one query.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for k, v in properties.items():
        reader = reader.option(k, v)
    if name in FEEDS and bounds is not None:
        reader = (reader.option("partitionColumn", "id").option("lowerBound", str(bounds[0]))
                  .option("upperBound", str(bounds[1])).option("numPartitions", str(num_partitions)))
    df = reader.load()
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in TABLES[name].fields])


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per ``id``: the feed's repeated exports are identical copies."""
    return df.dropDuplicates(["id"])


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Typed scan of a feed with repeated exports collapsed to one row per id."""
    if name not in FEEDS:
        raise KeyError(f"{name!r} is not a feed; feeds are {sorted(FEEDS)}")
    return collapse_copies(read_table(spark, root, name))


def event_date_column(name: str) -> str:
    return FEEDS[name][1]


def arrived_between(feed: DataFrame, start: dt.datetime | str, end: dt.datetime | str) -> DataFrame:
    """Rows whose arrival time lies in ``[start, end]``, both ends inclusive.

    Naive datetimes are taken as UTC.  The bare-column predicate is pushed to
    the Parquet scan.
    """
    def _utc(v):
        if isinstance(v, str):
            v = dt.datetime.fromisoformat(v)
        if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
            v = dt.datetime(v.year, v.month, v.day)
        return v if v.tzinfo else v.replace(tzinfo=dt.timezone.utc)

    return feed.filter((F.col("insertdate") >= F.lit(_utc(start))) & (F.col("insertdate") <= F.lit(_utc(end))))


def in_period(fact: DataFrame, start=None, end=None, column: str = "date") -> DataFrame:
    """Rows whose event date lies in ``[start, end]``; either bound may be open."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(column) <= F.lit(end).cast("date"))
    return fact.filter(cond)


def write_feed(df: DataFrame, path: str, name: str, mode: str = "overwrite", files_per_date: int = 16) -> None:
    """Store a collapsed feed as Parquet partitioned by event date (``event_date``).

    Rows are spread over ``files_per_date`` writer tasks per date (by a hash of
    ``id``) so that a busy date is not written by a single task.
    """
    salt = F.pmod(F.xxhash64("id"), F.lit(files_per_date))
    (df.withColumn("event_date", F.to_date(F.col(event_date_column(name))))
       .repartition("event_date", salt)
       .write.mode(mode).partitionBy("event_date").parquet(path))
