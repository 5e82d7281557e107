"""Warehouse tables: Parquet folders under one root, with the write modes the jobs need.

* ``append`` adds files; readers never see a half-written batch because
  Spark's output committer publishes files only when the job succeeds.
* ``overwrite_partitions`` replaces just the dates present in the frame, so a rerun of a date replaces it. Tables by date are
  stored in a folder per month, as event times spread over so many dates that files of their own take longer than the rows.
* ``replace`` rewrites a whole (small) table.
* ``upsert`` merges rows by key, overwriting only the named columns of
  matched rows.

A job may stop at any point and leaves the old table or the new one. ``replace`` writes a new
numbered version beside the old; readers take the last version that is complete, which its ``_SUCCESS`` file shows.
``overwrite_partitions`` first writes its rows aside and then moves them in. If it stops between the two, whoever
opens the table next does the second step again. One job at a time may write to a table.

A frame may be derived from the table that it is written to, as nothing is overwritten before all its rows are stored.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile
import time
import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


RUN_LOG_SCHEMA = StructType([
    StructField("job", StringType()),
    StructField("step", StringType()),
    StructField("start", TimestampType()),
    StructField("end", TimestampType()),
    StructField("rows", LongType()),
    StructField("seconds", DoubleType()),
])


#: Names the folders of tables by date; readers don't see it.
MONTH = "_stored_month"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no folder configured, a fresh temporary folder is
    used (tests and single-machine runs); a cluster must name a shared folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="appmetrics-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(configured)
    return configured


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat(timespec="microseconds")


def scratch_warehouse(spark: SparkSession, label: str) -> "Warehouse":
    """A new, empty warehouse in the checkpoint folder, for one run of ``label``."""
    root = os.path.join(checkpoint_root(spark), f"warehouse-{label}-{uuid.uuid4().hex[:12]}")
    return Warehouse(spark, root)


@dataclass
class Warehouse:
    spark: SparkSession
    root: str
    job: str = "adhoc"
    _made: list = field(default_factory=list)

    def __post_init__(self):
        checkpoint_root(self.spark)

    # -- locations ----------------------------------------------------------
    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _store(self, path: str) -> tuple:
        """The file system that holds ``path``, and the path as that system takes it."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), path

    def _has(self, *parts: str) -> bool:
        store, path = self._store(self.path(*parts))
        return store.exists(path)

    def _folders(self, name: str, prefix: str) -> list[str]:
        store, path = self._store(self.path(name))
        names = [entry.getPath().getName() for entry in store.listStatus(path)] if store.exists(path) else []
        return sorted(n for n in names if n.startswith(prefix))

    def _version(self, name: str) -> str | None:
        """The folder of the table's last complete version."""
        for version in reversed(self._folders(name, "version-")):
            if self._has(name, version, "_SUCCESS"):
                return self.path(name, version)
        return None

    def _next_version(self, name: str) -> str:
        last = self._folders(name, "version-")
        return self.path(name, f"version-{int(last[-1].split('-')[1]) + 1 if last else 1:08d}")

    def exists(self, name: str) -> bool:
        return self._version(name) is not None

    def read(self, name: str) -> DataFrame | None:
        """The stored table, or None when it is missing or holds no data files yet."""
        self._finish_overwrites(name)
        version = self._version(name)
        return None if version is None else self._load(version)

    def _load(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(folder).drop(MONTH)
        except AnalysisException as e:
            if "UNABLE_TO_INFER_SCHEMA" in str(e):
                return None
            raise

    # -- writes -------------------------------------------------------------
    def _spread(self, df: DataFrame, partition_by: str) -> DataFrame:
        """``df`` in ranges of (partition value, id or all columns) over a fixed number of writer tasks.

        Each task writes a contiguous run of partition values (few files), and a busy value spans several tasks
        instead of landing in one.
        """
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        rest = ["id"] if "id" in df.columns else [c for c in df.columns if c != partition_by]
        return df.repartitionByRange(tasks, partition_by, *rest)

    @staticmethod
    def _in_folders(df: DataFrame, partition_by: str) -> tuple[DataFrame, str]:
        """``df`` with the column that names its rows' folders, and that column's name."""
        if partition_by != "date":
            return df, partition_by
        return df.withColumn(MONTH, F.year("date") * 100 + F.month("date")), MONTH

    def _write(self, step: str, df: DataFrame, name: str, folder: str, mode: str, partition_by: str | None) -> int:
        obs = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
        if partition_by:
            df = self._spread(df, partition_by)
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if partition_by:
            observed, column = self._in_folders(observed, partition_by)
        writer = observed.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(column)
        entry = {"id": uuid.uuid4().hex, "job": self.job, "step": step or name, "start": _now()}
        self._note(entry)
        started = time.perf_counter()
        writer.parquet(folder)
        self.record(entry, int(obs.get.get("rows", 0)), time.perf_counter() - started)
        return int(obs.get.get("rows", 0))

    def _finish_overwrites(self, name: str) -> None:
        """Move rows in that an overwrite wrote aside and didn't get to move, and mark them as moved."""
        for aside in self._folders(name, "aside-"):
            if not self._has(name, aside, "_SUCCESS") or self._has(name, aside, "_MOVED"):
                continue
            rows, partition_by = self._load(self.path(name, aside)), aside.split("-", 2)[2]
            if rows is not None:
                rows, column = self._in_folders(self._spread(rows, partition_by), partition_by)
                (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy(column).parquet(self._version(name)))
            store, path = self._store(self.path(name, aside, "_MOVED"))
            store.create(path).close()
            self._drop_own(self.path(name, aside))

    def _drop_own(self, folder: str) -> None:
        """Delete a folder that this object made and that isn't needed any more."""
        if folder in self._made:
            self._made.remove(folder)
            store, path = self._store(folder)
            store.delete(path, True)

    def append(self, name: str, df: DataFrame, partition_by: str | None = None, step: str = "") -> int:
        self._finish_overwrites(name)
        return self._write(step, df, name, self._version(name) or self._next_version(name), "append", partition_by)

    def overwrite_partitions(self, name: str, df: DataFrame, partition_by: str = "date", step: str = "") -> int:
        """Replace exactly the values of ``partition_by`` present in ``df``; the table is created if missing."""
        self._finish_overwrites(name)
        if not self.exists(name):
            return self._write(step, df, name, self._next_version(name), "errorifexists", partition_by)
        aside = self.path(name, f"aside-{time.time_ns():020d}-{partition_by}")
        self._made.append(aside)
        if partition_by != "date":
            rows = self._write(step, df, name, aside, "errorifexists", None)
        else:
            new = self.path(name, f"new-{uuid.uuid4().hex}")
            self._made.append(new)
            rows = self._write(step, df, name, new, "errorifexists", None)
            if rows:
                self._with_rest_of_months(name, self._load(new)).write.parquet(aside)
            self._drop_own(new)
        self._finish_overwrites(name)
        return rows

    def _with_rest_of_months(self, name: str, new: DataFrame) -> DataFrame:
        """``new`` and the stored rows of its months that are on other dates."""
        stored = self.spark.read.parquet(self._version(name))
        dates = new.select(F.col("date").alias("_date")).distinct()
        months = [m for m, in self._in_folders(new.select("date"), "date")[0].select(MONTH).distinct().collect()]
        same_months = F.col(MONTH).isin([m for m in months if m is not None])
        if None in months:
            same_months = same_months | F.col(MONTH).isNull()
        rest = stored.filter(same_months).drop(MONTH)
        return new.unionByName(rest.join(F.broadcast(dates), F.col("date").eqNullSafe(F.col("_date")), "left_anti"))

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None, step: str = "") -> int:
        """Rewrite the whole table; ``df`` may be derived from the table itself.

        The version before stays for frames that still read it; those before that are deleted if this object wrote them.
        """
        folder = self._next_version(name)
        rows = self._write(step, df, name, folder, "errorifexists", partition_by)
        for version in self._folders(name, "version-")[:-2]:
            self._drop_own(self.path(name, version))
        self._made.append(folder)
        return rows

    def upsert(self, name: str, updates: DataFrame, keys: list[str], columns: list[str] | None = None,
               step: str = "") -> int:
        """Merge ``updates`` by ``keys``: matched rows take the listed ``columns``
        from ``updates`` and keep their others; unmatched update rows are
        inserted with 0 in columns they do not carry (null in those that hold no numbers)."""
        current = self.read(name)
        if current is None:
            return self.replace(name, updates, step=step)
        columns = columns or [c for c in updates.columns if c not in keys]
        u = updates.select(*keys, *columns, F.lit(True).alias("_matched"))
        merged = current.withColumn("_stored", F.lit(True)).join(u.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in columns], "_matched"),
                              keys, "full_outer")
        out = []
        for c in current.columns:
            if c in keys:
                out.append(F.col(c))
            elif c in columns:
                out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
            else:
                kind = current.schema[c].dataType
                absent = F.lit(0 if isinstance(kind, NumericType) else None).cast(kind)
                out.append(F.when(F.col("_stored"), F.col(c)).otherwise(absent).alias(c))
        return self.replace(name, merged.select(*out), step=step)

    # -- audit log ----------------------------------------------------------
    def _note(self, entry: dict) -> None:
        """Add a line to the log at once, so that it stays if the job stops."""
        store, path = self._store(self.path("run_log", f"{entry['id']}-{'end' if 'end' in entry else 'start'}.json"))
        out = store.create(path)
        out.write(bytearray(json.dumps(entry), "utf-8"))
        out.close()

    def record(self, entry: dict, rows: int, seconds: float) -> None:
        """Close a step of the log."""
        self._note(entry | {"end": _now(), "rows": rows, "seconds": round(seconds, 3)})

    def run_log(self) -> DataFrame:
        """One row per step begun; ``end``, ``rows`` and ``seconds`` are null for one that didn't end."""
        if not self._has("run_log"):
            return self.spark.createDataFrame([], RUN_LOG_SCHEMA)
        lines = self.spark.read.schema(StructType([StructField("id", StringType()), *RUN_LOG_SCHEMA])).json(self.path("run_log"))
        return lines.groupBy("id", "job", "step", "start").agg(
            *[F.max(c).alias(c) for c in ("end", "rows", "seconds")]).drop("id")

    def table_counts(self, names: list[str]) -> DataFrame:
        """(table, rows) for each stored table among ``names``, counted by Spark."""
        parts = [t.select(F.lit(n).alias("table")) for n in names if (t := self.read(n)) is not None]
        if not parts:
            return self.spark.createDataFrame([], "table string, rows bigint")
        u = parts[0]
        for p in parts[1:]:
            u = u.unionByName(p)
        return u.groupBy("table").agg(F.count(F.lit(1)).alias("rows"))
