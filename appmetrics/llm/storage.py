"""Folders that all executors share, for checkpoints and files that a job writes and reads again."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


#: Folders of this run's intermediate rows, by name.
_MADE: dict[str, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, ready for ``checkpoint()``.

    Only on a local master, where all tasks share one machine, an unset folder is replaced by a
    temporary one.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="corpus-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, label: str) -> str:
    """The path of a folder in the shared one that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def _own_folder(spark: SparkSession, label: str) -> str:
    folder = new_folder(spark, label)
    _MADE[folder.rsplit("/", 1)[1]] = folder
    return folder


def removed(frame: DataFrame) -> None:
    """Delete the files of a frame that ``written`` or ``stored`` returned in this run, once nothing reads them any more."""
    for folder in {file.rsplit("/", 1)[0] for file in frame.inputFiles()}:
        name = folder.rsplit("/", 1)[1]
        if name in _MADE:
            path = frame.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_MADE.pop(name))
            path.getFileSystem(frame.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def written(frame: DataFrame) -> DataFrame:
    """``frame`` written to the shared folder and read again, so that values drawn for its rows stay as they are."""
    folder = _own_folder(frame.sparkSession, "rows")
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def stored(frame: DataFrame, rows_per_task: int = 500_000) -> tuple[DataFrame, int]:
    """``frame`` written to the shared folder and read again by as many tasks as its rows need, and that number.

    Loops over small tables otherwise leave a file per task, shuffle partition and step. A ``checkpoint()`` would keep
    what the optimizer has inferred about the columns, and that grows with each step until planning takes all the time.
    """
    spark, folder = frame.sparkSession, _own_folder(frame.sparkSession, "step")
    frame.write.parquet(folder)
    kept = spark.read.schema(frame.schema).parquet(folder)
    tasks = 1 + kept.count() // rows_per_task
    return kept.coalesce(tasks), tasks
