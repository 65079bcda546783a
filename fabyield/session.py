"""Spark session settings and the shared work folder."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: ANSI semantics (errors instead of silent
# NULLs), adaptive execution for runtime partition sizing, broadcast and skew
# handling, and a fixed session zone so timestamps print the same everywhere.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(
    app_name: str = "fabyield",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(RECOMMENDED_CONF)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the session's ``spark.checkpoint.dir``, which on a cluster names a
    folder every executor can reach. Only a local run, where driver and
    executors are one process, may leave it unset: it gets a fresh private
    folder. On a cluster without the setting an error says so, because files on
    one machine's disk could not be read by the others.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="fabyield-work-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


# Folders that checkpoint() wrote in this process and that still exist, each with its Hadoop
# file system and path. These work without the session, so files go even after it was stopped.
_written: dict[str, tuple] = {}


# Parquet options for frames of long arrays of readings. Sensors report few digits, so readings repeat
# across units. A dictionary large enough to hold them, compressed well, halves what is written.
READINGS_FORMAT = {"compression": "zstd", "parquet.dictionary.page.size": 8 << 20}


def checkpoint(df: DataFrame, name: str = "stage", options: dict | None = None) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared work folder and scan it back.

    Used before a result is read several times (a fit, then a transform): the
    text is parsed once, the lineage is cut, and a lost executor recomputes
    from the written files instead of from the whole plan. Parquet is written
    rather than an RDD checkpoint because it is columnar and compressed.
    ``options`` are those of the Parquet writer.
    Each call writes a new folder and never replaces an existing one. The
    folder goes when :func:`discard` is given the returned frame, or else when
    the process ends.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    _written[path] = target.getFileSystem(spark._jsc.hadoopConfiguration()), target
    df.write.mode("errorifexists").options(**(options or {})).parquet(path)
    stored = spark.read.schema(df.schema).parquet(path)
    stored._work_path = path
    return stored


# Short rows that every task can hold.
MOST_SHARED_ROWS = 500_000


def shared(short: DataFrame) -> DataFrame:
    """``short``, sent to every task of a join if it has few enough rows.

    For a list of files, exports or the like beside a table of long rows: those then stay
    where they are read, whatever Spark makes of the list's size.
    """
    return F.broadcast(short) if short.count() <= MOST_SHARED_ROWS else short


def discard(*stored: DataFrame) -> None:
    """Delete the files behind frames that :func:`checkpoint` returned, once nothing reads them."""
    for df in stored:
        _remove(df._work_path)


def _remove(path: str) -> None:
    if path in _written:
        files, target = _written.pop(path)
        files.delete(target, True)


@atexit.register
def _remove_all() -> None:
    for path in list(_written):
        _remove(path)
