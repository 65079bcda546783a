"""Layered table storage: every run writes a fresh snapshot folder.

A table lives at ``<root>/<layer>/<name>/run=<run_id>``. A run never rewrites
or deletes an earlier snapshot, so a table is never overwritten while it is
read. Once all its tables are written, a run is published by one marker file,
``<root>/published/<run_id>``. Readers take the latest published run, so a run
that stops part-way changes no table that they see, and tables of different
runs never mix.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession


def new_run_id() -> str:
    """A run identifier that sorts in start order."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, layer: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}/run={run_id}"


def write_table(df: DataFrame, root: str, layer: str, name: str, run_id: str) -> str:
    """Write ``df`` as the snapshot of ``layer/name`` for ``run_id``."""
    path = table_path(root, layer, name, run_id)
    df.write.mode("errorifexists").parquet(path)
    return path


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def publish_run(spark: SparkSession, root: str, run_id: str) -> None:
    """Make the tables of a finished run the ones that readers take."""
    fs, marker = _hadoop_fs(spark, f"{root.rstrip('/')}/published/{run_id}")
    fs.create(marker, False).close()


def latest_run(spark: SparkSession, root: str) -> str | None:
    """The last published run."""
    fs, folder = _hadoop_fs(spark, f"{root.rstrip('/')}/published")
    if not fs.exists(folder):
        return None
    return max((status.getPath().getName() for status in fs.listStatus(folder)), default=None)


def read_table(
    spark: SparkSession, root: str, layer: str, name: str, run_id: str | None = None
) -> DataFrame:
    """Scan a table as the given run wrote it, or the last published one."""
    run_id = run_id or latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no published run under {root}")
    return spark.read.parquet(table_path(root, layer, name, run_id))
