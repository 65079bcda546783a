"""Incremental bronze: load only exports whose current files changed since the last run.

Every run compares each export's current matrix and labels file ids with
the load log, parses just the exports that changed, appends their bronze
rows under a new load id (``raw_sensors/load_id=<id>``, ``raw_labels/load_id=<id>``)
and appends their entries to the load log last. Bronze is read as the rows
of each export's latest logged load, so a later delivery replaces the whole
export, a run that stops before writing its log entries leaves only rows no
reader picks up, and a restart loads nothing twice and loses nothing.

The log keeps each export's width and whether its own lines are sound. Which
width is accepted depends on the smallest export, whose matrix may come last, so
that is decided over the whole log when bronze is read. After any sequence of
runs bronze equals a full build of the same landing rows. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.functions import text
from fabyield.plans.bronze import parse_bronze
from fabyield.session import checkpoint
from fabyield.sources.landing import LABELS, MATRIX, Landing, current_files
from fabyield.sources.storage import new_run_id

LOG_SCHEMA = (
    "export_id bigint, matrix_file_id bigint, labels_file_id bigint, "
    "matrix_units bigint, label_units bigint, width bigint, sound boolean, load_id string"
)


def complete_folders(spark: SparkSession, path: str) -> list[str]:
    """The sub-folders of ``path`` that were written to the end."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(path)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        child = st.getPath()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
            out.append(child.toString())
    return sorted(out)


def load_log(spark: SparkSession, store: str) -> DataFrame:
    """Every committed load-log entry."""
    paths = complete_folders(spark, f"{store}/load_log")
    if not paths:
        return spark.createDataFrame([], LOG_SCHEMA)
    return spark.read.schema(LOG_SCHEMA).parquet(*paths)


def latest_loads(spark: SparkSession, store: str) -> DataFrame:
    """Each export's latest load-log entry."""
    w = Window.partitionBy("export_id").orderBy(F.col("load_id").desc())
    return load_log(spark, store).withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def accepted_loads(spark: SparkSession, store: str) -> DataFrame:
    """The latest entries of exports that bronze accepts: sound ones with the smallest export's width, or without a matrix."""
    latest = latest_loads(spark, store)
    first = latest.where("width IS NOT NULL").orderBy("export_id").select("width").limit(1).collect()
    width = F.lit(first[0]["width"] if first else None)
    return latest.where(F.col("sound") & F.coalesce(F.col("width") == width, F.col("width").isNull()))


def _current_pairs(files: DataFrame) -> DataFrame:
    cur = current_files(files)
    return cur.groupBy("export_id").agg(
        F.max(F.when(F.col("kind") == MATRIX, F.col("file_id"))).alias("matrix_file_id"),
        F.max(F.when(F.col("kind") == LABELS, F.col("file_id"))).alias("labels_file_id"),
    )


def load_new_exports(spark: SparkSession, landing: Landing, store: str) -> str | None:
    """One incremental run over the landing state; returns its load id, or None if nothing changed."""
    pairs = _current_pairs(landing.files)
    seen = latest_loads(spark, store).select("export_id", "matrix_file_id", "labels_file_id")
    changed = pairs.join(
        seen,
        (pairs.export_id == seen.export_id)
        & pairs.matrix_file_id.eqNullSafe(seen.matrix_file_id)
        & pairs.labels_file_id.eqNullSafe(seen.labels_file_id),
        "left_anti",
    )
    changed = checkpoint(changed, "changed-exports")
    if changed.isEmpty():
        return None
    files = landing.files.join(changed, "export_id", "left_semi")
    ids = files.select("file_id")
    part = Landing(
        files=files,
        matrix_lines=landing.matrix_lines.join(ids, "file_id", "left_semi"),
        label_lines=landing.label_lines.join(ids, "file_id", "left_semi"),
    )
    bronze = parse_bronze(part)
    load_id = new_run_id()
    widths = bronze.widths.select(
        "export_id", "width", ((F.col("max_tokens") <= F.col("width")) & (F.col("bad_lines") == 0)).alias("sound"),
        F.col("units").alias("matrix_units"),
    )
    sensors = bronze.matrix_units.join(widths.where("sound"), "export_id").select(
        "export_id", "unit_pos", text.padded(F.col("values"), F.col("width").cast("int")).alias("readings")
    )
    sensors.write.parquet(f"{store}/raw_sensors/load_id={load_id}")
    bronze.label_units.select("export_id", "unit_pos", F.col("label").alias("c0"), F.col("time_text").alias("c1")).write.parquet(
        f"{store}/raw_labels/load_id={load_id}"
    )
    l_counts = bronze.label_units.groupBy("export_id").agg(F.count("*").alias("label_units"))
    zero = F.lit(0).cast("bigint")
    entries = (
        changed.join(widths, "export_id", "left")
        .join(l_counts, "export_id", "left")
        .select(
            "export_id", "matrix_file_id", "labels_file_id",
            F.coalesce("matrix_units", zero).alias("matrix_units"),
            F.coalesce("label_units", zero).alias("label_units"),
            "width",
            F.coalesce("sound", F.lit(True)).alias("sound"),
            F.lit(load_id).alias("load_id"),
        )
    )
    entries.write.parquet(f"{store}/load_log/run={load_id}")
    return load_id


def _rows_of_latest(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    latest = accepted_loads(spark, store).select("export_id", "load_id")
    paths = complete_folders(spark, f"{store}/{table}")
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(*paths)
    return rows.join(latest, ["export_id", "load_id"], "left_semi").drop("load_id")


def bronze_sensors(spark: SparkSession, store: str) -> DataFrame:
    """export_id, unit_pos, readings of the incremental bronze."""
    return _rows_of_latest(spark, store, "raw_sensors", "export_id bigint, unit_pos bigint, readings array<double>, load_id string")


def bronze_labels(spark: SparkSession, store: str) -> DataFrame:
    """export_id, unit_pos, c0 (label), c1 (time text) of the incremental bronze."""
    return _rows_of_latest(spark, store, "raw_labels", "export_id bigint, unit_pos bigint, c0 bigint, c1 string, load_id string")


def load_report(spark: SparkSession, store: str) -> DataFrame:
    """export_id, matrix_file_id, labels_file_id, matrix_units, label_units of every accepted export."""
    return accepted_loads(spark, store).select(
        "export_id", "matrix_file_id", "labels_file_id", "matrix_units", "label_units"
    )
