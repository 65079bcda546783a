"""Structured Streaming ingest of landing files and running reports.

Landed files arrive as Parquet files of ``(file_id, line_no, line)`` rows in a
source folder, one or more landed files per Parquet file, in order of
arrival. A stream reads the folder with ``maxFilesPerTrigger`` and hands
each micro-batch to ``foreachBatch``, which parses the batch (a landed file
always arrives whole, so unit positions are final) and appends the result to
an append-only batch log. The query's checkpoint records which source files
were processed; a restart resumes after the last committed batch.

A replayed batch after a crash may append a second, identical copy, so every
log row carries its file id and readers keep one copy per file and key. The
logs know nothing of the file registry. The final views take it as it is when
they are read, and apply the landing rules: per export and kind the latest
delivery wins, so a redelivery replaces its earlier file's rows and counts, even
if it has none itself. A file that is registered late appears then, and late
files update old months. Nothing is dropped by a watermark.

Running counts are kept as per-file partial aggregates (one small row per
file and month, site or column), never as rows of a hot export in state.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.functions import text
from fabyield.functions.text import month_label
from fabyield.operators.outcomes import is_fail, is_pass, pct
from fabyield.session import checkpoint, discard
from fabyield.sources import labels as label_src
from fabyield.sources import matrix as mx
from fabyield.sources.landing import LABELS, MATRIX, current_files, unit_positions

LINES_SCHEMA = "file_id bigint, line_no bigint, line string"
MAX_FILES_PER_TRIGGER = 4


class BatchLog:
    """An append-only folder of micro-batch outputs; incomplete writes are ignored."""

    def __init__(self, root: str, name: str, schema: str):
        self.path = f"{root.rstrip('/')}/{name}"
        self.schema = schema

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Store ``df`` and return it as it was stored."""
        path = f"{self.path}/batch={batch_id:09d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.schema(self.schema).parquet(path)

    def read(self, spark: SparkSession, replays: bool = True) -> DataFrame:
        """All rows, or without ``replays`` those of one copy of each batch: enough where a single stream writes the log."""
        jvm = spark.sparkContext._jvm
        base = jvm.org.apache.hadoop.fs.Path(self.path)
        fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        paths = []
        if fs.exists(base):
            for st in fs.listStatus(base):
                child = st.getPath()
                if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    paths.append(child.toString())
        if not paths:
            return spark.createDataFrame([], self.schema)
        if not replays:
            paths = {path.rsplit("/batch=")[-1].split("-")[0]: path for path in sorted(paths)}.values()
        return spark.read.schema(self.schema).parquet(*sorted(paths))


def line_stream(spark: SparkSession, source_dir: str, max_files: int = MAX_FILES_PER_TRIGGER) -> DataFrame:
    """A stream of landed lines, oldest source file first."""
    return (
        spark.readStream.schema(LINES_SCHEMA)
        .option("maxFilesPerTrigger", max_files)
        .parquet(source_dir)
    )


def run_until_caught_up(stream: DataFrame, handler, checkpoint_dir: str, max_batches: int | None = None) -> None:
    """Process every file available now; ``max_batches`` stops early (to exercise restarts)."""
    state = {"n": 0}

    def guarded(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and state["n"] >= max_batches:
            raise _StopRequested()
        handler(batch, batch_id)
        state["n"] += 1

    query = (
        stream.writeStream.foreachBatch(guarded)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    except Exception as err:
        if max_batches is None or "StopRequested" not in str(err):
            raise


class _StopRequested(Exception):
    """Raised inside a batch to stop a stream on purpose."""

    def __str__(self) -> str:
        return "StopRequested"


def _current(rows: DataFrame, registry: DataFrame, kind: str) -> DataFrame:
    """The log's rows of each export's current file, with its export_id and site."""
    files = current_files(registry).where(F.col("kind") == kind).select("file_id", "export_id", "site")
    return rows.join(files, "file_id")


# Labels ---------------------------------------------------------------------

LABEL_UNITS = "file_id bigint, unit_pos bigint, label bigint, timestamp timestamp_ntz"
LABEL_QUARANTINE = "file_id bigint, line_no bigint, line string"


def parse_label_batch(batch: DataFrame) -> DataFrame:
    """The label units of one micro-batch, parsed once and stored until they are discarded."""
    units = label_src.label_fields(unit_positions(batch))
    fields = ("file_id", "line_no", "line", "unit_pos", "label", "bad")
    return checkpoint(units.select(*fields, text.parse_time(F.col("time_text")).alias("timestamp")), "label-batch")


def ingest_labels(spark: SparkSession, source_dir: str, out_dir: str, max_batches=None):
    """Stream label files into a unit log and a quarantine log under ``out_dir``."""
    units_log = BatchLog(out_dir, "label_units", LABEL_UNITS)
    bad_log = BatchLog(out_dir, "label_quarantine", LABEL_QUARANTINE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = parse_label_batch(batch)
        units_log.append(units.where(~F.col("bad")).select("file_id", "unit_pos", "label", "timestamp"), batch_id)
        bad_log.append(units.where("bad").select("file_id", "line_no", "line"), batch_id)
        discard(units)

    run_until_caught_up(line_stream(spark, source_dir), handle, f"{out_dir}/_checkpoint_labels", max_batches)
    return units_log, bad_log


def current_label_units(spark: SparkSession, log: BatchLog, registry: DataFrame) -> DataFrame:
    """export_id, unit_pos, label, timestamp of each export's current labels file."""
    units = log.read(spark).dropDuplicates(["file_id", "unit_pos"])
    return _current(units, registry, LABELS).select("export_id", "unit_pos", "label", "timestamp")


FILE_MONTHS = "file_id bigint, month string, units bigint, passed bigint"
FILE_OUTCOMES = "file_id bigint, units bigint, passed bigint, failed bigint"


def monthly_counts(spark: SparkSession, source_dir: str, out_dir: str, max_batches=None) -> BatchLog:
    """Stream label files into per-file monthly unit and pass counts."""
    log = BatchLog(out_dir, "file_months", FILE_MONTHS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = parse_label_batch(batch)
        agg = units.where(~F.col("bad") & F.col("timestamp").isNotNull()).groupBy(
            "file_id", month_label(F.col("timestamp")).alias("month")
        ).agg(F.count("*").alias("units"), F.count_if(is_pass(F.col("label"))).alias("passed"))
        log.append(agg, batch_id)
        discard(units)

    run_until_caught_up(line_stream(spark, source_dir), handle, f"{out_dir}/_checkpoint_months", max_batches)
    return log


def monthly_yield_view(spark: SparkSession, log: BatchLog, registry: DataFrame) -> DataFrame:
    """month, units, yield_rate_pct over each export's current labels file."""
    counts = _current(log.read(spark).dropDuplicates(["file_id", "month"]), registry, LABELS)
    return counts.groupBy("month").agg(F.sum("units").alias("units"), F.sum("passed").alias("_p")).select(
        "month", F.col("units").cast("bigint").alias("units"), pct(F.col("_p"), F.col("units")).alias("yield_rate_pct")
    )


def site_counts(spark: SparkSession, source_dir: str, out_dir: str, max_batches=None) -> BatchLog:
    """Stream label files into per-file outcome counts."""
    log = BatchLog(out_dir, "file_outcomes", FILE_OUTCOMES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        units = parse_label_batch(batch)
        lab = F.col("label")
        agg = units.where(~F.col("bad")).groupBy("file_id").agg(
            F.count("*").alias("units"),
            F.count_if(is_pass(lab)).alias("passed"),
            F.count_if(is_fail(lab)).alias("failed"),
        )
        log.append(agg, batch_id)
        discard(units)

    run_until_caught_up(line_stream(spark, source_dir), handle, f"{out_dir}/_checkpoint_sites", max_batches)
    return log


def outcome_counts_view(spark: SparkSession, log: BatchLog, registry: DataFrame) -> DataFrame:
    """site, units, passed, failed over each export's current labels file."""
    counts = _current(log.read(spark).dropDuplicates(["file_id"]), registry, LABELS)
    return counts.groupBy("site").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("units", "passed", "failed")]
    )


# Matrix -----------------------------------------------------------------------

MATRIX_UNITS = "file_id bigint, unit_pos bigint, n_tokens bigint, bad boolean, readings array<double>"
FILE_COLUMNS = "file_id bigint, pos bigint, units bigint, n_missing bigint"
FILE_SHAPES = "file_id bigint, width bigint, max_tokens bigint, bad_lines bigint"


def _parsed_matrix_batch(batch: DataFrame) -> DataFrame:
    """Matrix units of one micro-batch with readings at each line's own width."""
    units = mx.parsed(unit_positions(batch))
    return units.select("file_id", "unit_pos", "n_tokens", "bad", F.col("values").alias("readings"))


def _shapes(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy("file_id").agg(
        F.max(F.when(F.col("unit_pos") == 0, F.col("n_tokens"))).alias("width"),
        F.max("n_tokens").alias("max_tokens"),
        F.count_if("bad").alias("bad_lines"),
    )


def ingest_matrix(spark: SparkSession, source_dir: str, out_dir: str, max_batches=None):
    """Stream matrix files into a unit log (readings at each line's own width) and a file-shape log."""
    units_log = BatchLog(out_dir, "matrix_units", MATRIX_UNITS)
    shapes_log = BatchLog(out_dir, "matrix_shapes", FILE_SHAPES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        shapes_log.append(_shapes(units_log.append(_parsed_matrix_batch(batch), batch_id)), batch_id)

    run_until_caught_up(line_stream(spark, source_dir), handle, f"{out_dir}/_checkpoint_matrix", max_batches)
    return units_log, shapes_log


def column_counts(spark: SparkSession, source_dir: str, out_dir: str, max_batches=None):
    """Stream matrix files into per-file, per-column missing counts and a file-shape log."""
    counts_log = BatchLog(out_dir, "file_columns", FILE_COLUMNS)
    shapes_log = BatchLog(out_dir, "matrix_shapes", FILE_SHAPES)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = checkpoint(_parsed_matrix_batch(batch), "matrix-batch")
        shapes = shapes_log.append(_shapes(parsed), batch_id)
        # One row for each landed file of the batch.
        sized = parsed.join(F.broadcast(shapes.select("file_id", F.col("width").cast("int").alias("_w"))), "file_id")
        long = sized.select("file_id", F.posexplode(text.padded(F.col("readings"), F.col("_w"))).alias("pos", "value"))
        agg = long.groupBy("file_id", F.col("pos").cast("bigint").alias("pos")).agg(
            F.count("*").alias("units"), F.count_if(F.col("value").isNull()).alias("n_missing")
        )
        counts_log.append(agg, batch_id)
        discard(parsed)

    run_until_caught_up(line_stream(spark, source_dir), handle, f"{out_dir}/_checkpoint_columns", max_batches)
    return counts_log, shapes_log


def matrix_verdicts(spark: SparkSession, shapes_log: BatchLog, registry: DataFrame) -> DataFrame:
    """export_id, file_id, width, reasons of each export's current matrix file; an accepted one has no reasons.

    The reference width is that of the smallest export id, so it is
    decided at read time, when every file has arrived.
    """
    shapes = _current(shapes_log.read(spark).dropDuplicates(["file_id"]), registry, MATRIX)
    ref = shapes.where(F.col("width").isNotNull()).orderBy("export_id").select("width").limit(1).collect()
    n_ref = ref[0]["width"] if ref else None
    reasons = F.array_compact(
        F.array(
            F.when(F.col("max_tokens") > F.col("width"), mx.TOO_MANY_TOKENS),
            F.when(F.col("bad_lines") > 0, mx.BAD_READING),
            F.when(F.col("width") != F.lit(n_ref), mx.WIDTH_MISMATCH),
        )
    )
    return shapes.select("export_id", "file_id", "width", reasons.alias("reasons"))


def accepted_matrix_files(spark: SparkSession, shapes_log: BatchLog, registry: DataFrame) -> DataFrame:
    """export_id, file_id, width of each export's current matrix file that passes the matrix rules."""
    return matrix_verdicts(spark, shapes_log, registry).where(F.size("reasons") == 0).drop("reasons")


def quarantine_exports(spark: SparkSession, shapes_log: BatchLog, registry: DataFrame, out_dir: str) -> str:
    """Write the exports whose current matrix file is rejected, with the reasons, as they stand now; returns the folder."""
    path = f"{out_dir}/rejected_exports/{uuid.uuid4().hex[:12]}"
    matrix_verdicts(spark, shapes_log, registry).where(F.size("reasons") > 0).write.parquet(path)
    return path


def current_matrix_units(spark: SparkSession, units_log: BatchLog, shapes_log: BatchLog, registry: DataFrame) -> DataFrame:
    """export_id, unit_pos, readings of accepted exports' current matrix files."""
    files = accepted_matrix_files(spark, shapes_log, registry)
    units = units_log.read(spark, replays=False)
    readings = text.padded(F.col("readings"), F.col("width").cast("int"))
    # One row for each export.
    return units.join(F.broadcast(files), "file_id").select("export_id", "unit_pos", readings.alias("readings"))


def missing_counts_view(spark: SparkSession, counts_log: BatchLog, shapes_log: BatchLog, registry: DataFrame) -> DataFrame:
    """column, units, n_missing over accepted exports' current matrix files."""
    files = accepted_matrix_files(spark, shapes_log, registry)
    counts = counts_log.read(spark).dropDuplicates(["file_id", "pos"]).join(files, "file_id", "left_semi")
    return counts.groupBy("pos").agg(
        F.sum("units").cast("bigint").alias("units"), F.sum("n_missing").cast("bigint").alias("n_missing")
    ).select(F.concat(F.lit("c"), F.col("pos").cast("string")).alias("column"), "units", "n_missing")


# Pairing ----------------------------------------------------------------------


def paired_units(
    spark: SparkSession, label_log: BatchLog, units_log: BatchLog, shapes_log: BatchLog, registry: DataFrame
) -> DataFrame:
    """export_id, unit_pos, readings, label, timestamp: each unit's readings with its outcome, as far as they have landed.

    The two files of an export may land in either order and any time apart.
    What landed first waits in its log, not in memory, and shows with the other
    side null until then. A redelivery replaces its own side only. Exports
    whose current matrix file is rejected have no rows.
    """
    verdicts = matrix_verdicts(spark, shapes_log, registry)
    readings = current_matrix_units(spark, units_log, shapes_log, registry)
    outcomes = current_label_units(spark, label_log, registry).join(
        verdicts.where(F.size("reasons") > 0), "export_id", "left_anti"
    )
    return readings.join(outcomes, ["export_id", "unit_pos"], "full_outer")
