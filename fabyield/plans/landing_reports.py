"""Landing-quality reports: delivery status, registry reconciliation, duplicates,
validation, quarantine, alignment, lateness, re-tests, redeliveries and direct scans.

Each function takes a Spark session and the folder holding the landing tables.
Per-file statistics are plain aggregates (partial aggregation keeps a hot file
spread over many tasks); ordered computations inside a file or export use the
same block decomposition as unit numbering, so no file is handled by one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.functions import text
from fabyield.operators.clean import rename_columns
from fabyield.operators.outcomes import aggregate_by, is_fail, is_pass, pct
from fabyield.plans.bronze import Bronze, quarantined_lines, shared_bronze
from fabyield.plans.incremental import load_new_exports
from fabyield.plans.yield_reports import warehouse_root
from fabyield.session import shared
from fabyield.sources import labels as label_src
from fabyield.sources import matrix as mx
from fabyield.sources.landing import (
    BLOCK_LINES,
    LABELS,
    MATRIX,
    Landing,
    current_files,
    delivery_order,
    unit_positions,
)
from fabyield.sources.storage import new_run_id, write_table

# A file counts as late when it lands more than this many days after its last unit.
MAX_LAG_DAYS = 7
PREVIEW_UNITS = 5
# Names of the label log's columns, which has no header.
LABEL_COLUMNS = ("outcome", "tested_at")
# Days between the end of a month and the closing of its report.
CLOSING_DAYS = 7


def _kinds(landing: Landing):
    return ((MATRIX, landing.matrix_lines), (LABELS, landing.label_lines))


def export_pair_status(spark: SparkSession, root: str) -> DataFrame:
    """export_id, matrix_received, labels_received, deliveries, complete."""
    files = Landing.read(spark, root).files
    status = files.groupBy("export_id").agg(
        F.max(F.when(F.col("kind") == MATRIX, F.col("received_at"))).alias("matrix_received"),
        F.max(F.when(F.col("kind") == LABELS, F.col("received_at"))).alias("labels_received"),
        F.count("*").alias("deliveries"),
    )
    return status.withColumn(
        "complete", F.col("matrix_received").isNotNull() & F.col("labels_received").isNotNull()
    )


def _line_stats(lines: DataFrame) -> DataFrame:
    """Per file: rows, distinct line numbers and distinct unit-line numbers."""
    unit = text.is_unit_line(F.col("line"))
    return lines.groupBy("file_id").agg(
        F.count("*").alias("rows"),
        F.countDistinct("line_no").alias("distinct_lines"),
        F.countDistinct(F.when(unit, F.col("line_no"))).alias("units"),
    )


def manifest_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """file_id, declared_lines, actual_units, status for every file in the registry or the lines."""
    landing = Landing.read(spark, root)
    stats = None
    for kind, lines in _kinds(landing):
        s = _line_stats(lines).withColumn("kind", F.lit(kind))
        stats = s if stats is None else stats.unionByName(s)
    registry = landing.files.select("file_id", "kind", "declared_lines")
    registered = registry.join(stats, ["file_id", "kind"], "left").select(
        "file_id", "declared_lines", F.coalesce(F.col("units"), F.lit(0)).alias("actual_units"),
        F.col("rows").isNull().alias("_no_lines"), F.lit(False).alias("_unregistered"),
    )
    unregistered = (
        stats.join(registry.select("file_id"), "file_id", "left_anti")
        .groupBy("file_id")
        .agg(F.sum("units").alias("actual_units"))
        .select(
            "file_id", F.lit(None).cast("int").alias("declared_lines"), "actual_units",
            F.lit(False).alias("_no_lines"), F.lit(True).alias("_unregistered"),
        )
    )
    both = registered.unionByName(unregistered)
    status = (
        F.when(F.col("_unregistered"), "unregistered")
        .when(F.col("_no_lines"), "no_lines")
        .when(F.col("declared_lines").isNull(), "undeclared")
        .when(F.col("declared_lines") == F.col("actual_units"), "match")
        .otherwise("mismatch")
    )
    return both.select(
        "file_id", "declared_lines", F.col("actual_units").cast("bigint"), status.alias("status")
    )


def duplicate_line_report(spark: SparkSession, root: str) -> DataFrame:
    """kind, file_id, line_no, copies for every file position landed more than once."""
    landing = Landing.read(spark, root)
    out = None
    for kind, lines in _kinds(landing):
        d = (
            lines.groupBy("file_id", "line_no")
            .agg(F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .select(F.lit(kind).alias("kind"), "file_id", "line_no", "copies")
        )
        out = d if out is None else out.unionByName(d)
    return out


def assign_unit_positions(spark: SparkSession, root: str) -> DataFrame:
    """kind, file_id, line_no, unit_pos (NULL for blank lines) for every distinct line of every file."""
    landing = Landing.read(spark, root)
    out = None
    for kind, lines in _kinds(landing):
        lines = lines.select("file_id", "line_no", "line")
        units = unit_positions(lines).select("file_id", "line_no", "unit_pos")
        blank = (
            lines.where(~text.is_unit_line(F.col("line")))
            .select("file_id", "line_no")
            .dropDuplicates()
            .withColumn("unit_pos", F.lit(None).cast("bigint"))
        )
        part = units.unionByName(blank).withColumn("kind", F.lit(kind)).select(
            "kind", "file_id", "line_no", "unit_pos"
        )
        out = part if out is None else out.unionByName(part)
    return out


def validation_report(b: Bronze, landing: Landing) -> DataFrame:
    """Per export: unit counts, blank lines, short lines, repeated rows, declared mismatch, accepted."""
    per_file = None
    for kind, lines in _kinds(landing):
        reg = b.current.where(F.col("kind") == kind).select("file_id", "export_id", "declared_lines")
        s = _line_stats(lines.join(shared(reg.select("file_id")), "file_id", "left_semi"))
        # A file without lines has no units, which its declared number may contradict.
        s = reg.join(s, "file_id", "left").na.fill(0, ["rows", "distinct_lines", "units"]).withColumn("kind", F.lit(kind))
        per_file = s if per_file is None else per_file.unionByName(s)
    files = per_file.groupBy("export_id").agg(
        F.sum(F.when(F.col("kind") == MATRIX, F.col("units"))).alias("matrix_units"),
        F.sum(F.when(F.col("kind") == LABELS, F.col("units"))).alias("label_units"),
        F.sum(F.col("distinct_lines") - F.col("units")).alias("blank_lines"),
        F.sum(F.col("rows") - F.col("distinct_lines")).alias("repeated_rows"),
        F.max((F.col("declared_lines") != F.col("units")).cast("int")).alias("_mismatch"),
    )
    kinds = b.current.groupBy("export_id").agg(F.countDistinct("kind").alias("_kinds"))
    widths = b.verdicts.select("export_id", "width", "accepted")
    short = (
        b.matrix_units.join(widths, "export_id")
        .groupBy("export_id")
        .agg(F.count_if(F.col("n_tokens") < F.col("width")).alias("short_lines"))
    )
    exports = landing.files.select("export_id").distinct()
    zero = F.lit(0).cast("bigint")
    return (
        exports.join(files, "export_id", "left")
        .join(short, "export_id", "left")
        .join(kinds, "export_id", "left")
        .join(widths, "export_id", "left")
        .select(
            "export_id",
            F.coalesce(F.col("matrix_units"), zero).alias("matrix_units"),
            F.coalesce(F.col("label_units"), zero).alias("label_units"),
            F.coalesce(F.col("blank_lines"), zero).alias("blank_lines"),
            F.coalesce(F.col("short_lines"), zero).alias("short_lines"),
            F.coalesce(F.col("repeated_rows"), zero).alias("repeated_rows"),
            (F.col("_mismatch") == 1).alias("declared_mismatch"),
            (F.coalesce(F.col("accepted"), F.lit(False)) & (F.col("_kinds") == 2)).alias("accepted"),
        )
    )


def export_validation(spark: SparkSession, root: str) -> DataFrame:
    """The validation report of every export's current file pair, written as a table."""
    landing = Landing.read(spark, root)
    report = validation_report(shared_bronze(spark, root), landing)
    wh, run_id = warehouse_root(spark), new_run_id()
    write_table(report, wh, "bronze", "export_validation", run_id)
    return spark.read.parquet(f"{wh}/bronze/export_validation/run={run_id}")


def bad_export_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """export_id, file_id, line_no, reason of every offending line; written as a table."""
    b = shared_bronze(spark, root)
    wh, run_id = warehouse_root(spark), new_run_id()
    write_table(quarantined_lines(b), wh, "bronze", "quarantine", run_id)
    return spark.read.parquet(f"{wh}/bronze/quarantine/run={run_id}")


def unit_alignment_gaps(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, side ('matrix_only' or 'labels_only') for unpaired units."""
    b = shared_bronze(spark, root)
    m = b.matrix_units.join(b.accepted_ids, "export_id", "left_semi").select(
        "export_id", "unit_pos", F.lit(True).alias("_m")
    )
    lab = b.label_units.join(b.accepted_ids, "export_id", "left_semi").select(
        "export_id", "unit_pos", F.lit(True).alias("_l")
    )
    paired = m.join(lab, ["export_id", "unit_pos"], "full_outer")
    return paired.where(F.col("_m").isNull() | F.col("_l").isNull()).select(
        "export_id", "unit_pos", F.when(F.col("_l").isNull(), "matrix_only").otherwise("labels_only").alias("side")
    )


def _label_unit_times(b: Bronze) -> DataFrame:
    """export_id, unit_pos, timestamp of the readable label lines; the others keep their positions."""
    return b.label_units.where("NOT bad").select(
        "export_id", "unit_pos", text.parse_time(F.col("time_text")).alias("timestamp")
    )


def late_file_report(spark: SparkSession, root: str, max_lag_days: int = MAX_LAG_DAYS) -> DataFrame:
    """file_id, export_id, kind, last_unit_time, lag_hours of current files that landed late."""
    b = shared_bronze(spark, root)
    last = _label_unit_times(b).groupBy("export_id").agg(F.max("timestamp").alias("last_unit_time"))
    files = b.current.join(last, "export_id").where(F.col("last_unit_time").isNotNull())
    lag_us = F.timestamp_diff("MICROSECOND", F.col("last_unit_time"), F.col("received_at"))
    late = files.where(
        F.col("received_at") > F.col("last_unit_time") + F.expr(f"INTERVAL {int(max_lag_days)} DAYS")
    )
    return late.select(
        "file_id", "export_id", "kind", "last_unit_time", (lag_us / F.lit(3.6e9)).alias("lag_hours")
    )


def running_max_before(df: DataFrame, key: str, order: str, value: str, block: int = BLOCK_LINES) -> DataFrame:
    """Adds ``_prev_max``: the greatest ``value`` among rows of the same key with smaller ``order``.

    Computed per block of ``block`` order values plus the maxima of earlier
    blocks, so a key holding a third of all rows is still spread over tasks.
    """
    blk = F.floor(F.col(order) / F.lit(block)).cast("bigint")
    d = df.withColumn("_blk", blk)
    within = Window.partitionBy(key, "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_in_blk", F.max(value).over(within))
    block_max = d.groupBy(key, "_blk").agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prefix = block_max.select(key, "_blk", F.max("_bmax").over(before).alias("_pre"))
    return (
        d.join(prefix, [key, "_blk"])
        .withColumn("_prev_max", F.greatest("_in_blk", "_pre"))
        .drop("_blk", "_in_blk", "_pre")
    )


def out_of_order_units(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, timestamp, behind_minutes of units tested earlier than a unit before them."""
    b = shared_bronze(spark, root)
    times = running_max_before(_label_unit_times(b), "export_id", "unit_pos", "timestamp")
    behind = times.where(F.col("timestamp") < F.col("_prev_max"))
    return behind.select(
        "export_id",
        "unit_pos",
        "timestamp",
        F.timestamp_diff("MINUTE", F.col("timestamp"), F.col("_prev_max")).cast("bigint").alias("behind_minutes"),
    )


def longest_fail_runs(spark: SparkSession, root: str, names: tuple[str, ...] = LABEL_COLUMNS) -> DataFrame:
    """export_id, units, longest_run, first_unit_pos: each export's longest unbroken run of failed units.

    A failed unit's run is named by the last other unit before it, a running
    maximum, so an export of any size is spread over tasks. An unreadable line ends a run.
    ``names`` are the names of the log's raw columns, the outcome first; another number of names is an error.
    """
    b = shared_bronze(spark, root)
    raw = b.label_units.select("export_id", "unit_pos", "bad", F.col("label").alias("c0"), F.col("time_text").alias("c1"))
    raw = rename_columns(raw, list(names), keep=("export_id", "unit_pos", "bad"))
    fail = F.coalesce(is_fail(F.col(names[0])) & ~F.col("bad"), F.lit(False))
    units = raw.select("export_id", "unit_pos", "bad", fail.alias("fail"))
    marked = running_max_before(
        units.withColumn("other", F.when(~F.col("fail"), F.col("unit_pos"))), "export_id", "unit_pos", "other"
    )
    runs = marked.where("fail").groupBy("export_id", F.coalesce("_prev_max", F.lit(-1)).alias("after")).agg(
        F.count("*").alias("length"), F.min("unit_pos").alias("first")
    )
    longest = aggregate_by(runs, "export_id", F.max(F.struct("length", (-F.col("first")).alias("early"))), "run")
    counts = aggregate_by(units.where("NOT bad"), "export_id", F.count("*"), "units")
    return counts.join(longest, "export_id", "left").select(
        "export_id", "units", F.coalesce("run.length", F.lit(0)).alias("longest_run"), (-F.col("run.early")).alias("first_unit_pos")
    )


def yield_restatements(spark: SparkSession, root: str, days: int = CLOSING_DAYS) -> DataFrame:
    """month, units_at_close, units_now, yield_at_close, yield_now, restated: reports that later deliveries changed.

    A month closes ``days`` days after its end. A labels file counts from its
    arrival until the next delivery of its export, so counts per file and month
    answer for both moments.
    """
    landing = Landing.read(spark, root)
    after = Window.partitionBy("export_id").orderBy("received_at", "file_id")
    files = landing.files.where(F.col("kind") == LABELS).select(
        "file_id", "received_at", F.lead("received_at").over(after).alias("replaced_at")
    )
    units = label_src.label_fields(unit_positions(landing.label_lines.select("file_id", "line_no", "line")))
    time = text.parse_time(F.col("time_text"))
    months = units.where("NOT bad").groupBy("file_id", F.trunc(time.cast("date"), "month").alias("start")).agg(
        F.count("*").alias("units"), F.count_if(is_pass(F.col("label"))).alias("passed")
    )
    close = F.date_add(F.add_months("start", 1), days).cast("timestamp_ntz")
    counted = months.join(files, "file_id").withColumn(
        "then", (F.col("received_at") <= close) & F.coalesce(F.col("replaced_at") > close, F.lit(True))
    ).withColumn("now", F.col("replaced_at").isNull())
    sums = [
        F.coalesce(F.sum(F.when(F.col(moment), F.col(c))), F.lit(0)).alias(f"{c}_{moment}")
        for c in ("units", "passed") for moment in ("then", "now")
    ]
    changed = (F.col("units_then") != F.col("units_now")) | (F.col("passed_then") != F.col("passed_now"))
    return (
        counted.where("then OR now").groupBy("start").agg(*sums).orderBy("start")
        .select(
            text.month_label(F.col("start")).alias("month"), F.col("units_then").alias("units_at_close"), "units_now",
            pct(F.col("passed_then"), F.col("units_then")).alias("yield_at_close"),
            pct(F.col("passed_now"), F.col("units_now")).alias("yield_now"), changed.alias("restated"),
        )
    )


def redelivery_audit(landing: Landing) -> DataFrame:
    """Per export and kind with several files: the current and previous file and what changed."""
    ordered = delivery_order(landing.files).where(F.col("deliveries") > 1)
    pair = ordered.where(F.col("delivery") >= F.col("deliveries") - 1).select(
        "export_id", "kind", "file_id", (F.col("delivery") == F.col("deliveries")).alias("is_current")
    )
    out = None
    for kind, lines in _kinds(landing):
        reg = pair.where(F.col("kind") == kind)
        sel = lines.select("file_id", "line_no", "line").join(reg.select("file_id"), "file_id", "left_semi")
        units = unit_positions(sel).join(reg, "file_id").select(
            "export_id", "kind", "is_current", "file_id", "unit_pos",
            text.normalized_line(F.col("line")).alias("norm"),
        )
        cur_u = units.where("is_current").select(
            "export_id", "kind", "unit_pos", F.col("norm").alias("_after")
        )
        prev_u = units.where(~F.col("is_current")).select(
            "export_id", "kind", "unit_pos", F.col("norm").alias("_before")
        )
        changes = (
            cur_u.join(prev_u, ["export_id", "kind", "unit_pos"], "full_outer")
            .groupBy("export_id", "kind")
            .agg(
                F.count("_before").alias("units_before"),
                F.count("_after").alias("units_after"),
                F.count_if(~F.col("_before").eqNullSafe(F.col("_after"))).alias("units_changed"),
            )
        )
        files = reg.groupBy("export_id", "kind").agg(
            F.max(F.when(~F.col("is_current"), F.col("file_id"))).alias("previous_file_id"),
            F.max(F.when(F.col("is_current"), F.col("file_id"))).alias("current_file_id"),
        )
        zero = F.lit(0).cast("bigint")
        part = files.join(changes, ["export_id", "kind"], "left").select(
            "export_id", "kind", "previous_file_id", "current_file_id",
            F.coalesce("units_before", zero).alias("units_before"),
            F.coalesce("units_after", zero).alias("units_after"),
            F.coalesce("units_changed", zero).alias("units_changed"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def merge_redeliveries(spark: SparkSession, landing: Landing, store: str) -> None:
    """Load the first deliveries into an incremental bronze store, then let later ones replace their exports."""
    first = delivery_order(landing.files).where("delivery = 1").drop("delivery", "deliveries")
    load_new_exports(spark, landing.only(first), store)
    load_new_exports(spark, landing, store)


def redelivery_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge redeliveries into bronze (current files win) and return the audit, one row per redelivery.

    The first delivery of every file is loaded, then the redelivered exports replace theirs.
    """
    landing = Landing.read(spark, root)
    wh, run_id = warehouse_root(spark), new_run_id()
    merge_redeliveries(spark, landing, f"{wh}/incremental")
    write_table(redelivery_audit(landing), wh, "bronze", "redelivery_audit", run_id)
    return spark.read.parquet(f"{wh}/bronze/redelivery_audit/run={run_id}")


def read_matrix(spark: SparkSession, root: str) -> DataFrame:
    """file_id, unit_pos, readings of every delivered matrix file at its own width."""
    lines = Landing.read(spark, root).matrix_lines.select("file_id", "line_no", "line")
    units = mx.parsed(unit_positions(lines))
    return mx.file_readings(units).select("file_id", "unit_pos", "readings")


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    """file_id, unit_pos, label, time_text of every delivered label file."""
    lines = Landing.read(spark, root).label_lines.select("file_id", "line_no", "line")
    units = label_src.label_fields(unit_positions(lines))
    return units.select("file_id", "unit_pos", label_src.strict_label().alias("label"), "time_text")


def infer_columns(spark: SparkSession, root: str) -> DataFrame:
    """column, n_values, inferred_type ('bigint', 'double' or 'string') per position."""
    b = shared_bronze(spark, root)
    units = b.tokens
    n_units = units.count()
    long = units.select(F.posexplode("toks").alias("pos", "tok")).where(F.col("pos") < F.lit(b.width or 0))
    tok = F.col("tok")
    present = ~text.is_missing_token(tok)
    stats = long.groupBy("pos").agg(
        F.count_if(present).alias("n_values"),
        F.count_if(present & text.is_integer_token(tok)).alias("_ints"),
        F.count_if(present & text.is_number_token(tok)).alias("_nums"),
    )
    kind = (
        F.when((F.col("n_values") == F.lit(n_units)) & (F.col("_ints") == F.col("n_values")), "bigint")
        .when(F.col("_nums") == F.col("n_values"), "double")
        .otherwise("string")
    )
    return stats.select(
        F.concat(F.lit("c"), F.col("pos").cast("string")).alias("column"), "n_values", kind.alias("inferred_type")
    )


ABSENT = "<absent>"


def missing_token_census(spark: SparkSession, root: str) -> DataFrame:
    """token, cells, files: how missing readings are spelled, including absent trailing tokens."""
    b = shared_bronze(spark, root)
    units = b.tokens
    width = F.lit(b.width or 0)
    spelled = (
        units.select("file_id", F.explode("toks").alias("token"))
        .where(text.is_missing_token(F.col("token")))
        .groupBy("token")
        .agg(F.count("*").alias("cells"), F.countDistinct("file_id").alias("files"))
    )
    absent = (
        units.where(F.col("n_tokens") < width)
        .agg(
            F.sum(width - F.col("n_tokens")).cast("bigint").alias("cells"),
            F.countDistinct("file_id").alias("files"),
        )
        .where(F.col("cells") > 0)
        .select(F.lit(ABSENT).alias("token"), "cells", "files")
    )
    return spelled.unionByName(absent)


def preview_units(spark: SparkSession, root: str, n: int = PREVIEW_UNITS) -> DataFrame:
    """export_id, unit_pos, readings of the first n units of every accepted export."""
    b = shared_bronze(spark, root)
    return b.sensors.where(F.col("unit_pos") < n).select("export_id", "unit_pos", "readings")
