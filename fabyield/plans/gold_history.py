"""The gold reports as they stood at every month's close.

A close knows the files received by then. Which file was current, which exports
were rejected, which columns were kept and what filled their gaps all follow from
those. Rebuilding everything for each close would read old units again and again.
Instead every delivered file is parsed once, and its units are summed up by the
set of closes at which the file counted. Only these sums are dealt out to the closes.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.functions import text
from fabyield.operators.clean import MAX_NULL_RATIO
from fabyield.operators.outcomes import is_fail, is_pass, pct
from fabyield.operators.profile import column_name
from fabyield.operators.quantiles import shared_medians
from fabyield.operators.sensor_stats import mean_gap, rank_by, sensor_name
from fabyield.plans.bronze import label_units, matrix_units
from fabyield.plans.gold import TOP_K
from fabyield.plans.landing_reports import CLOSING_DAYS
from fabyield.plans.silver import parsed_labels
from fabyield.plans.yield_reports import warehouse_root
from fabyield.session import checkpoint
from fabyield.sources import matrix as mx
from fabyield.sources.landing import LABELS, MATRIX, Landing
from fabyield.sources.storage import new_run_id, write_table

TODAY = dt.datetime(9999, 12, 31)


@dataclass
class History:
    """The three reports, each with the month at whose close it stood so."""

    yield_by_month: DataFrame
    sensor_correlation: DataFrame
    summary: DataFrame


def month_closes(first: dt.datetime, last: dt.datetime, days: int = CLOSING_DAYS) -> dict[str, dt.datetime]:
    """Every month from ``first`` to ``last``, and when it closes: ``days`` days after its end."""
    months = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return {f"{m // 12:04}-{m % 12 + 1:02}": dt.datetime((m + 1) // 12, (m + 1) % 12 + 1, 1 + days) for m in months}


def standing_exports(files: DataFrame, widths: DataFrame, closes: list[dt.datetime]) -> DataFrame:
    """close, export_id, matrix_file, label_file: accepted exports with the files that were current at each close.

    ``close`` counts ``closes`` from 0. ``widths`` describes the matrix files.
    """
    later = Window.partitionBy("export_id", "kind").orderBy("received_at", "file_id")
    known = files.withColumn("replaced_at", F.lead("received_at").over(later))
    moments = F.array(*(F.struct(F.lit(i).alias("close"), F.lit(at.isoformat()).cast("timestamp_ntz").alias("at")) for i, at in enumerate(closes)))
    moments = moments.cast("array<struct<close: int, at: timestamp_ntz>>")  # also without a close
    current = lambda c: (c["at"] >= F.col("received_at")) & F.coalesce(c["at"] < F.col("replaced_at"), F.lit(True))
    held = known.select("export_id", "kind", "file_id", F.explode(F.filter(moments, current)).alias("c"))
    file_of = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("file_id")))
    exports = held.groupBy("c.close", "export_id").agg(file_of(MATRIX).alias("matrix_file"), file_of(LABELS).alias("label_file"))
    exports = exports.join(widths.withColumnRenamed("file_id", "matrix_file"), "matrix_file", "left")
    # One row for each close: the width of its smallest export id with a matrix.
    ref = exports.where(F.col("width").isNotNull()).groupBy("close").agg(F.min_by("width", "export_id").alias("ref"))
    accepted = F.col("units").isNull() | (F.size(mx.rejection_reasons(F.col("ref"))) == 0)
    return exports.join(F.broadcast(ref), "close", "left").where(accepted).select("close", "export_id", "matrix_file", "label_file")


def _closes_of(exports: DataFrame, *files: str) -> DataFrame:
    """*files, groups: the closes at which these files counted together."""
    known = exports.dropna(subset=list(files))
    return known.groupBy(*files).agg(F.sort_array(F.collect_list("close")).alias("groups"))


def _by_close(sums: DataFrame, keys: list[str], aggregates: list) -> DataFrame:
    """Deal sums by sets of closes out to each close, and sum them up there."""
    return sums.withColumn("close", F.explode("groups")).groupBy("close", *keys).agg(*aggregates)


def _class_mean(name: str) -> F.Column:
    """The mean of a class after its gaps were filled with the median; the value itself where all are equal."""
    n, gaps, total, lo, hi = (F.col(f"{name}_{part}") for part in ("n", "gaps", "sum", "lo", "hi"))
    fill = F.when(gaps > 0, F.col("median"))
    mean = F.try_divide(F.coalesce(total, F.lit(0.0)) + gaps * F.coalesce(fill, F.lit(0.0)), n + gaps)
    return F.when(F.least(lo, fill) == F.greatest(hi, fill), F.least(lo, fill)).otherwise(mean)


def _kept_columns(units: DataFrame) -> DataFrame:
    """close, pos, k, median: columns kept at each close, numbered densely; the median where there are gaps to fill."""
    long = units.select("groups", F.posexplode("readings").alias("pos", "value")).withColumn("pos", F.col("pos").cast("bigint"))
    counts = long.groupBy("groups", "pos").agg(F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("gaps"))
    counts = _by_close(counts, ["pos"], [F.sum("n").alias("n"), F.sum("gaps").alias("gaps")])
    kept = checkpoint(counts.where(F.col("gaps").cast("double") / F.col("n") < MAX_NULL_RATIO), "kept-columns")
    gappy = kept.where("gaps > 0").select("pos").distinct()
    medians = shared_medians(long.join(F.broadcast(gappy), "pos", "left_semi").withColumnRenamed("pos", "key"))
    found = kept.sparkSession.createDataFrame([(*key, m) for key, m in medians.items()], "close int, pos bigint, median double")
    k = F.row_number().over(Window.partitionBy("close").orderBy("pos")) - 1
    return kept.select("close", "pos", k.alias("k")).join(found, ["close", "pos"], "left")


def build_history(landing: Landing, k: int = TOP_K) -> History:
    """The gold reports of every month from the earliest to the latest test time of today's units."""
    spark = landing.files.sparkSession
    matrix, labels = matrix_units(landing, landing.files), label_units(landing, landing.files)
    widths = checkpoint(mx.export_widths(matrix, "file_id"), "file-widths")
    today = standing_exports(landing.files, widths, [TODAY]).select(F.col("label_file").alias("file_id"))
    time = parsed_labels(labels.join(today, "file_id", "left_semi")).agg(F.min("timestamp"), F.max("timestamp")).collect()[0]
    closes = month_closes(*time) if time[0] else {}
    names = spark.createDataFrame([(i, m) for i, m in enumerate(closes)], "close int, month string")
    exports = checkpoint(standing_exports(landing.files, widths, list(closes.values())), "standing-exports")

    # Every accepted export has the width of its own first line, so units are padded to that.
    spans = _closes_of(exports, "matrix_file").join(widths.select(F.col("file_id").alias("matrix_file"), "width"), "matrix_file")
    units = matrix.withColumnRenamed("file_id", "matrix_file").join(spans, "matrix_file")
    units = checkpoint(units.select("matrix_file", "unit_pos", "groups", text.padded(F.col("values"), F.col("width").cast("int")).alias("readings")), "history-units")
    kept = checkpoint(_kept_columns(units), "history-columns")

    outcomes = labels.select(F.col("file_id").alias("label_file"), "unit_pos", "label").where(F.col("label").isin(-1, 1))
    paired = units.drop("groups").join(_closes_of(exports, "matrix_file", "label_file"), "matrix_file").join(outcomes, ["label_file", "unit_pos"])
    long = paired.select("groups", "label", F.posexplode("readings").alias("pos", "value"))
    v = F.col("value")
    parts = {"n": F.count(v), "gaps": F.count_if(v.isNull()), "sum": F.sum(v), "lo": F.min(v), "hi": F.max(v)}
    sums = long.groupBy("groups", "label", "pos").agg(*(a.alias(p) for p, a in parts.items()))
    merge = {"n": F.sum, "gaps": F.sum, "sum": F.sum, "lo": F.min, "hi": F.max}
    classes = {"pass": is_pass(F.col("label")), "fail": is_fail(F.col("label"))}
    merged = [f(F.when(of, F.col(p))).alias(f"{c}_{p}") for c, of in classes.items() for p, f in merge.items()]
    means = kept.join(_by_close(sums, ["pos"], merged), ["close", "pos"], "left")
    means = means.withColumns({"mean_pass": _class_mean("pass"), "mean_fail": _class_mean("fail")})
    ranked = rank_by(mean_gap(means), F.col("mean_difference"), ["close"], "pos").where(F.col("rank") <= k)
    top = ranked.join(F.broadcast(names), "close").select(
        "month", "rank", sensor_name(F.col("k")).alias("sensor"), column_name(F.col("pos")).alias("column"), "mean_difference"
    )
    top = checkpoint(top, "sensor-history")

    tested = labels.join(_closes_of(exports, "label_file").withColumnRenamed("label_file", "file_id"), "file_id")
    tested = tested.select("groups", "label", text.parse_time_strict(F.col("time_text")).alias("timestamp"))
    monthly = tested.groupBy("groups", text.month_label(F.col("timestamp")).alias("tested_month")).agg(
        F.count("*").alias("units"), F.count_if(is_pass(F.col("label"))).alias("passed"),
        F.count_if(is_fail(F.col("label"))).alias("failed"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
    )
    totals = [F.sum(c).alias(c) for c in ("units", "passed", "failed")]
    monthly = checkpoint(_by_close(monthly, ["tested_month"], [*totals, F.min("first").alias("first"), F.max("last").alias("last")]), "month-history")
    by_month = monthly.where(F.col("tested_month").isNotNull()).join(F.broadcast(names), "close").select(
        "month", "tested_month", pct(F.col("passed"), F.col("units")).alias("yield_rate_pct")
    )
    summary = _summaries(exports, widths, labels, monthly, kept, names)
    return History(by_month, top, summary)


def _summaries(exports: DataFrame, widths: DataFrame, labels: DataFrame, monthly: DataFrame, kept: DataFrame, names: DataFrame) -> DataFrame:
    """One summary for each close. Units pair by position, so an export has as many as the longer of its two files."""
    lengths = widths.select("file_id", "units").unionByName(labels.groupBy("file_id").agg(F.count("*").alias("units")))
    longest = exports.select("close", "export_id", F.explode(F.array("matrix_file", "label_file")).alias("file_id")).join(lengths, "file_id")
    units = longest.groupBy("close", "export_id").agg(F.max("units").alias("units")).groupBy("close").agg(F.sum("units").alias("total_units"))
    outcomes = monthly.groupBy("close").agg(
        F.sum("passed").alias("total_pass"), F.sum("failed").alias("total_fail"), F.min("first").alias("date_start"), F.max("last").alias("date_end")
    )
    joined = names.join(units, "close", "left").join(outcomes, "close", "left")
    joined = joined.join(kept.groupBy("close").agg(F.count("*").alias("n_sensors")), "close", "left")
    joined = joined.fillna(0, ["total_units", "total_pass", "total_fail", "n_sensors"])
    rate = pct(F.col("total_pass"), F.col("total_units")).alias("yield_rate_pct")
    return joined.select("month", "total_units", "total_pass", "total_fail", rate, "date_start", "date_end", "n_sensors")


def gold_history(spark: SparkSession, root: str) -> DataFrame:
    """month, rank, sensor, column, mean_difference: the published sensor report as it stood at every month's close.

    ``column`` is the raw column behind a sensor, whose name can change from close to
    close. The histories of all three gold reports are written to a new warehouse folder.
    """
    history = build_history(Landing.read(spark, root))
    warehouse, run_id = warehouse_root(spark), new_run_id()
    write_table(history.yield_by_month, warehouse, "gold", "gold_yield_by_month_history", run_id)
    write_table(history.sensor_correlation, warehouse, "gold", "gold_sensor_correlation_history", run_id)
    write_table(history.summary, warehouse, "gold", "gold_summary_history", run_id)
    return history.sensor_correlation
