"""Layer jobs and yield reports over silver rows.

Each function takes a Spark session and the folder holding the landing
tables. The layer jobs (bronze, silver, gold, full refresh) write their tables
under a fresh warehouse folder in the session's shared work folder and return
what they published; the reports compute from silver rows without writing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.functions.text import month_label, parse_time_strict
from fabyield.operators import outcomes, sensor_stats
from fabyield.operators.clean import MAX_NULL_RATIO, kept_positions, null_shares
from fabyield.plans import gold as gold_plan
from fabyield.plans import silver as silver_plan
from fabyield.plans.bronze import build_bronze, shared_bronze
from fabyield.plans.refresh import run_pipeline
from fabyield.session import work_dir
from fabyield.sources.landing import LABELS, Landing
from fabyield.sources.storage import new_run_id, read_table

# Rows whose relative error the distinct-time estimate may have (HyperLogLog++).
DISTINCT_TIMES_RSD = 0.01


def warehouse_root(spark: SparkSession) -> str:
    """A new warehouse folder inside the session's shared work folder."""
    return f"{work_dir(spark)}/warehouse-{uuid.uuid4().hex[:12]}"


def silver_of(spark: SparkSession, root: str, max_null_ratio: float = MAX_NULL_RATIO) -> silver_plan.Silver:
    return silver_plan.silver_from_bronze(shared_bronze(spark, root), max_null_ratio)


def _label_sites(current: DataFrame) -> DataFrame:
    """export_id, site of the export's current labels file."""
    return current.where(F.col("kind") == LABELS).select("export_id", "site")


# Layer jobs ------------------------------------------------------------------


def bronze_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Write raw_sensors, raw_labels and the quarantine; return export_id, unit_pos, readings."""
    bronze = build_bronze(shared_bronze(spark, root), warehouse_root(spark), new_run_id())
    return bronze.sensors.select("export_id", "unit_pos", "readings")


def silver_transform(spark: SparkSession, root: str, max_null_ratio: float = MAX_NULL_RATIO) -> DataFrame:
    """Bronze then silver; return export_id, unit_pos, sensors, label, timestamp as written."""
    wh, run_id = warehouse_root(spark), new_run_id()
    build_bronze(shared_bronze(spark, root), wh, run_id)
    silver_plan.build_silver(
        read_table(spark, wh, "bronze", "raw_sensors", run_id),
        read_table(spark, wh, "bronze", "raw_labels", run_id),
        wh,
        run_id,
        max_null_ratio,
    )
    rows, _ = silver_plan.rows_from_wide(read_table(spark, wh, "silver", "silver_data", run_id))
    return rows


def gold_transform(spark: SparkSession, root: str) -> DataFrame:
    """Bronze, silver and gold; return the published one-row summary."""
    wh = warehouse_root(spark)
    run_id = run_pipeline(spark, Landing.read(spark, root), wh)
    return read_table(spark, wh, "gold", "gold_summary", run_id)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """One entry point rebuilding every layer; returns gold_yield_by_month."""
    wh = warehouse_root(spark)
    run_id = run_pipeline(spark, Landing.read(spark, root), wh)
    return read_table(spark, wh, "gold", "gold_yield_by_month", run_id)


# Reports over silver rows -------------------------------------------------------


def yield_by_month(spark: SparkSession, root: str) -> DataFrame:
    """month, yield_rate_pct over dated silver rows."""
    rows = silver_plan.outcome_rows(shared_bronze(spark, root))
    return outcomes.yield_by_month(rows).select("month", "yield_rate_pct").orderBy("month")


def yield_summary(spark: SparkSession, root: str) -> DataFrame:
    """The one-row production summary; nothing is published."""
    bronze = shared_bronze(spark, root)
    kept = kept_positions(null_shares(bronze.sensors))
    return outcomes.yield_summary(silver_plan.outcome_rows(bronze), len(kept))


def class_means(spark: SparkSession, root: str) -> DataFrame:
    """sensor, position, n_pass, n_fail, mean_pass, mean_fail per kept sensor."""
    return sensor_stats.class_means(silver_of(spark, root).rows)


def rank_sensors(spark: SparkSession, root: str) -> DataFrame:
    """sensor, rank, mean_difference for every kept sensor."""
    ranked = sensor_stats.rank_sensors(sensor_stats.class_means(silver_of(spark, root).rows))
    return ranked.select("sensor", "rank", "mean_difference")


def top_sensors(spark: SparkSession, root: str, k: int = gold_plan.TOP_K) -> DataFrame:
    """sensor, mean_difference of the k best-ranked sensors (the gold sensor report)."""
    ranked = sensor_stats.rank_sensors(sensor_stats.class_means(silver_of(spark, root).rows))
    return sensor_stats.top_sensors(ranked, k).select("sensor", "mean_difference")


def export_yield(spark: SparkSession, root: str) -> DataFrame:
    """export_id, units, failed, yield_rate_pct, first_time, last_time per export."""
    rows = silver_plan.outcome_rows(shared_bronze(spark, root))
    return rows.groupBy("export_id").agg(
        *outcomes.outcome_aggs(),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    ).select(
        "export_id",
        "units",
        "failed",
        outcomes.pct(F.col("passed"), F.col("units")).alias("yield_rate_pct"),
        "first_time",
        "last_time",
    )


def site_monthly_yield(spark: SparkSession, root: str) -> DataFrame:
    """site, month, units, yield_rate_pct over dated silver rows."""
    bronze = shared_bronze(spark, root)
    rows = silver_plan.outcome_rows(bronze).where(F.col("timestamp").isNotNull()).join(
        _label_sites(bronze.current), "export_id", "left"
    )
    return outcomes.yield_by_group(
        rows, ["site", month_label(F.col("timestamp")).alias("month")]
    ).select("site", "month", "units", "yield_rate_pct")


def failed_units(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, timestamp, site, has_sensors of every failed silver row."""
    bronze = shared_bronze(spark, root)
    failed = silver_plan.outcome_rows(bronze).where(outcomes.is_fail(F.col("label")))
    return failed.join(_label_sites(bronze.current), "export_id", "left").select(
        "export_id", "unit_pos", "timestamp", "site", "has_sensors"
    )


def silver_long(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, sensor, position, value, label, timestamp: one row per unit and sensor."""
    rows = silver_of(spark, root).rows
    long = sensor_stats.sensor_long(rows, ["export_id", "unit_pos"], ["label", "timestamp"])
    return long.select(
        "export_id",
        "unit_pos",
        sensor_stats.sensor_name(F.col("pos")).alias("sensor"),
        F.col("pos").alias("position"),
        "value",
        "label",
        "timestamp",
    )


# Reports over the label log ---------------------------------------------------


def _label_times(spark: SparkSession, root: str) -> DataFrame:
    """Label units of every export's current labels file with their parsed time."""
    b = shared_bronze(spark, root)
    return b.label_units.select(
        "export_id", "unit_pos", "label", parse_time_strict(F.col("time_text")).alias("timestamp")
    )


def parse_label_times(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, timestamp, month of every current label unit."""
    return _label_times(spark, root).select(
        "export_id", "unit_pos", "timestamp", month_label(F.col("timestamp")).alias("month")
    )


def daily_unit_volume(spark: SparkSession, root: str) -> DataFrame:
    """day, units, passed, failed, distinct_times per calendar date of test."""
    units = _label_times(spark, root).where(F.col("timestamp").isNotNull())
    return units.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.count("*").alias("units"),
        F.count_if(outcomes.is_pass(F.col("label"))).alias("passed"),
        F.count_if(outcomes.is_fail(F.col("label"))).alias("failed"),
        F.countDistinct("timestamp").alias("distinct_times"),
    )


def approx_distinct_times(spark: SparkSession, root: str, rsd: float = DISTINCT_TIMES_RSD) -> DataFrame:
    """month, units, distinct_times_approx (HyperLogLog++ estimate) per month."""
    units = _label_times(spark, root).where(F.col("timestamp").isNotNull())
    return units.groupBy(month_label(F.col("timestamp")).alias("month")).agg(
        F.count("*").alias("units"),
        F.approx_count_distinct("timestamp", rsd).alias("distinct_times_approx"),
    )
