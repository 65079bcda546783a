"""Reports on the accepted raw matrix: missing values, widths, constants, outages.

Each function takes a Spark session and the folder holding the landing
tables, and returns a DataFrame. They read the current files of every export,
apply the bronze rules, and compute per-column statistics in long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.functions.text import month_label
from fabyield.operators import clean, profile
from fabyield.operators.outcomes import is_fail, pct
from fabyield.operators.quantiles import approx_quantiles, exact_medians
from fabyield.plans.bronze import Bronze, shared_bronze
from fabyield.plans.silver import KEYS, parsed_labels

# Rank error of the approximate median, as a share of the column's readings.
APPROX_MEDIAN_ACCURACY = 10_000
# The median distance from the median of a normal distribution, in standard deviations.
MAD_TO_STD = 0.6745
SPIKE_SCORE = 3.5


def bronze_of(spark: SparkSession, root: str) -> Bronze:
    return shared_bronze(spark, root)


def _counts(b: Bronze) -> DataFrame:
    return profile.null_ratios(profile.null_counts(b.sensors))


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    """column, n_missing per raw position, zeros included."""
    return _counts(bronze_of(spark, root)).select("column", "n_missing")


def null_ratios(spark: SparkSession, root: str) -> DataFrame:
    """column, null_ratio: missing readings over units."""
    return _counts(bronze_of(spark, root)).select("column", "null_ratio")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """threshold_pct, n_dropped for 10…50 percent."""
    return profile.threshold_sweep(_counts(bronze_of(spark, root)))


def describe_missing(spark: SparkSession, root: str) -> DataFrame:
    """count, mean, std, min, p25, p50, p75, max of the per-column missing counts."""
    return profile.describe_missing(_counts(bronze_of(spark, root)))


def matrix_shape(spark: SparkSession, root: str) -> DataFrame:
    """n_units, n_columns (N, NULL when empty), n_missing over all N columns."""
    b = bronze_of(spark, root)
    per_unit = F.size(F.filter("readings", lambda v: v.isNull()))
    agg = b.sensors.agg(
        F.count("*").alias("n_units"), F.coalesce(F.sum(per_unit), F.lit(0)).cast("bigint").alias("n_missing")
    )
    return agg.select(
        "n_units",
        F.when(F.col("n_units") > 0, F.lit(b.width)).cast("bigint").alias("n_columns"),
        "n_missing",
    )


def unit_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, n_missing (NULL readings of the unit), short (fewer than N tokens)."""
    b = bronze_of(spark, root)
    return b.sensors.select(
        "export_id",
        "unit_pos",
        F.size(F.filter("readings", lambda v: v.isNull())).cast("bigint").alias("n_missing"),
        (F.col("n_tokens") < F.lit(b.width)).alias("short"),
    )


def _ratios(b: Bronze) -> dict[int, float]:
    return {int(r["pos"]): r["null_ratio"] for r in _counts(b).collect()}


def kept_sensor_map(spark: SparkSession, root: str, max_null_ratio: float = clean.MAX_NULL_RATIO) -> DataFrame:
    """column, sensor, position, null_ratio of the columns that survive the drop."""
    b = bronze_of(spark, root)
    ratios = _ratios(b)
    kept = clean.kept_positions(ratios, max_null_ratio)
    fit = clean.CleaningFit(b.width or 0, kept, ratios, {}, {})
    return fit.kept_map(spark)


def column_medians(spark: SparkSession, root: str, max_null_ratio: float = clean.MAX_NULL_RATIO) -> DataFrame:
    """sensor, column, median (exact) of every kept column."""
    b = bronze_of(spark, root)
    units = b.sensors.select("readings")
    fit = clean.fit_cleaning(units, b.width or 0, max_null_ratio, all_medians=True)
    return fit.medians_frame(spark)


def approx_column_medians(
    spark: SparkSession, root: str, max_null_ratio: float = clean.MAX_NULL_RATIO, accuracy: int = APPROX_MEDIAN_ACCURACY
) -> DataFrame:
    """sensor, n (readings), median_approx: a reading within rank error n / accuracy of the median."""
    b = bronze_of(spark, root)
    units = b.sensors.select("readings")
    ratios = {int(r["pos"]): r["null_ratio"] for r in profile.null_ratios(profile.null_counts(units)).collect()}
    kept = clean.kept_positions(ratios, max_null_ratio)
    names = spark.createDataFrame(
        [(j, f"sensor_{k}") for k, j in enumerate(kept)], "pos bigint, sensor string"
    )
    long = profile.to_long(units, []).where(F.col("pos").isin(list(kept)))
    approx = approx_quantiles(long, "pos", "value", [0.5], accuracy)
    return (
        names.join(approx, "pos", "left")
        .select("sensor", F.coalesce(F.col("n"), F.lit(0)).alias("n"), F.col("q")[0].alias("median_approx"))
    )


def cleaning_audit(spark: SparkSession, root: str, max_null_ratio: float = clean.MAX_NULL_RATIO) -> DataFrame:
    """cols_before, cols_after, nulls_before, nulls_after of the cleaning step."""
    b = bronze_of(spark, root)
    units = b.sensors.select("readings")
    fit = clean.fit_cleaning(units, b.width or 0, max_null_ratio)
    return clean.cleaning_audit(fit, spark)


def constant_sensors(spark: SparkSession, root: str) -> DataFrame:
    """column, value, n_values for raw columns with at most one distinct reading."""
    b = bronze_of(spark, root)
    long = profile.to_long(b.sensors, [])
    v = F.col("value")
    stats = long.groupBy("pos").agg(F.min(v).alias("lo"), F.max(v).alias("hi"), F.count(v).alias("n_values"))
    return stats.where(F.col("hi").isNull() | (F.col("lo") == F.col("hi"))).select(
        profile.column_name(F.col("pos")).alias("column"),
        # -0.0 and 0.0 are the same reading.
        (F.col("lo") + F.lit(0.0)).alias("value"),
        "n_values",
    )


def reading_spikes(spark: SparkSession, root: str, limit: float = SPIKE_SCORE) -> DataFrame:
    """export_id, unit_pos, column, reading, score: single readings far outside their column's usual range.

    The score is the distance from the column's median, in median distances,
    scaled to compare with standard deviations. Columns where at least half the
    readings are equal have no usual range.
    """
    units = bronze_of(spark, root).sensors.select(*KEYS, "readings")
    long = profile.to_long(units, KEYS)
    medians = exact_medians(long, "pos", "value")
    middle = spark.createDataFrame(list(medians.items()), "pos bigint, median double")
    apart = long.join(F.broadcast(middle), "pos").withColumn("distance", F.abs(F.col("value") - F.col("median")))
    usual = exact_medians(apart, "pos", "distance")
    spread = spark.createDataFrame([(p, d) for p, d in usual.items() if d > 0], "pos bigint, mad double")
    score = MAD_TO_STD * (F.col("value") - F.col("median")) / F.col("mad")
    return (
        apart.join(F.broadcast(spread), "pos")
        .select(*KEYS, profile.column_name(F.col("pos")).alias("column"), F.col("value").alias("reading"), score.alias("score"))
        .where(F.abs("score") > limit)
    )


def sensor_outages(spark: SparkSession, root: str) -> DataFrame:
    """export_id, column, units: columns missing for every unit of an export with two or more units."""
    b = bronze_of(spark, root)
    long = profile.to_long(b.sensors, ["export_id"])
    stats = long.groupBy("export_id", "pos").agg(
        F.count("*").alias("units"), F.count("value").alias("present")
    )
    return stats.where((F.col("units") >= 2) & (F.col("present") == 0)).select(
        "export_id", profile.column_name(F.col("pos")).alias("column"), "units"
    )


def missing_profile_tables(b: Bronze, preview_rows: int = 5) -> dict[str, DataFrame]:
    """The missing-value profile: per-column counts and ratios plus small side tables."""
    units = b.sensors.select("export_id", "unit_pos", "readings")
    counts = profile.null_ratios(profile.null_counts(units))
    return {
        "columns": counts.select("column", "n_missing", "null_ratio"),
        "shape": profile.table_shape(units, b.width),
        "preview": profile.preview(units, preview_rows),
        "total": profile.total_nulls(counts),
        "describe": profile.describe_missing(counts),
        "sweep": profile.threshold_sweep(counts),
    }


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """column, n_missing, null_ratio; stores nothing."""
    return missing_profile_tables(bronze_of(spark, root))["columns"]


def _paired_raw(b: Bronze) -> DataFrame:
    """Accepted raw matrix units joined with their label units (before any drop or fill)."""
    labels = parsed_labels(b.labels)
    return b.sensors.select(*KEYS, "readings").join(labels, KEYS)


def missingness_fail_gap(spark: SparkSession, root: str) -> DataFrame:
    """column, n_missing, n_present, fail_pct_missing, fail_pct_present over units labelled -1 or 1."""
    b = bronze_of(spark, root)
    paired = _paired_raw(b).where(F.col("label").isin(-1, 1))
    long = profile.to_long(paired, ["label"])
    miss = F.col("value").isNull()
    fail = is_fail(F.col("label"))
    stats = long.groupBy("pos").agg(
        F.count_if(miss).alias("n_missing"),
        F.count_if(~miss).alias("n_present"),
        F.count_if(miss & fail).alias("_fm"),
        F.count_if(~miss & fail).alias("_fp"),
    )
    return stats.select(
        profile.column_name(F.col("pos")).alias("column"),
        "n_missing",
        "n_present",
        pct(F.col("_fm"), F.col("n_missing")).alias("fail_pct_missing"),
        pct(F.col("_fp"), F.col("n_present")).alias("fail_pct_present"),
    )


def monthly_missing_rates(spark: SparkSession, root: str) -> DataFrame:
    """column, month, units, null_ratio over units paired with a dated label."""
    b = bronze_of(spark, root)
    paired = _paired_raw(b).where(F.col("timestamp").isNotNull())
    long = profile.to_long(paired.withColumn("month", month_label(F.col("timestamp"))), ["month"])
    stats = long.groupBy("pos", "month").agg(
        F.count("*").alias("units"), F.count_if(F.col("value").isNull()).alias("_m")
    )
    return stats.select(
        profile.column_name(F.col("pos")).alias("column"),
        "month",
        "units",
        (F.col("_m").cast("double") / F.col("units").cast("double")).alias("null_ratio"),
    )
