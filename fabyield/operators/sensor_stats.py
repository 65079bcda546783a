"""Per-sensor statistics of cleaned units and the feature rankings built on them.

Input rows carry a ``sensors`` array (K filled readings) and a ``label``.
All statistics come from one long-form aggregate grouped by sensor position;
Spark's variance and covariance aggregates merge central moments, so partial
aggregates from thousands of tasks combine without loss of precision.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fabyield.operators.clean import SENSOR_PREFIX
from fabyield.operators.outcomes import is_fail, is_pass
from fabyield.operators.profile import to_long


def sensor_name(pos: Column) -> Column:
    return F.concat(F.lit(SENSOR_PREFIX), pos.cast("string"))


def sensor_long(rows: DataFrame, keys: list[str], extra: list[str] = ()) -> DataFrame:
    """One row per row with sensors and per sensor: *keys, *extra, pos, value."""
    return to_long(rows.where(F.col("sensors").isNotNull()), [*keys, *extra], "sensors")


def exact_mean(value: Column) -> Column:
    """The mean, which is the value itself where all are equal, whatever rounding and partitions do to the sum."""
    return F.when(F.min(value) == F.max(value), F.min(value)).otherwise(F.avg(value))


def exact_std(value: Column) -> Column:
    """The sample standard deviation, exactly 0 where two or more values are all equal."""
    return F.when((F.count(value) > 1) & (F.min(value) == F.max(value)), F.lit(0.0)).otherwise(F.stddev_samp(value))


def labelled(rows: DataFrame) -> DataFrame:
    """Rows with sensors whose label is pass (-1) or fail (1)."""
    return rows.where(F.col("sensors").isNotNull() & F.col("label").isin(-1, 1))


def class_statistics(rows: DataFrame, group: list[str] = ()) -> DataFrame:
    """Per (*group, pos): class counts, means and sample variances, overall moments,
    range, and the covariance of reading and label (as -1/1)."""
    long = sensor_long(labelled(rows), [], ["label", *group])
    v = F.col("value")
    lab = F.col("label")
    vp = F.when(is_pass(lab), v)
    vf = F.when(is_fail(lab), v)
    return long.groupBy(*group, "pos").agg(
        F.count(vp).alias("n_pass"),
        F.count(vf).alias("n_fail"),
        exact_mean(vp).alias("mean_pass"),
        exact_mean(vf).alias("mean_fail"),
        F.var_samp(vp).alias("var_pass"),
        F.var_samp(vf).alias("var_fail"),
        F.count(v).alias("n"),
        F.avg(v).alias("mean"),
        F.var_samp(v).alias("var"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.covar_samp(v, lab.cast("double")).alias("cov_label"),
        F.stddev_samp(lab.cast("double")).alias("sd_label"),
    )


def class_means(rows: DataFrame) -> DataFrame:
    """sensor, position, n_pass, n_fail, mean_pass, mean_fail over rows labelled -1 or 1.

    Every kept sensor gets a row; a class without rows gives a NULL mean.
    """
    long = sensor_long(rows, [], ["label"])
    v = F.col("value")
    vp = F.when(is_pass(F.col("label")), v)
    vf = F.when(is_fail(F.col("label")), v)
    return long.groupBy("pos").agg(
        F.count(vp).alias("n_pass"),
        F.count(vf).alias("n_fail"),
        exact_mean(vp).alias("mean_pass"),
        exact_mean(vf).alias("mean_fail"),
    ).select(
        sensor_name(F.col("pos")).alias("sensor"),
        F.col("pos").alias("position"),
        "n_pass",
        "n_fail",
        "mean_pass",
        "mean_fail",
    )


def rank_by(df: DataFrame, score: Column, group: list[str] = (), position: str = "position") -> DataFrame:
    """Adds a 1-based ``rank``: score descending, NULLs last, ties by smaller position.

    Scores that agree in twelve digits tie; what lies beyond depends on the order of summation.
    The frame has one row per sensor (and group), so the window is small.
    """
    settled = F.when(score.isNotNull(), F.format_string("%.11e", score)).cast("double")
    w = Window.partitionBy(*group).orderBy(settled.desc_nulls_last(), F.col(position).asc())
    return df.withColumn("rank", F.row_number().over(w).cast("bigint"))


def mean_gap(means: DataFrame) -> DataFrame:
    """Adds mean_difference = |mean_pass - mean_fail|, NULL when a class is empty."""
    return means.withColumn("mean_difference", F.abs(F.col("mean_pass") - F.col("mean_fail")))


def rank_sensors(means: DataFrame) -> DataFrame:
    """sensor, rank, mean_difference for every kept sensor."""
    gaps = mean_gap(means)
    return rank_by(gaps, F.col("mean_difference")).select("sensor", "rank", "mean_difference", "position")


def top_sensors(ranked: DataFrame, k: int = 20) -> DataFrame:
    """The k best-ranked sensors: sensor, mean_difference."""
    return ranked.where(F.col("rank") <= k).select("sensor", "mean_difference", "rank")


def _varies(stats: Column | None = None) -> Column:
    return F.col("min") < F.col("max")


def signal_to_noise(stats: DataFrame) -> Column:
    """(mean_pass - mean_fail) / (sd_pass + sd_fail); NULL for a class under 2 rows or a 0 denominator."""
    den = F.sqrt(F.col("var_pass")) + F.sqrt(F.col("var_fail"))
    ok = (F.col("n_pass") >= 2) & (F.col("n_fail") >= 2) & (den != 0) & _varies()
    return F.when(ok, (F.col("mean_pass") - F.col("mean_fail")) / den)


def welch_t(stats: DataFrame) -> Column:
    """(mean_pass - mean_fail) / sqrt(var_pass / n_pass + var_fail / n_fail)."""
    den = F.sqrt(F.col("var_pass") / F.col("n_pass") + F.col("var_fail") / F.col("n_fail"))
    ok = (F.col("n_pass") >= 2) & (F.col("n_fail") >= 2) & (den != 0) & _varies()
    return F.when(ok, (F.col("mean_pass") - F.col("mean_fail")) / den)


def f_score(stats: DataFrame) -> Column:
    """One-way ANOVA F of the two classes: between / (within / (n - 2))."""
    n_p, n_f, n = F.col("n_pass"), F.col("n_fail"), F.col("n")
    between = n_p * F.pow(F.col("mean_pass") - F.col("mean"), 2) + n_f * F.pow(
        F.col("mean_fail") - F.col("mean"), 2
    )
    within_ss = (n_p - 1) * F.coalesce(F.col("var_pass"), F.lit(0.0)) + (n_f - 1) * F.coalesce(
        F.col("var_fail"), F.lit(0.0)
    )
    ok = (n_p >= 1) & (n_f >= 1) & (n >= 3) & (within_ss != 0) & _varies()
    return F.when(ok, between / (within_ss / (n - 2)))


def pearson_label(stats: DataFrame) -> Column:
    """Pearson correlation of reading and label (-1/1); NULL when either does not vary."""
    den = F.sqrt(F.col("var")) * F.col("sd_label")
    ok = _varies() & (F.col("sd_label") > 0) & (den != 0)
    return F.when(ok, F.col("cov_label") / den)


SCORES = {
    "s2n": ("score", signal_to_noise, True),
    "t": ("t", welch_t, True),
    "f": ("f", f_score, False),
    "pearson": ("r", pearson_label, True),
}


def score_ranking(stats: DataFrame, method: str) -> DataFrame:
    """sensor, <score column>, rank, position for a ranking method of ``SCORES``."""
    name, fn, absolute = SCORES[method]
    scored = stats.withColumn(name, fn(stats)).withColumnRenamed("pos", "position")
    order = F.abs(F.col(name)) if absolute else F.col(name)
    return rank_by(scored, order).select(
        sensor_name(F.col("position")).alias("sensor"), name, "rank", "position"
    )


def sensor_moments(rows: DataFrame) -> DataFrame:
    """sensor, n, mean, std (sample), min, max per kept sensor over rows with sensors."""
    long = sensor_long(rows, [])
    v = F.col("value")
    return long.groupBy("pos").agg(
        F.count("*").alias("n"),
        exact_mean(v).alias("mean"),
        exact_std(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
    ).select(sensor_name(F.col("pos")).alias("sensor"), "n", "mean", "std", "min", "max", F.col("pos").alias("position"))
