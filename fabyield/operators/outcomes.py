"""Pass/fail outcome reports: yield by month, summary, per-export and per-site yields.

Every report here is one grouped aggregate with map-side partial
aggregation, so a hot export or month never gathers its rows in one task.
The yield denominator is every row of the group: unknown (0) or missing
labels count as not passed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fabyield.functions.text import month_label
from fabyield.sources.labels import FAIL, PASS


def is_pass(label: Column) -> Column:
    return label == F.lit(PASS)


def is_fail(label: Column) -> Column:
    return label == F.lit(FAIL)


def pct(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator as a double; NULL when the denominator is 0."""
    return F.try_divide(F.lit(100.0) * numerator.cast("double"), denominator.cast("double"))


def outcome_aggs(label: str = "label") -> list[Column]:
    lab = F.col(label)
    return [
        F.count("*").alias("units"),
        F.count_if(is_pass(lab)).alias("passed"),
        F.count_if(is_fail(lab)).alias("failed"),
    ]


def aggregate_by(df: DataFrame, key: Column | str, agg: Column, name: str = "value") -> DataFrame:
    """Group by ``key`` and apply one aggregate expression (built-in or pandas UDF)."""
    return df.groupBy(key).agg(agg.alias(name))


def yield_by_group(rows: DataFrame, keys: list[Column | str], label: str = "label") -> DataFrame:
    """*keys, units, passed, failed, yield_rate_pct."""
    return (
        rows.groupBy(*keys)
        .agg(*outcome_aggs(label))
        .withColumn("yield_rate_pct", pct(F.col("passed"), F.col("units")))
    )


def yield_by_month(rows: DataFrame, ts: str = "timestamp", label: str = "label") -> DataFrame:
    """month (yyyy-MM), units, passed, failed, yield_rate_pct; rows without a time are left out."""
    dated = rows.where(F.col(ts).isNotNull())
    return yield_by_group(dated, [month_label(F.col(ts)).alias("month")], label)


def yield_summary(rows: DataFrame, n_sensors: int, label: str = "label", ts: str = "timestamp") -> DataFrame:
    """The one-row production summary.

    total_units counts every row, labelled or not; yield_rate_pct is NULL for
    no rows; dates ignore missing times.
    """
    lab = F.col(label)
    return rows.agg(
        F.count("*").cast("bigint").alias("total_units"),
        F.count_if(is_pass(lab)).cast("bigint").alias("total_pass"),
        F.count_if(is_fail(lab)).cast("bigint").alias("total_fail"),
        pct(F.count_if(is_pass(lab)), F.count("*")).alias("yield_rate_pct"),
        F.min(ts).cast("timestamp_ntz").alias("date_start"),
        F.max(ts).cast("timestamp_ntz").alias("date_end"),
        F.lit(n_sensors).cast("bigint").alias("n_sensors"),
    )
