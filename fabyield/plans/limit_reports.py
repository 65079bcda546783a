"""Reports for setting sensor limits: the best single limit of each sensor, and short rules of several."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.operators import limits
from fabyield.operators.outcomes import pct
from fabyield.operators.sensor_stats import labelled, sensor_name
from fabyield.plans.yield_reports import silver_of
from fabyield.session import checkpoint


def sensor_alarm_limits(spark: SparkSession, root: str) -> DataFrame:
    """sensor, rank, separation, limit, side, caught_pct, false_alarm_pct per kept sensor.

    The limit is the reading that best separates failed from passed units: the
    shares of the two classes at or below it differ most, by ``separation``.
    Failed units lie on ``side`` of it. ``caught_pct`` of the failed and
    ``false_alarm_pct`` of the passed units lie there. Sensors that separate
    nothing, or data with one class only, have no limit.
    """
    silver = silver_of(spark, root)
    best = limits.best_separations(labelled(silver.rows))
    sensors = spark.range(silver.n_sensors).select(F.col("id").alias("pos"))
    both = F.col("all_passes").cast("double") * F.col("all_fails")
    separation = F.try_divide(F.col("gap").cast("double"), both)
    high = F.col("fails") * F.col("all_passes").cast("decimal(19,0)") < F.col("passes") * F.col("all_fails").cast("decimal(19,0)")

    def share(kind: str):
        below = F.col(kind)
        return pct(F.when(high, F.col(f"all_{kind}") - below).otherwise(below), F.col(f"all_{kind}"))

    found = F.col("separation") > 0
    # One row for each sensor.
    order = Window.orderBy(F.when(F.col("separation").isNotNull(), F.col("gap")).desc_nulls_last(), "pos")
    return sensors.join(best, "pos", "left").withColumn("separation", separation).select(
        sensor_name(F.col("pos")).alias("sensor"),
        F.row_number().over(order).cast("bigint").alias("rank"),
        "separation",
        F.when(found, F.col("limit")).alias("limit"),
        F.when(found, F.when(high, "high").otherwise("low")).alias("side"),
        F.when(found, share("fails")).alias("caught_pct"),
        F.when(found, share("passes")).alias("false_alarm_pct"),
    )


def fail_rules(spark: SparkSession, root: str) -> DataFrame:
    """node, sensor, limit, units, fails, fail_pct: up to three sensor limits in a row that set apart units with other fail rates.

    Node 1 holds all labelled units. Units with a reading of at most ``limit`` on
    node i's sensor go to node 2i, the others to 2i + 1.
    """
    rows = checkpoint(labelled(silver_of(spark, root).rows).select("sensors", "label"), "rule-units")
    found = [
        (n.node, None if n.pos is None else f"sensor_{n.pos}", n.limit, n.units, n.fails, 100.0 * n.fails / n.units)
        for n in limits.fail_rules(rows)
    ]
    return spark.createDataFrame(found, "node bigint, sensor string, limit double, units bigint, fails bigint, fail_pct double")
