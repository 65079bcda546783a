"""Gold: the three published yield reports from silver rows.

* ``gold_yield_by_month``: month, yield_rate_pct.
* ``gold_sensor_correlation``: the k sensors whose pass and fail means differ
  most (sensor, mean_difference), largest first.
* ``gold_summary``: one row of totals, overall yield, date range and the
  number of kept sensors.

Every run publishes a fresh snapshot of all three, the summary included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.operators import outcomes, sensor_stats
from fabyield.sources.storage import write_table

TOP_K = 20


@dataclass
class GoldReports:
    yield_by_month: DataFrame
    sensor_correlation: DataFrame
    summary: DataFrame


def gold_reports(rows: DataFrame, n_sensors: int, k: int = TOP_K) -> GoldReports:
    monthly = outcomes.yield_by_month(rows).select("month", "yield_rate_pct").orderBy("month")
    ranked = sensor_stats.rank_sensors(sensor_stats.class_means(rows))
    top = sensor_stats.top_sensors(ranked, k).orderBy("rank").select("sensor", "mean_difference")
    summary = outcomes.yield_summary(rows, n_sensors)
    return GoldReports(monthly, top, summary)


def build_gold(rows: DataFrame, n_sensors: int, root: str, run_id: str, k: int = TOP_K) -> GoldReports:
    """Write the three gold tables for ``run_id`` from silver rows."""
    reports = gold_reports(rows, n_sensors, k)
    write_table(reports.yield_by_month, root, "gold", "gold_yield_by_month", run_id)
    write_table(reports.sensor_correlation, root, "gold", "gold_sensor_correlation", run_id)
    write_table(reports.summary, root, "gold", "gold_summary", run_id)
    return reports
