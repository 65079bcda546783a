"""Full refresh: bronze, silver and gold in order, each stage reading what the last wrote.

All tables of a run share one run id. A stage starts only after the previous
stage's tables are written, and reads exactly that run's snapshots. The run is
published as a whole at the end, so readers keep seeing the previous one until
then. After a stop, starting again runs a new, complete refresh.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fabyield.plans.bronze import build_bronze, parse_bronze
from fabyield.plans.gold import TOP_K, build_gold
from fabyield.plans.silver import build_silver, rows_from_wide
from fabyield.operators.clean import MAX_NULL_RATIO
from fabyield.sources.landing import Landing
from fabyield.sources.storage import new_run_id, publish_run, read_table


def run_pipeline(
    spark: SparkSession,
    landing: Landing,
    root: str,
    run_id: str | None = None,
    max_null_ratio: float = MAX_NULL_RATIO,
    k: int = TOP_K,
) -> str:
    """Rebuild every layer under ``root``; returns the run id of the published tables."""
    run_id = run_id or new_run_id()
    build_bronze(parse_bronze(landing), root, run_id)
    raw_sensors = read_table(spark, root, "bronze", "raw_sensors", run_id)
    raw_labels = read_table(spark, root, "bronze", "raw_labels", run_id)
    build_silver(raw_sensors, raw_labels, root, run_id, max_null_ratio)
    silver_wide = read_table(spark, root, "silver", "silver_data", run_id)
    rows, n_sensors = rows_from_wide(silver_wide)
    build_gold(rows, n_sensors, root, run_id, k)
    publish_run(spark, root, run_id)
    return run_id
