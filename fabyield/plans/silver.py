"""Silver: clean the accepted matrix and pair it with outcomes by position.

In this order: drop columns whose missing share is not below the limit, fill
the remaining gaps with each column's exact median over all units (both
classes), renumber the kept columns densely as sensor_0 … sensor_{K-1},
pair matrix and label units of an export by ``unit_pos`` (full outer, so a
label without sensors and sensors without a label both stay), and parse the
day-first time. Filling happens before pairing, so padded cells stay NULL
and unlabelled units still count toward the medians.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.functions.text import parse_time_strict
from fabyield.operators.clean import MAX_NULL_RATIO, CleaningFit, apply_cleaning, cleaning_audit, fit_cleaning
from fabyield.operators.profile import spread
from fabyield.plans.bronze import Bronze
from fabyield.session import READINGS_FORMAT, checkpoint
from fabyield.sources.storage import write_table

KEYS = ["export_id", "unit_pos"]
# Column of the stored silver table that tells units with a matrix line from labels without one.
HAS_READINGS = "has_readings"


@dataclass
class Silver:
    rows: DataFrame  # export_id, unit_pos, sensors (array<double>), label, timestamp
    fit: CleaningFit
    bronze: Bronze
    sensors: DataFrame  # accepted matrix units: export_id, unit_pos, readings

    @property
    def n_sensors(self) -> int:
        return self.fit.n_kept


def pair_units(sensors: DataFrame, labels: DataFrame, on: list[str] = KEYS) -> DataFrame:
    """Put matrix and label units side by side by position; the shorter side is padded with NULLs."""
    return sensors.join(labels, on, "full_outer")


def parsed_labels(labels: DataFrame) -> DataFrame:
    """export_id, unit_pos, label, timestamp from bronze label units; a bad time fails the job."""
    return labels.select(*KEYS, "label", parse_time_strict(F.col("time_text")).alias("timestamp"))


def clean_and_pair(
    sensors: DataFrame,
    labels: DataFrame,
    width: int,
    max_null_ratio: float = MAX_NULL_RATIO,
    all_medians: bool = False,
) -> tuple[DataFrame, CleaningFit]:
    """Fit the cleaning on stored ``sensors`` (export_id, unit_pos, readings) and pair with ``labels``."""
    fit = fit_cleaning(sensors, width, max_null_ratio, all_medians=all_medians)
    return pair_units(apply_cleaning(sensors, fit, KEYS), parsed_labels(labels)), fit


def silver_from_bronze(bronze: Bronze, max_null_ratio: float = MAX_NULL_RATIO) -> Silver:
    """The silver rows of a landing state, cleaned and written once for all reports on them."""
    if max_null_ratio not in bronze.fits:
        sensors = bronze.sensors.select(*KEYS, "readings")
        rows, fit = clean_and_pair(sensors, bronze.labels, bronze.width or 0, max_null_ratio)
        bronze.fits[max_null_ratio] = Silver(checkpoint(rows, "silver", READINGS_FORMAT), fit, bronze, sensors)
    return bronze.fits[max_null_ratio]


def outcome_rows(bronze: Bronze) -> DataFrame:
    """The silver rows without their readings: export_id, unit_pos, has_sensors, label, timestamp.

    Yield reports need no more, so they fit no medians and move no readings.
    """
    units = bronze.matrix_units.join(bronze.accepted_ids, "export_id", "left_semi")
    rows = pair_units(units.select(*KEYS, F.lit(True).alias("has_sensors")), parsed_labels(bronze.labels))
    return rows.withColumn("has_sensors", F.col("has_sensors").isNotNull())


def build_silver(
    raw_sensors: DataFrame, raw_labels: DataFrame, root: str, run_id: str, max_null_ratio: float = MAX_NULL_RATIO
) -> tuple[CleaningFit, str]:
    """Silver from the stored bronze tables: write silver_data, the kept map and the audit."""
    width = len([c for c in raw_sensors.columns if c.startswith("c")])
    sensors = raw_sensors.select(
        *KEYS, F.array(*[F.col(f"c{j}") for j in range(width)]).cast("array<double>").alias("readings")
    )
    labels = raw_labels.select(*KEYS, F.col("c0").alias("label"), F.col("c1").alias("time_text"))
    rows, fit = clean_and_pair(sensors, labels, width, max_null_ratio)
    spark = rows.sparkSession
    named = rows.select(*KEYS, F.col("sensors").isNotNull().alias(HAS_READINGS), "sensors", "label", "timestamp")
    wide = spread(named, "sensors", [fit.sensor_name(k) for k in range(fit.n_kept)])
    path = write_table(wide, root, "silver", "silver_data", run_id)
    write_table(fit.kept_map(spark), root, "silver", "kept_sensor_map", run_id)
    write_table(cleaning_audit(fit, spark), root, "silver", "cleaning_audit", run_id)
    return fit, path


def rows_from_wide(wide: DataFrame) -> tuple[DataFrame, int]:
    """Turn a stored silver_data table back into rows with a ``sensors`` array, and K.

    A row without a matrix line gets no array; with one, it has an array even if no sensor was kept.
    """
    names = sorted(
        (c for c in wide.columns if c.startswith("sensor_")), key=lambda c: int(c.split("_")[1])
    )
    sensors = F.array(*[F.col(c) for c in names]).cast("array<double>")
    return wide.select(*KEYS, F.when(F.col(HAS_READINGS), sensors).alias("sensors"), "label", "timestamp"), len(names)
