"""Cleaning: drop sparse columns, fill gaps with exact medians, renumber.

The kept set depends on the data, and a Spark schema is fixed when a plan is
analysed, so cleaning is fit eagerly (a per-column statistic, one small row
per column, reaches the driver) and then applied lazily as one projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.operators import profile
from fabyield.operators.quantiles import array_medians

MAX_NULL_RATIO = 0.2
SENSOR_PREFIX = "sensor_"


@dataclass(frozen=True)
class CleaningFit:
    """Fitted cleaning: the raw width, kept positions in order, their ratios and medians."""

    width: int
    kept: tuple[int, ...]
    ratios: dict[int, float]
    medians: dict[int, float]
    n_missing: dict[int, int]

    @property
    def n_kept(self) -> int:
        return len(self.kept)

    def sensor_name(self, k: int) -> str:
        return f"{SENSOR_PREFIX}{k}"

    def kept_map(self, spark: SparkSession) -> DataFrame:
        """column (raw c_j), sensor (dense name), position k, null_ratio."""
        rows = [(f"c{j}", self.sensor_name(k), k, self.ratios[j]) for k, j in enumerate(self.kept)]
        return spark.createDataFrame(
            rows, "column string, sensor string, position bigint, null_ratio double"
        )

    def medians_frame(self, spark: SparkSession) -> DataFrame:
        """sensor, column, median for every kept column (NULL if it has no reading)."""
        rows = [
            (self.sensor_name(k), f"c{j}", self.medians.get(j)) for k, j in enumerate(self.kept)
        ]
        return spark.createDataFrame(rows, "sensor string, column string, median double")


def kept_positions(ratios: dict[int, float], max_null_ratio: float = MAX_NULL_RATIO) -> tuple[int, ...]:
    """Positions whose null ratio is strictly below the limit, in original order.

    A column at exactly the limit is dropped; constant columns are kept.
    """
    return tuple(j for j in sorted(ratios) if ratios[j] is not None and ratios[j] < max_null_ratio)


def null_shares(units: DataFrame, array_col: str = "readings") -> dict[int, float]:
    """The missing share of each column position."""
    counts = profile.null_ratios(profile.null_counts(units, array_col))
    return {int(r["pos"]): r["null_ratio"] for r in counts.collect()}


def column_medians(units: DataFrame, positions, array_col: str = "readings") -> dict[int, float]:
    """Exact median of each listed position over all units, ignoring NULLs."""
    return array_medians(units, positions, array_col)


def fit_cleaning(
    units: DataFrame,
    width: int,
    max_null_ratio: float = MAX_NULL_RATIO,
    array_col: str = "readings",
    all_medians: bool = False,
) -> CleaningFit:
    """Fit the drop and the fill on ``units``.

    Medians are needed only for kept columns that have gaps; ``all_medians``
    computes them for every kept column (for reporting).
    """
    counts = profile.null_ratios(profile.null_counts(units, array_col)).collect()
    ratios = {int(r["pos"]): r["null_ratio"] for r in counts}
    n_missing = {int(r["pos"]): int(r["n_missing"]) for r in counts}
    kept = kept_positions(ratios, max_null_ratio)
    need = kept if all_medians else [j for j in kept if n_missing[j] > 0]
    medians = column_medians(units, need, array_col)
    return CleaningFit(width, kept, ratios, medians, n_missing)


def once(value: F.Column, use) -> F.Column:
    """``use(value)``, with ``value`` evaluated once a row.

    A column that a lambda refers to may be an expression by the time the plan
    is optimized, and would then be built anew for every element. A lambda's own
    variable never is.
    """
    return F.transform(F.array(value), use)[0]


def filled_sensors(fit: CleaningFit, readings: str = "readings") -> F.Column:
    """The kept readings as one array, gaps filled with their column's median.

    Positions and medians are constant arrays, so the fill is one small
    lambda per row whatever the width.
    """
    if not fit.kept:
        return F.array().cast("array<double>")
    positions = F.array(*[F.lit(j) for j in fit.kept])
    medians = F.array(*[F.lit(fit.medians.get(j)).cast("double") for j in fit.kept])

    def fill(row: F.Column) -> F.Column:
        return F.transform(positions, lambda j, i: F.coalesce(F.get(row, j), F.get(medians, i)))

    return once(F.col(readings), fill).cast("array<double>")


def apply_cleaning(units: DataFrame, fit: CleaningFit, keys: list[str], readings: str = "readings") -> DataFrame:
    """One projection: *keys, sensors (array of K filled doubles)."""
    return units.select(*keys, filled_sensors(fit, readings).alias("sensors"))


def cleaning_audit(fit: CleaningFit, spark: SparkSession) -> DataFrame:
    """cols_before, cols_after, nulls_before (kept columns only), nulls_after.

    After filling, only a kept column with no reading at all keeps its gaps.
    """
    nulls_before = sum(fit.n_missing[j] for j in fit.kept)
    nulls_after = sum(fit.n_missing[j] for j in fit.kept if fit.medians.get(j) is None and fit.n_missing[j] > 0)
    return spark.createDataFrame(
        [(fit.width, fit.n_kept, nulls_before, nulls_after)],
        "cols_before bigint, cols_after bigint, nulls_before bigint, nulls_after bigint",
    )


def rename_columns(df: DataFrame, names: list[str], keep: tuple[str, ...] = ("export_id", "unit_pos")) -> DataFrame:
    """Rename the non-key columns by position; a wrong count is an error."""
    others = [c for c in df.columns if c not in keep]
    if len(others) != len(names):
        raise ValueError(f"expected {len(others)} names, got {len(names)}")
    return df.withColumnsRenamed(dict(zip(others, names)))
