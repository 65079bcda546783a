"""Units that a line sends as records, with their readings in one list, instead of as text files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.operators.clean import CleaningFit, apply_cleaning, fit_cleaning, kept_positions, null_shares


@dataclass
class Records:
    """Every unit once (unit_id, tested_at, label, readings), and which columns are kept as sensors."""

    units: DataFrame
    kept: tuple[int, ...]

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Records":
        """Copies of a unit count once. A column is kept if under 20 % of all units lack it, as in the matrix files."""
        units = spark.read.parquet(f"{root.rstrip('/')}/unit_records.parquet").dropDuplicates(["unit_id"])
        return cls(units, kept_positions(null_shares(units)))

    def sensors(self) -> DataFrame:
        """The kept readings as ``sensors``, gaps left null."""
        positions = F.array(*map(F.lit, self.kept)).cast("array<int>")
        kept = F.transform(positions, lambda j: F.get(F.col("readings"), j))
        return self.units.select("unit_id", "tested_at", "label", kept.cast("array<double>").alias("sensors"))

    def filled(self) -> tuple[DataFrame, CleaningFit]:
        """The kept readings as ``sensors``, gaps filled with the exact median of their sensor."""
        fit = fit_cleaning(self.units, 1 + max(self.kept, default=-1))
        return apply_cleaning(self.units, fit, ["unit_id", "tested_at", "label"]), fit
