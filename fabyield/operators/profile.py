"""Missing-value profile of a sensor matrix.

The matrix is a frame of units, each with a ``readings`` array (one double
per column position, NULL when missing). Missing readings are counted over whole
Arrow batches, which leave one small row per column before anything is
shuffled. Other statistics are computed in long form: ``posexplode`` turns each
unit into one row per position, for a ``groupBy(pos)`` with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Candidate missing-share thresholds of the threshold sweep, in percent.
SWEEP_THRESHOLDS = (10, 20, 30, 40, 50)
# Rows whose readings a task counts in one go.
ROWS_AT_ONCE = 1000


def column_name(pos: Column, prefix: str = "c") -> Column:
    return F.concat(F.lit(prefix), pos.cast("string"))


def to_long(units: DataFrame, keys: list[str], array_col: str = "readings") -> DataFrame:
    """One row per unit and position: *keys, pos (bigint), value."""
    return units.select(
        *keys, F.posexplode(array_col).alias("pos", "value")
    ).withColumn("pos", F.col("pos").cast("bigint"))


def positioned(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, pa.Array]]:
    """The elements of the arrays in the first column, some rows at a time, and the position of each in its array."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS_AT_ONCE):
            arrays = batch.column(0).slice(start, ROWS_AT_ONCE)
            lengths = arrays.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
            values = arrays.flatten()
            yield np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths), values


def spread(rows: DataFrame, array_col: str, names: list[str]) -> DataFrame:
    """The rows with one double column for each element of ``array_col``, in its place.

    Arrays must have as many elements as there are names; a NULL array gives NULLs.
    Columns are cut out of whole Arrow batches, where Spark would evaluate hundreds
    of expressions for each row.
    """
    at = rows.columns.index(array_col)
    before, after = rows.columns[:at], rows.columns[at + 1 :]
    doubles = StructType([StructField(name, DoubleType()) for name in names])
    schema = StructType([*rows.select(*before).schema, *doubles, *rows.select(*after).schema])

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pc.list_element(batch.column(at), j) for j in range(len(names))]
            yield pa.record_batch([*batch.columns[:at], *columns, *batch.columns[at + 1 :]], schema.names)

    return rows.mapInArrow(cut, schema)


def null_counts(units: DataFrame, array_col: str = "readings") -> DataFrame:
    """Per column position: pos, column, n_missing, n_units."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pos, values in positioned(batches):
            n = np.bincount(pos)
            missing = np.bincount(pos[values.is_null().to_numpy(zero_copy_only=False)], minlength=len(n))
            yield pa.record_batch([np.arange(len(n)), missing, n], ["pos", "n_missing", "n_units"])

    counts = units.select(array_col).mapInArrow(count, "pos bigint, n_missing bigint, n_units bigint")
    sums = counts.groupBy("pos").agg(F.sum("n_missing").alias("n_missing"), F.sum("n_units").alias("n_units"))
    return sums.withColumn("column", column_name(F.col("pos")))


def null_ratios(counts: DataFrame) -> DataFrame:
    """Adds ``null_ratio = n_missing / n_units``, evaluated as that quotient (1 in 5 is 0.2)."""
    return counts.withColumn(
        "null_ratio", F.col("n_missing").cast("double") / F.col("n_units").cast("double")
    )


def total_nulls(counts: DataFrame) -> DataFrame:
    """One row: n_missing over the whole matrix."""
    return counts.agg(F.coalesce(F.sum("n_missing"), F.lit(0)).cast("bigint").alias("n_missing"))


def table_shape(units: DataFrame, width: int | None) -> DataFrame:
    """One row: n_rows (units) and n_cols (positions)."""
    return units.agg(F.count("*").alias("n_rows")).withColumn(
        "n_cols", F.lit(width).cast("bigint")
    )


def describe_missing(counts: DataFrame) -> DataFrame:
    """Distribution of the per-column missing counts (not of the readings).

    count, mean, std (sample), min, quartiles with linear interpolation at
    q * (count - 1), and max. The input has one row per column, so this is
    a tiny aggregate.
    """
    n = F.col("n_missing").cast("double")
    q = F.percentile(n, [0.25, 0.5, 0.75])
    return counts.agg(
        F.count("*").alias("count"),
        F.avg(n).alias("mean"),
        F.stddev_samp(n).alias("std"),
        F.min(n).alias("min"),
        q.alias("_q"),
        F.max(n).alias("max"),
    ).select(
        "count",
        "mean",
        "std",
        "min",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        "max",
    )


def threshold_sweep(ratios: DataFrame, thresholds=SWEEP_THRESHOLDS) -> DataFrame:
    """Per threshold (percent): n_dropped, the columns whose null_ratio is strictly above it.

    A column at exactly the threshold is not counted here, though cleaning
    (``ratio < max``) drops it. One aggregate, then one row per threshold.
    """
    counts = ratios.agg(
        *[
            F.count_if(F.col("null_ratio") > F.lit(t / 100.0)).alias(f"t{t}")
            for t in thresholds
        ]
    )
    rows = F.array(
        *[
            F.struct(F.lit(t).cast("bigint").alias("threshold_pct"), F.col(f"t{t}").alias("n_dropped"))
            for t in thresholds
        ]
    )
    return counts.select(F.inline(rows))


def preview(units: DataFrame, n: int = 5, group: str = "export_id", order: str = "unit_pos") -> DataFrame:
    """The first ``n`` units of every group in file order."""
    return units.where(F.col(order) < n)
