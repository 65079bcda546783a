"""The landing tables: file registry, matrix lines and label lines.

A fab delivers exports, each a matrix file and a label file landed line by
line. Nothing in the landing data carries a unit key: a unit is identified by
its export and its position among the non-blank lines of the export's current
file of each kind.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.functions import text
from fabyield.session import checkpoint, shared

MATRIX = "matrix"
LABELS = "labels"

# Lines per ranking block. Unit positions are computed inside blocks of this
# many line numbers and offset by the unit counts of earlier blocks, so no
# single file, however large, is ranked by one task.
BLOCK_LINES = 1 << 14


@dataclass(frozen=True)
class Landing:
    """The three landing tables of one site or warehouse."""

    files: DataFrame
    matrix_lines: DataFrame
    label_lines: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Landing":
        root = root.rstrip("/")
        return cls(
            files=spark.read.parquet(f"{root}/export_files.parquet"),
            matrix_lines=spark.read.parquet(f"{root}/matrix_lines.parquet"),
            label_lines=spark.read.parquet(f"{root}/label_lines.parquet"),
        )

    def lines(self, kind: str) -> DataFrame:
        return self.matrix_lines if kind == MATRIX else self.label_lines

    def restrict(self, received_before) -> "Landing":
        """The landing state as it was before ``received_before`` (a timestamp literal)."""
        return self.only(self.files.where(F.col("received_at") < F.lit(received_before)))

    def only(self, files: DataFrame) -> "Landing":
        """The landing state as if only ``files``, rows of the registry, had arrived."""
        ids = files.select("file_id")
        return Landing(
            files=files,
            matrix_lines=self.matrix_lines.join(ids, "file_id", "left_semi"),
            label_lines=self.label_lines.join(ids, "file_id", "left_semi"),
        )


def landing_state(spark: SparkSession, root: str) -> tuple:
    """Path, size and time of change of every file behind the landing tables, to tell one state from the next."""
    jvm = spark.sparkContext._jvm
    found = []
    for table in ("export_files", "matrix_lines", "label_lines"):
        folder = jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{table}.parquet")
        files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(folder, True)
        while files.hasNext():
            status = files.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
    return tuple(sorted(found))


def current_files(files: DataFrame) -> DataFrame:
    """Each export's current file of each kind: the latest received, ties to the larger id.

    A later delivery of the same export and kind replaces the earlier one whole.
    """
    w = Window.partitionBy("export_id", "kind").orderBy(
        F.col("received_at").desc(), F.col("file_id").desc()
    )
    return (
        files.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def delivery_order(files: DataFrame) -> DataFrame:
    """All files with ``delivery`` (1 = first) and ``deliveries`` per export and kind."""
    w = Window.partitionBy("export_id", "kind").orderBy("received_at", "file_id")
    return files.withColumn("delivery", F.row_number().over(w)).withColumn(
        "deliveries", F.count("*").over(Window.partitionBy("export_id", "kind"))
    )


def _block(line_no: Column, block_lines: int) -> Column:
    return F.floor(line_no / F.lit(block_lines)).cast("bigint")


def unit_positions(
    lines: DataFrame, key: str | list[str] = "file_id", block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Number the unit lines of every file by position, counting each copy once.

    ``lines`` holds ``key``, ``line_no`` and ``line``; repeated rows with the
    same key and line_no are copies. The result keeps the non-blank lines only,
    once each, with ``unit_pos``: the 0-based rank by ``line_no`` among the
    file's unit lines. The result does not depend on how the rows were split or
    ordered.

    Lines are long, so they stay where they are read. Only their numbers are
    ranked, and summed up as runs of successive unit lines, which are few. Each
    line then finds its run. Just the lines of runs that hold copies are
    gathered, to keep one of each.
    """
    keys = [key] if isinstance(key, str) else list(key)
    units = lines.where(text.is_unit_line(F.col("line"))).withColumn("_blk", _block(F.col("line_no"), block_lines))
    runs = shared(checkpoint(_unit_runs(units.select(*keys, "_blk", "line_no"), keys), "unit-runs"))
    in_run = F.col("line_no").between(F.col("_first"), F.col("_last"))

    def placed(repeated: bool) -> DataFrame:
        some = runs.where(F.col("_repeated") == repeated).withColumnsRenamed({k: f"_{k}" for k in [*keys, "_blk"]})
        same = [F.col(k) == F.col(f"_{k}") for k in [*keys, "_blk"]]
        found = units.join(some, [*same, in_run])
        return found.select(*units.drop("_blk").columns, (F.col("_start") + F.col("line_no") - F.col("_first")).alias("unit_pos"))

    return placed(False).unionByName(placed(True).dropDuplicates([*keys, "line_no"]))


def _unit_runs(numbers: DataFrame, keys: list[str]) -> DataFrame:
    """*keys, _blk, _first, _last, _start, _repeated: runs of successive unit lines within a block, from the lines' numbers.

    ``_start`` is the position of a run's first unit in its file, and
    ``_repeated`` tells if any of its lines has copies. Lines are ranked by block
    and offset by the units of earlier blocks, so no file is ranked by one task.
    """
    w = Window.partitionBy(*keys, "_blk").orderBy("line_no")
    ranked = numbers.groupBy(*keys, "_blk", "line_no").agg(F.count("*").alias("_n")).withColumn("_r", F.row_number().over(w))
    runs = ranked.groupBy(*keys, "_blk", (F.col("line_no") - F.col("_r")).alias("_gap")).agg(
        F.min("line_no").alias("_first"), F.max("line_no").alias("_last"), (F.max("_n") > 1).alias("_repeated")
    )
    blocks = runs.groupBy(*keys, "_blk").agg(F.sum(F.col("_last") - F.col("_first") + 1).alias("_units"))
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(*keys, "_blk", F.coalesce(F.sum("_units").over(before), F.lit(0)).alias("_off"))
    start = F.col("_off") + F.col("_first") - F.col("_gap") - 1
    return runs.join(offsets, [*keys, "_blk"]).select(*keys, "_blk", "_first", "_last", start.cast("bigint").alias("_start"), "_repeated")


def current_unit_lines(landing: Landing, kind: str, current: DataFrame | None = None) -> DataFrame:
    """Unit lines of every export's current file of ``kind``, numbered by position.

    Columns: export_id, file_id, line_no, line, unit_pos.
    """
    if current is None:
        current = current_files(landing.files)
    registry = current.where(F.col("kind") == kind).select("file_id", "export_id")
    lines = landing.lines(kind).select("file_id", "line_no", "line").join(shared(registry), "file_id")
    return unit_positions(lines, ["export_id", "file_id"])
