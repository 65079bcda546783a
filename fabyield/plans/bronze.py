"""Bronze: land every export's current matrix and label text as raw unit tables.

Rules:

* The current file of an export and kind is its latest delivery.
* Repeated rows (same file and line number) count once; blank lines are not
  units; ``unit_pos`` numbers the unit lines of a file from 0.
* N is the token count of an export's first matrix unit line. An export is
  rejected whole when a matrix line has more than N tokens, a token is neither
  a number nor a missing spelling, or its N differs from that of the smallest
  export id. An unreadable label line is listed with the faults but rejects
  nothing.
* Readings are doubles; missing spellings and absent trailing tokens are NULL.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.functions import text
from fabyield.operators.profile import spread
from fabyield.sources import labels as label_src
from fabyield.sources import matrix as mx
from fabyield.sources.landing import (
    LABELS,
    MATRIX,
    Landing,
    current_files,
    current_unit_lines,
    landing_state,
)
from fabyield.session import READINGS_FORMAT, checkpoint, discard, shared
from fabyield.sources.storage import write_table


def matrix_units(landing: Landing, files: DataFrame) -> DataFrame:
    """The parsed matrix units of ``files``, rows of the registry, written to the work folder."""
    return checkpoint(mx.parsed(current_unit_lines(landing, MATRIX, files)), "matrix-units", READINGS_FORMAT)


def label_units(landing: Landing, files: DataFrame) -> DataFrame:
    """The parsed label units of ``files``, rows of the registry, written to the work folder."""
    return checkpoint(label_src.label_fields(current_unit_lines(landing, LABELS, files)), "label-units")


class Bronze:
    """The parsed units of one landing state.

    Each part is built when it is first used and kept in the shared work folder
    after that. Reports that need only labels never read the matrix, and
    several reports on one landing state parse its text once.
    """

    def __init__(self, landing: Landing):
        self.landing = landing
        self.fits: dict = {}  # cleaning fits and silver rows built on these units, by their settings

    @cached_property
    def current(self) -> DataFrame:
        """The current files."""
        return checkpoint(current_files(self.landing.files), "current-files")

    @cached_property
    def matrix_units(self) -> DataFrame:
        """Every current matrix unit: export_id, file_id, line_no, unit_pos, n_tokens, bad, and values at the line's own width."""
        return matrix_units(self.landing, self.current)

    @cached_property
    def label_units(self) -> DataFrame:
        """Every current label unit: export_id, file_id, line_no, line, unit_pos, label, time_text, bad."""
        return label_units(self.landing, self.current)

    @cached_property
    def widths(self) -> DataFrame:
        return checkpoint(mx.export_widths(self.matrix_units), "export-widths")

    @cached_property
    def width(self) -> int | None:
        """N of the accepted matrix."""
        return mx.reference_width(self.widths)

    @cached_property
    def verdicts(self) -> DataFrame:
        """Per export in the registry: export_id, width, reasons, accepted."""
        reasons = mx.matrix_reasons(self.widths, self.width)
        none = F.array().cast("array<string>")
        found = self.current.select("export_id").distinct().join(reasons, "export_id", "left")
        found = found.withColumn("reasons", F.coalesce("reasons", none)).withColumn("accepted", F.size("reasons") == 0)
        return checkpoint(found, "verdicts")

    @cached_property
    def accepted_ids(self) -> DataFrame:
        return shared(self.verdicts.where("accepted").select("export_id"))

    @property
    def sensors(self) -> DataFrame:
        """Matrix units of accepted exports: export_id, file_id, unit_pos, n_tokens, readings."""
        units = self.matrix_units.join(self.accepted_ids, "export_id", "left_semi")
        return units.select(
            "export_id", "file_id", "unit_pos", "n_tokens", text.padded(F.col("values"), self.width or 0).alias("readings")
        )

    @property
    def labels(self) -> DataFrame:
        """Label units of accepted exports: export_id, file_id, unit_pos, label, time_text."""
        return self.label_units.join(self.accepted_ids, "export_id", "left_semi").select(
            "export_id", "file_id", "unit_pos", "label", "time_text"
        )

    def release(self) -> None:
        """Delete what was stored of these units."""
        parts = [*vars(self).values(), *(silver.rows for silver in self.fits.values())]
        discard(*(part for part in parts if hasattr(part, "_work_path")))

    @property
    def tokens(self) -> DataFrame:
        """The accepted units' text as it was spelled: export_id, file_id, n_tokens, toks."""
        lines = self.landing.matrix_lines.select("file_id", "line_no", "line")
        return (
            self.matrix_units.select("export_id", "file_id", "line_no", "n_tokens")
            .join(self.accepted_ids, "export_id", "left_semi")
            .join(lines.dropDuplicates(["file_id", "line_no"]), ["file_id", "line_no"])
            .select("export_id", "file_id", "n_tokens", text.tokens(F.col("line")).alias("toks"))
        )


def parse_bronze(landing: Landing) -> Bronze:
    """The bronze units of a landing state; nothing is read before a part is used."""
    return Bronze(landing)


_shared: dict[tuple, tuple[tuple, Bronze]] = {}


def shared_bronze(spark: SparkSession, root: str) -> Bronze:
    """The bronze units of the landing folder, shared by all reports of the session until a file there changes.

    What was stored of the earlier state is then deleted, so its reports can no longer be read.
    """
    key, state = (spark.sparkContext.applicationId, root.rstrip("/")), landing_state(spark, root)
    if key not in _shared or _shared[key][0] != state:
        if key in _shared:
            _shared[key][1].release()
        _shared[key] = state, Bronze(Landing.read(spark, root))
    return _shared[key][1]


def quarantined_lines(bronze: Bronze) -> DataFrame:
    """Faulty lines, those that reject an export and unreadable labels: export_id, file_id, line_no, reason (one row per fault)."""
    widths = bronze.verdicts.select("export_id", F.col("width").alias("_w"))
    n_ref = F.lit(bronze.width).cast("bigint")
    m = bronze.matrix_units.join(widths, "export_id")
    faults = F.array_compact(
        F.array(
            F.when(F.col("n_tokens") > F.col("_w"), F.lit(mx.TOO_MANY_TOKENS)),
            F.when(F.col("bad"), F.lit(mx.BAD_READING)),
            F.when(
                (F.col("unit_pos") == 0) & (n_ref.isNull() | (F.col("n_tokens") != n_ref)),
                F.lit(mx.WIDTH_MISMATCH),
            ),
        )
    )
    matrix_faults = m.select(
        "export_id", "file_id", "line_no", F.explode(faults).alias("reason")
    )
    label_faults = bronze.label_units.where("bad").select(
        "export_id", "file_id", "line_no", F.lit(mx.BAD_LABEL).alias("reason")
    )
    return matrix_faults.unionByName(label_faults)


def wide_sensors(sensors: DataFrame, width: int) -> DataFrame:
    """raw_sensors layout: export_id, unit_pos, c0 … c{N-1} as doubles."""
    return spread(sensors.select("export_id", "unit_pos", "readings"), "readings", [f"c{j}" for j in range(width)])


def raw_labels(labels: DataFrame) -> DataFrame:
    """raw_labels layout: export_id, unit_pos, c0 (label), c1 (time text)."""
    return labels.select(
        "export_id", "unit_pos", F.col("label").alias("c0"), F.col("time_text").alias("c1")
    )


def build_bronze(bronze: Bronze, root: str, run_id: str) -> Bronze:
    """Write raw_sensors, raw_labels, the export verdicts and quarantined lines for ``run_id``."""
    write_table(wide_sensors(bronze.sensors, bronze.width or 0), root, "bronze", "raw_sensors", run_id)
    write_table(raw_labels(bronze.labels), root, "bronze", "raw_labels", run_id)
    write_table(bronze.verdicts, root, "bronze", "export_verdicts", run_id)
    write_table(quarantined_lines(bronze), root, "bronze", "quarantine", run_id)
    return bronze
