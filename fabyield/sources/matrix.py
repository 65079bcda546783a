"""Sensor matrix text: tokens, widths, readings and the export rejection rules.

A matrix unit line holds one reading per sensor position, separated by runs of
spaces, tabs or CRs. The width N of an export is the token count of its first
unit line; every accepted export has the width of the smallest export id.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fabyield.functions import text
from fabyield.session import checkpoint

TOO_MANY_TOKENS = "too_many_tokens"
BAD_READING = "bad_reading"
BAD_LABEL = "bad_label"
WIDTH_MISMATCH = "width_mismatch"


# Lines parsed at a time, which bounds what a task holds besides the batch it is given.
PARSED_LINES = 1000

_NUMBER = f"^(?:{text.NUMBER_PATTERN})$"
_READING = "|".join((text.NUMBER_PATTERN, *text.MISSING_TOKENS))
_READINGS_LINE = rf"^[ \t\r]*(?:(?:{_READING})(?:[ \t\r]+|$))*$"


def parsed(unit_lines: DataFrame) -> DataFrame:
    """The units with ``n_tokens``, ``bad`` (a token is not a reading) and ``values`` in place of their ``line``.

    ``values`` holds a double for every token of the line; missing spellings and
    unreadable tokens are NULL. A line has hundreds of tokens, so Arrow reads those of
    many lines in one call, where Spark's array functions would take them one by one.
    """
    rest = unit_lines.drop("line").schema
    schema = StructType([*rest, *StructType.fromDDL("n_tokens bigint, bad boolean, values array<double>")])
    others, names = rest.names, schema.names
    separators, missing = text.SEPARATORS, text.MISSING_TOKENS

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PARSED_LINES):
                part = batch.slice(start, PARSED_LINES)
                bad = pc.invert(pc.match_substring_regex(part.column("line"), _READINGS_LINE))
                trimmed = pc.ascii_trim(part.column("line"), separators)
                if pc.any(bad).as_py():
                    tokens = pc.split_pattern_regex(trimmed, r"[ \t\r]+")
                    is_number = pc.match_substring_regex(tokens.values, _NUMBER)
                else:
                    # All white space separates tokens, and each is a number or missing.
                    tokens = pc.ascii_split_whitespace(trimmed)
                    is_number = pc.invert(pc.is_in(tokens.values, pa.array(missing)))
                numbers = pc.if_else(is_number, tokens.values, None).cast(pa.float64())
                values = pa.ListArray.from_arrays(tokens.offsets, numbers)
                n_tokens = pc.list_value_length(tokens).cast(pa.int64())
                yield pa.record_batch([*(part.column(name) for name in others), n_tokens, bad, values], names)

    return unit_lines.mapInArrow(parse, schema)


def export_widths(units: DataFrame, key: str = "export_id") -> DataFrame:
    """Per export: its width N (tokens of unit 0), widest line, bad lines and unit count.

    A plain aggregate, so partial aggregation on every task keeps the hot
    backfill export from landing on one reducer.
    """
    return units.groupBy(key).agg(
        F.max(F.when(F.col("unit_pos") == 0, F.col("n_tokens"))).alias("width"),
        F.max("n_tokens").alias("max_tokens"),
        F.count_if("bad").alias("bad_lines"),
        F.count("*").alias("units"),
    )


def reference_width(widths: DataFrame) -> int | None:
    """The width of the smallest export id that has a matrix unit line."""
    row = (
        widths.where(F.col("width").isNotNull())
        .orderBy("export_id")
        .select("width")
        .limit(1)
        .collect()
    )
    return int(row[0]["width"]) if row else None


def rejection_reasons(ref: Column) -> Column:
    """Why an export with these widths is rejected, where ``ref`` is the width that its matrix must have."""
    return F.array_compact(
        F.array(
            F.when(F.col("max_tokens") > F.col("width"), F.lit(TOO_MANY_TOKENS)),
            F.when(F.col("bad_lines") > 0, F.lit(BAD_READING)),
            F.when(
                F.col("width").isNull() | ref.isNull() | (F.col("width") != ref),
                F.lit(WIDTH_MISMATCH),
            ),
        )
    )


def matrix_reasons(widths: DataFrame, n_ref: int | None) -> DataFrame:
    """Per export with a matrix file: export_id, width, reasons (array of rejection reasons)."""
    reasons = rejection_reasons(F.lit(n_ref).cast("bigint"))
    return widths.select("export_id", "width", reasons.alias("reasons"))


def file_readings(units: DataFrame) -> DataFrame:
    """Readings of every file at its own width, failing on a line that breaks the format.

    Unlike bronze, which quarantines a faulty export, a direct scan of one file
    cannot decide what the faulty line meant, so it stops the job. Widths come
    from a per-file aggregate joined back, so a hot file is never gathered
    into one task.
    """
    widths = export_widths(units, key="file_id").select("file_id", F.col("width").alias("_width"))
    widths = checkpoint(widths, "file-widths")
    checked = units.join(widths, "file_id").withColumn(
        "_ok",
        F.when(
            F.col("n_tokens") > F.col("_width"),
            F.raise_error(F.lit("matrix line has more tokens than the first line of its file")),
        )
        .when(F.col("bad"), F.raise_error(F.lit("matrix line holds a token that is not a reading")))
        .otherwise(F.lit(True)),
    )
    readings = text.padded(F.col("values"), F.col("_width").cast("int"))
    return checked.where("_ok").withColumn("readings", readings).drop("_width", "_ok")
