"""Quantiles of every raw sensor at each site, kept up to date without reading old exports again.

Each delivered matrix file is summed up once, as a quantile sketch of every
column. Sketches merge, so the quantiles of any set of files come from their
stored sketches alone. A redelivered export is a new file with sketches of its
own; the replaced file's are no longer asked for. Nothing is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.operators.profile import column_name, to_long
from fabyield.plans.incremental import complete_folders
from fabyield.session import checkpoint, discard
from fabyield.sources import matrix as mx
from fabyield.sources.landing import MATRIX, Landing, current_files, current_unit_lines
from fabyield.sources.storage import new_run_id

# Size of a sketch. The rank error of a quantile is then about 0.13 %, and small files are kept exactly.
SKETCH_SIZE = 4096
QUANTILES = (0.01, 0.5, 0.99)

SHAPES = "file_id bigint, width bigint, max_tokens bigint, bad_lines bigint, load_id string"
SKETCHES = "file_id bigint, pos bigint, n bigint, sketch binary, load_id string"


def _stored(spark: SparkSession, store: str, table: str, schema: str) -> DataFrame:
    folders = complete_folders(spark, f"{store}/{table}")
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{store}/{table}").parquet(*folders)


def _current(landing: Landing) -> DataFrame:
    return current_files(landing.files).where(F.col("kind") == MATRIX)


def sum_up_new_files(spark: SparkSession, landing: Landing, store: str) -> str | None:
    """Store the sketches of current matrix files that have none yet; returns the load's id, or None if there are none.

    The files' shapes are written last. They make a load count, so one that stops before is done again.
    """
    seen = _stored(spark, store, "shapes", SHAPES).select("file_id")
    new = checkpoint(_current(landing).join(seen, "file_id", "left_anti"), "new-files")
    if new.isEmpty():
        return None
    units = checkpoint(mx.parsed(current_unit_lines(landing, MATRIX, new)), "new-units")
    load_id, v = new_run_id(), F.col("value")
    long = to_long(units, ["file_id"], "values").where(v.isNotNull())
    sketches = long.groupBy("file_id", "pos").agg(F.count("*").alias("n"), F.kll_sketch_agg_double(v, F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.write.parquet(f"{store}/sketches/load_id={load_id}")
    shapes = new.select("file_id").join(mx.export_widths(units, "file_id").drop("units"), "file_id", "left")
    shapes.write.parquet(f"{store}/shapes/load_id={load_id}")
    discard(new, units)
    return load_id


def site_quantiles(spark: SparkSession, landing: Landing, store: str) -> DataFrame:
    """site, column, n, p01, p50, p99 over the accepted exports' current matrix files, from stored sketches alone."""
    shapes = _stored(spark, store, "shapes", SHAPES).join(_current(landing).select("file_id", "export_id", "site"), "file_id")
    shapes = checkpoint(shapes, "current-shapes")
    sound = mx.matrix_reasons(shapes, mx.reference_width(shapes)).where(F.size("reasons") == 0).select("export_id")
    files = shapes.join(sound, "export_id", "left_semi").select("file_id", "load_id", "site")
    sketches = _stored(spark, store, "sketches", SKETCHES).join(files, ["file_id", "load_id"])
    merged = sketches.groupBy("site", "pos").agg(
        F.sum("n").alias("n"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    quantile = [F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(f"p{round(100 * q):02d}") for q in QUANTILES]
    return merged.select("site", column_name(F.col("pos")).alias("column"), "n", *quantile)
