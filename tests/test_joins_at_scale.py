"""Long rows of lines and readings are moved and stored sparingly."""

import pytest
from pyspark.sql import functions as F

from fabyield.session import READINGS_FORMAT, checkpoint
from fabyield.sources.landing import unit_positions


@pytest.fixture()
def no_size_is_small(spark):
    """Spark takes no table for small by itself, as with a registry of very many files."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lines_are_not_moved_to_be_numbered(spark, no_size_is_small):
    lines = spark.createDataFrame([(1, 0, "1 2"), (1, 1, ""), (1, 2, "3 4")], "file_id long, line_no long, line string")
    numbered = unit_positions(lines)
    assert {(r["line_no"], r["unit_pos"]) for r in numbered.collect()} == {(0, 0), (2, 1)}
    assert "BroadcastHashJoin" in _plan(numbered) and "SortMergeJoin" not in _plan(numbered)


def test_stored_readings_take_less_space(spark):
    """Readings of five digits, made up by a formula, that repeat too rarely for a small dictionary."""
    digits = F.transform(F.sequence(F.lit(1), F.lit(300)), lambda j: F.pmod(F.xxhash64("id", j), F.lit(200_000)) / 1000)
    units = spark.range(0, 6000, 1, 1).select(digits.alias("readings"))
    plain, compact = checkpoint(units), checkpoint(units, options=READINGS_FORMAT)
    assert _size(spark, compact) < 0.7 * _size(spark, plain)
    assert compact.exceptAll(plain).isEmpty()


def _size(spark, stored):
    folder = spark._jvm.org.apache.hadoop.fs.Path(stored._work_path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()
