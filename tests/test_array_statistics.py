"""Statistics over whole batches of readings against brute force, on small made-up inputs."""

import math

import numpy as np
from pyspark.sql import functions as F

from fabyield.operators import profile
from fabyield.operators.quantiles import array_medians


def test_array_medians_match_brute_force(spark):
    rng = np.random.default_rng(11)
    columns = [rng.normal(0, 1, 301), np.round(rng.exponential(5, 301), 1), np.full(301, 3.25), np.r_[np.zeros(150), 1e300, rng.normal(-1e300, 1, 150)]]
    rows = [([None if rng.random() < 0.1 else float(x) for x in unit],) for unit in zip(*columns)]
    rows += [(None,), ([],), ([7.0],)]
    df = spark.createDataFrame(rows, "readings array<double>").repartition(5)
    known = [[r[0][j] for r in rows if r[0] and len(r[0]) > j and r[0][j] is not None] for j in range(4)]
    for buckets in (3, 1024):
        got = array_medians(df, [0, 1, 2, 3, 9], "readings", buckets)
        assert got == {j: float(np.median(known[j])) for j in range(4)}


def test_array_medians_place_infinite_values_and_nan_last(spark):
    inf, nan = math.inf, math.nan
    rows = [([x, y, z],) for x, y, z in [(1.0, inf, nan), (2.0, -inf, nan), (inf, 5.0, 1.0), (nan, 6.0, 2.0), (-inf, 7.0, nan)]]
    got = array_medians(spark.createDataFrame(rows, "readings array<double>"), range(3), "readings")
    assert got[0] == 2.0 and got[1] == 6.0 and math.isnan(got[2])


def test_array_medians_keep_the_sign_of_zero(spark):
    got = array_medians(spark.createDataFrame([([-0.0],), ([-0.0],)], "readings array<double>"), [0], "readings")
    assert math.copysign(1, got[0]) == -1


def test_readings_are_not_turned_into_rows_to_be_counted(spark):
    df = spark.createDataFrame([([1.0, None],), ([None, math.nan, 3.0],), (None,)], "readings array<double>")
    counts = profile.null_counts(df)
    assert "Generate" not in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in counts.select("pos", "column", "n_missing", "n_units").collect()} == {(0, "c0", 1, 2), (1, "c1", 1, 2), (2, "c2", 0, 1)}


def test_spread_puts_each_element_in_a_column(spark):
    df = spark.createDataFrame([(1, [1.5, None], "a"), (2, None, "b")], "id long, x array<double>, s string").where(F.col("id") > 0)
    wide = profile.spread(df, "x", ["x0", "x1"])
    assert wide.columns == ["id", "x0", "x1", "s"]
    assert sorted(map(tuple, wide.collect())) == [(1, 1.5, None, "a"), (2, None, None, "b")]
    assert sorted(map(tuple, profile.spread(df, "x", []).collect())) == [(1, "a"), (2, "b")]
