"""Reports on units sent as records: drivers of failure, unusual units, level shifts and gap filling.

Each function takes a Spark session and the folder that holds ``unit_records``.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.operators import change_points, dependence, gram, missing_sets
from fabyield.operators.profile import null_counts
from fabyield.operators.sensor_stats import sensor_moments, sensor_name
from fabyield.plans.yield_reports import warehouse_root
from fabyield.session import checkpoint
from fabyield.sources.records import Records
from fabyield.sources.storage import new_run_id, write_table

OUTCOME = "outcome"
# A unit is unusual although no single reading is further out than this.
NORMAL_Z = 4
HIDDEN_EVERY = 20
# Share of all units that must lack a set of sensors.
MIN_MISSING_PCT = 1


def causal_discovery(spark: SparkSession, root: str) -> DataFrame:
    """sensor, drives, steps, strength: sensors behind failures, and the way from each to the outcome.

    Sensors that are linked to the outcome directly have ``steps`` 1: no few other
    sensors explain why they go with failure. A sensor with 2 steps drives one of
    those, and so on. ``drives`` names the next one on the way, or ``outcome``.
    ``strength`` is the correlation that is left after others were allowed for,
    above 0 if both rise together. The direction of a link is an assumption:
    causes are taken to lie further from the outcome.
    """
    records = Records.read(spark, root)
    rows = checkpoint(records.sensors(), "record-sensors")
    center, spread = dependence.middles(rows, len(records.kept))
    r, n = dependence.correlations(rows, np.nan_to_num(center), np.nan_to_num(spread))
    links = dependence.direct_links(r, n)
    name = {len(r) - 1: OUTCOME} | {k: f"sensor_{k}" for k in range(len(r) - 1)}
    steps, border, found = {len(r) - 1: 0}, [len(r) - 1], []
    while border:
        reached = {a + b - i: None for i in border for a, b in links if i in (a, b) and a + b - i not in steps}
        for j in reached:
            steps[j] = steps[border[0]] + 1
            found += [(name[j], name[i], steps[j], links[min(i, j), max(i, j)]) for i in border if (min(i, j), max(i, j)) in links]
        border = list(reached)
    return spark.createDataFrame(found, "sensor string, drives string, steps bigint, strength double")


def unusual_units(spark: SparkSession, root: str) -> DataFrame:
    """unit_id, distance, max_abs_z, unusual: units whose readings don't fit together although each looks normal alone."""
    rows, fit = Records.read(spark, root).filled()
    rows = checkpoint(rows, "record-sensors")
    center, std = np.zeros(fit.n_kept), np.zeros(fit.n_kept)
    for r in sensor_moments(rows).collect():
        if r["n"] and r["min"] is not None and r["min"] < r["max"]:
            center[r["position"]], std[r["position"]] = r["mean"], r["std"]
    varies = np.flatnonzero(std > 0)
    if not len(varies):
        return spark.createDataFrame([], "unit_id bigint, distance double, max_abs_z double, unusual boolean")
    g = gram.cross_products(rows, center.tolist())[np.ix_(varies, varies)]
    norm = np.sqrt(np.diag(g))
    apart = dependence.distances(rows, center, std, g / np.outer(norm, norm))
    p = len(varies)
    limit = p + 3 * float(np.sqrt(2 * p))
    return apart.withColumn("unusual", (F.col("max_abs_z") < NORMAL_Z) & (F.col("distance") * F.col("distance") > limit))


def sensor_change_points(spark: SparkSession, root: str) -> DataFrame:
    """sensor, segment, first_day, last_day, readings, mean: stretches of days between lasting shifts of a sensor's level."""
    found = change_points.level_segments(Records.read(spark, root).sensors())
    return found.select(sensor_name(F.col("pos")).alias("sensor"), "segment", "first_day", "last_day", "readings", "mean")


def sensor_gap_filling(spark: SparkSession, root: str) -> DataFrame:
    """unit_id, sensor, hidden, value: an estimate for every missing reading, from the unit's other readings.

    One in twenty readings is hidden and estimated too, so that errors can be
    measured on known answers; nothing is learned from it. All units are also
    written with their gaps filled and every reading they have unchanged.
    """
    records = Records.read(spark, root)
    k = len(records.kept)
    rows = checkpoint(records.sensors(), "record-sensors")
    hide = lambda x, i: F.when(F.pmod(F.col("unit_id") + i, F.lit(HIDDEN_EVERY)) != 0, x)
    opened = checkpoint(rows.withColumn("sensors", F.transform("sensors", hide)), "open-sensors")
    center, spread = dependence.middles(opened, k)
    precision = dependence.learn_precision(opened, center, np.nan_to_num(spread))

    def estimate(batches):
        for pdf in batches:
            z = dependence.complete(dependence.scaled(pdf["sensors"], center, np.nan_to_num(spread)), precision)
            yield pd.DataFrame({"unit_id": pdf["unit_id"], "estimates": list(center + z * np.nan_to_num(spread))})

    estimates = opened.select("unit_id", "sensors").mapInPandas(estimate, "unit_id long, estimates array<double>")
    both = checkpoint(rows.join(estimates, "unit_id"), "estimated-sensors")
    known = F.transform("estimates", lambda x: F.when(~F.isnan(x), x))
    filled = both.select("unit_id", "tested_at", "label", F.zip_with("sensors", known, lambda x, y: F.coalesce(x, y)).alias("sensors"))
    write_table(filled, warehouse_root(spark), "silver", "filled_records", new_run_id())
    cells = both.select("unit_id", F.posexplode(F.arrays_zip("sensors", known.alias("value"))).alias("pos", "cell"))
    hidden = F.col("cell.sensors").isNotNull()
    return cells.where(~hidden | (F.pmod(F.col("unit_id") + F.col("pos"), F.lit(HIDDEN_EVERY)) == 0)).select(
        "unit_id", sensor_name(F.col("pos")).alias("sensor"), hidden.alias("hidden"), F.col("cell.value").alias("value")
    )


def sensors_missing_together(spark: SparkSession, root: str) -> DataFrame:
    """sensors, units, lift: the largest groups of sensors that at least 1 % of the units lack as a whole.

    ``lift`` is how many times more units lack the group than if its sensors went missing independently.
    """
    records = Records.read(spark, root)
    rows = records.sensors()
    shares = {r["pos"]: (r["n_missing"], r["n_units"]) for r in null_counts(rows, "sensors").collect()}
    total = max((n for _, n in shares.values()), default=0)
    least = max(2, -(-total * MIN_MISSING_PCT // 100))
    often = sorted((k for k, (missing, _) in shares.items() if missing >= least), key=lambda k: shares[k][0])
    patterns = checkpoint(missing_sets.missing_patterns(rows), "missing-patterns")
    found = missing_sets.largest_sets(patterns, often, len(records.kept), least) if len(often) > 1 else {}
    lifts = [
        (",".join(f"sensor_{k}" for k in group), units, units / (total * float(np.prod([shares[k][0] / total for k in group]))))
        for group, units in found.items()
    ]
    return spark.createDataFrame(lifts, "sensors string, units bigint, lift double")
