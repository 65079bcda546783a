"""Relief feature weights from nearest same-class and other-class neighbours.

Relief scores a sensor by how much more a unit differs on it from the nearest
unit of the other class (the miss) than from the nearest unit of its own class
(the hit), in units of the sensor's range. The number of units that it takes up
is a parameter of the method. The neighbours of each are the true nearest among
all labelled units: every task compares its rows with the units taken up and
keeps the nearest, and a minimum over the tasks decides. So the work grows with
the data and not with its square.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Units whose neighbours are looked for. With fewer labelled units, all of them.
UNITS = 1000
# Rows compared at once, so that they stay in a processor's cache.
ROWS_AT_ONCE = 128
# Pairs of a unit and a row whose readings are in memory at once.
PAIRS_AT_ONCE = 2048

_FAR = np.iinfo(np.int64).max


def _sample(rows: DataFrame, units: int) -> pd.DataFrame:
    """``units`` rows with the smallest hashes of their keys, in an order that doesn't depend on how rows are split."""
    place = F.struct(F.xxhash64("export_id", "unit_pos").alias("h"), "export_id", "unit_pos")
    last = rows.select(place.alias("place")).orderBy("place").limit(units).agg(F.max("place.h")).first()[0]
    if last is None:
        return rows.limit(0).toPandas()
    picked = rows.where(F.xxhash64("export_id", "unit_pos") <= last).toPandas()
    return picked.sort_values(["export_id", "unit_pos"], ignore_index=True)


def nearest_units(rows: DataFrame, units: pd.DataFrame, scales: np.ndarray) -> DataFrame:
    """``(fold, unit, hit, miss)``: the nearest row of each unit's own class and of the other, outside each fold.

    Both are structs of distance, export_id and unit_pos; equally near rows go by the smaller key. A unit is a row number of
    ``units``. Units without a hit or a miss, and those of the fold itself, are left out.
    """
    asked, labels, own_fold = np.vstack(units["sensors"].to_numpy()), units["label"].to_numpy(), units["fold"].to_numpy()
    keys = units[["export_id", "unit_pos"]].to_numpy(dtype=np.int64)
    # By the widest scales no row is farther than by those of any fold. That one distance rules out nearly all rows for every fold.
    widest = scales.max(axis=0)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = len(scales), 2, len(asked)
        best, export, pos = np.full(shape, np.inf), np.full(shape, _FAR), np.full(shape, _FAR)
        for batch in batches:
            batch = batch.sort_values(["export_id", "unit_pos"])
            for at in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[at : at + ROWS_AT_ONCE]
                there = part[["export_id", "unit_pos"]].to_numpy(dtype=np.int64)
                itself = (keys[:, None, :] == there[None, :, :]).all(axis=2)
                same = labels[:, None] == part["label"].to_numpy()[None, :]
                readings, fold = np.vstack(part["sensors"].to_numpy()), part["fold"].to_numpy()
                scaled, gap = readings / widest, np.empty_like(readings)
                least = np.empty((len(asked), len(part)))
                for i, unit in enumerate(asked / widest):
                    np.subtract(scaled, unit, out=gap)
                    least[i] = np.abs(gap, out=gap).sum(axis=1)
                least *= 1 - 1e-9  # rounding must not rule out a row
                least[itself] = np.inf
                for f, scale in enumerate(scales):
                    held = np.where(same, best[f, 0][:, None], best[f, 1][:, None])
                    open_pairs = (least <= held) & np.isfinite(least) & (fold != f)[None, :]
                    some = np.flatnonzero(open_pairs.any(axis=1))
                    if not len(some):
                        continue
                    distance = np.full((len(some), len(part)), np.inf)
                    unit_at, row_at = np.nonzero(open_pairs[some])
                    scaled, scaled_units = readings / scale, asked[some] / scale
                    for start in range(0, len(unit_at), PAIRS_AT_ONCE):
                        u, r = unit_at[start : start + PAIRS_AT_ONCE], row_at[start : start + PAIRS_AT_ONCE]
                        distance[u, r] = np.abs(scaled[r] - scaled_units[u]).sum(axis=1)
                    for kind, wanted in enumerate((same[some], ~same[some])):
                        near = np.where(wanted, distance, np.inf)
                        pick = near.argmin(axis=1)
                        found = near[np.arange(len(some)), pick], there[pick, 0], there[pick, 1]
                        held = best[f, kind, some], export[f, kind, some], pos[f, kind, some]
                        tie = (found[1] < held[1]) | ((found[1] == held[1]) & (found[2] < held[2]))
                        closer = np.isfinite(found[0]) & ((found[0] < held[0]) | ((found[0] == held[0]) & tie))
                        for old, new in zip((best, export, pos), found):
                            old[f, kind, some[closer]] = new[closer]
        fold, kind, unit = np.nonzero(np.isfinite(best) & (own_fold[None, None, :] != np.arange(len(scales))[:, None, None]))
        at = fold, kind, unit
        yield pd.DataFrame({"fold": fold, "kind": kind, "unit": unit, "distance": best[at], "export_id": export[at], "unit_pos": pos[at]})

    found = rows.select("export_id", "unit_pos", "sensors", "label", "fold").mapInPandas(
        search, "fold long, kind long, unit long, distance double, export_id long, unit_pos long"
    )
    place = F.struct("distance", "export_id", "unit_pos")
    nearest = found.groupBy("fold", "unit").agg(
        F.min(F.when(F.col("kind") == 0, place)).alias("hit"), F.min(F.when(F.col("kind") == 1, place)).alias("miss")
    )
    return nearest.where("hit IS NOT NULL AND miss IS NOT NULL")


def fold_weights(rows: DataFrame, scales: np.ndarray, units: int = UNITS) -> np.ndarray:
    """Relief weights of the rows outside each fold, shape (folds, K).

    ``rows`` has export_id, unit_pos, sensors, label and fold; ``scales`` holds the sensors' ranges outside each fold.
    Sensors with range 0 get weight 0.
    """
    scales = np.where(scales > 0, scales, np.inf)
    total, counted = np.zeros(scales.shape), np.zeros(len(scales))
    asked = _sample(rows.select("export_id", "unit_pos", "sensors", "label", "fold"), units)
    if asked.empty:
        return total
    readings = np.vstack(asked["sensors"].to_numpy())

    def differ(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, misses = np.zeros(scales.shape), np.zeros(len(scales), np.int64)
        for batch in batches:
            for fold, unit, sign, sensors in zip(batch["fold"], batch["unit"], batch["sign"], batch["sensors"]):
                sums[fold] += sign * np.abs(readings[unit] - sensors) / scales[fold]
                misses[fold] += sign > 0
        yield pd.DataFrame({"fold": range(len(sums)), "weights": list(sums), "units": misses})

    # Two rows for each fold and unit taken up: small enough to send to every task, whatever the data's size.
    signed = F.explode(F.array(F.struct(F.col("hit.export_id"), F.col("hit.unit_pos"), F.lit(-1).alias("sign")), F.struct(F.col("miss.export_id"), F.col("miss.unit_pos"), F.lit(1).alias("sign"))))
    near = nearest_units(rows, asked, scales).select("fold", "unit", signed.alias("n")).select("fold", "unit", "n.sign", "n.export_id", "n.unit_pos")
    met = rows.select("export_id", "unit_pos", "sensors").join(F.broadcast(near), ["export_id", "unit_pos"])
    sums = met.select("fold", "unit", "sign", "sensors").mapInPandas(differ, "fold long, weights array<double>, units long")
    sums = sums.select("fold", "units", F.posexplode("weights").alias("pos", "weight")).groupBy("fold", "pos")
    for r in sums.agg(F.sum("weight").alias("weight"), F.sum("units").alias("units")).collect():
        total[r["fold"], r["pos"]], counted[r["fold"]] = r["weight"], r["units"]
    return total / np.maximum(counted, 1)[:, None]


def relief_weights(rows: DataFrame, ranges: list[float], units: int = UNITS) -> np.ndarray:
    """Relief weight per sensor of ``rows`` (export_id, unit_pos, sensors, label in -1/1)."""
    return fold_weights(rows.withColumn("fold", F.lit(-1)), np.array([[r or 0.0 for r in ranges]], dtype=np.float64), units)[0]
