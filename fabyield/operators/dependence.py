"""What sensors tell about each other: direct links, unusual combinations, and estimates of missing readings.

All three need only the sensors' cross-products, a table of sensors by sensors.
Spark reduces the units to it in one pass. The search for links runs on that
table; distances and estimates are then computed where the units lie.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.operators import gram
from fabyield.operators.profile import to_long

# Readings further from the middle than so many spreads count as that far, so that spikes don't rule the cross-products.
CLIP = 4.0
# A link must be stronger than chance in about 1 of 10,000 cases, and than this correlation however many units there are.
LINK_Z = 3.9
MIN_LINK = 0.05
# Other sensors that a link may be explained by at a time.
MOST_GIVEN = 3
SHRINK = 0.1
FILL_ROUNDS = 3


def middles(rows: DataFrame, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The median and the spread (half the way from the 16th to the 84th percentile) of each of ``k`` sensors.

    The spread is the standard deviation where that is 0, and 0 where all readings are equal; both are NaN without readings.
    """
    v = F.col("value")
    stats = to_long(rows, [], "sensors").where(v.isNotNull()).groupBy("pos").agg(
        F.percentile_approx(v, [0.16, 0.5, 0.84], 10_000).alias("q"), F.stddev_samp(v).alias("std"), F.min(v).alias("lo"), F.max(v).alias("hi")
    )
    center, spread = np.full(k, np.nan), np.full(k, np.nan)
    for r in stats.collect():
        center[r["pos"]] = r["q"][1]
        spread[r["pos"]] = 0.0 if r["lo"] == r["hi"] else (r["q"][2] - r["q"][0]) / 2 or r["std"]
    return center, spread


def scaled(readings: pd.Series, center: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """Readings as clipped distances from the middle, in spreads; NaN where missing, 0 where a sensor doesn't vary."""
    x = np.array(readings.tolist(), dtype=np.float64).reshape(len(readings), len(center))
    varies = spread > 0
    z = np.clip((x - np.where(varies, center, 0)) / np.where(varies, spread, 1), -CLIP, CLIP)
    return np.where(varies, z, 0.0)


def correlations(rows: DataFrame, center: np.ndarray, spread: np.ndarray) -> tuple[np.ndarray, int]:
    """The correlations between all sensors and, last, the label, over labelled units; and the number of units."""

    def run(batches):
        for pdf in batches:
            z = np.nan_to_num(scaled(pdf["sensors"], center, spread))
            yield pd.DataFrame({"sensors": list(z), "label": pdf["label"], "fold": 0})

    plain = rows.where(F.col("label").isin(-1, 1)).select("sensors", F.col("label").cast("long").alias("label"))
    found = gram.fold_products(plain.mapInPandas(run, "sensors array<double>, label long, fold long"), [0.0] * len(center))
    if 0 not in found:
        return np.eye(len(center) + 1), 0
    g = gram.centred(found[0])
    norm = np.sqrt(np.clip(np.diag(g), 0, None))
    norm[norm <= 1e-9 * max(1.0, norm.max())] = np.inf
    r = g / np.outer(norm, norm)
    np.fill_diagonal(r, 1.0)
    return r, int(found[0][-1, -1])


def partial_correlation(r: np.ndarray, i: int, j: int, given: tuple[int, ...]) -> float:
    """The correlation of i and j that is left when what ``given`` explains is taken out."""
    at = [i, j, *given]
    inverse = np.linalg.pinv(r[np.ix_(at, at)])
    scale = inverse[0, 0] * inverse[1, 1]
    return float(-inverse[0, 1] / np.sqrt(scale)) if scale > 0 else 0.0


def direct_links(r: np.ndarray, n: int, most_given: int = MOST_GIVEN) -> dict[tuple[int, int], float]:
    """Pairs whose correlation no small set of their neighbours explains, with the weakest correlation left.

    Starts from all correlated pairs and drops those that become independent
    given one neighbour, then two, and so on, so indirect links disappear.
    """
    limits = [max(MIN_LINK, float(np.tanh(LINK_Z / np.sqrt(max(1, n - 3 - size))))) for size in range(most_given + 1)]
    links = {(i, j): float(r[i, j]) for i, j in combinations(range(len(r)), 2) if abs(r[i, j]) > limits[0]}
    for size in range(1, most_given + 1):
        near = {i: {b if a == i else a for a, b in links if i in (a, b)} for i in range(len(r))}
        for i, j in list(links):
            for given in {g for a, b in ((i, j), (j, i)) for g in combinations(sorted(near[a] - {b}), size)}:
                left = partial_correlation(r, i, j, given)
                if abs(left) < abs(links[i, j]):
                    links[i, j] = left
                if abs(left) <= limits[size]:
                    del links[i, j]
                    break
    return links


def distances(rows: DataFrame, center: np.ndarray, std: np.ndarray, r: np.ndarray, shrink: float = SHRINK) -> DataFrame:
    """unit_id, distance, max_abs_z: how far a unit's readings lie from all others as a whole, and the furthest single one.

    The distance allows for the correlations ``r``, which are shrunk towards none so that they can be inverted.
    """
    inverse = np.linalg.inv((1 - shrink) * r + shrink * np.eye(len(r)))
    varies = std > 0

    def run(batches):
        for pdf in batches:
            x = np.array(pdf["sensors"].tolist(), dtype=np.float64).reshape(len(pdf), len(center))
            z = ((x - center) / np.where(varies, std, 1))[:, varies]
            apart = np.sqrt(np.einsum("ij,jk,ik->i", z, inverse, z, optimize=True))
            yield pd.DataFrame({"unit_id": pdf["unit_id"], "distance": apart, "max_abs_z": np.abs(z).max(axis=1)})

    return rows.select("unit_id", "sensors").mapInPandas(run, "unit_id long, distance double, max_abs_z double")


def complete(z: np.ndarray, precision: np.ndarray) -> np.ndarray:
    """Scaled readings with each unit's gaps estimated from its other readings: their likeliest values, given the rest."""
    z = z.copy()
    for row in z:
        gaps = np.flatnonzero(np.isnan(row))
        row[gaps] = 0.0
        if len(gaps):
            row[gaps] = -np.linalg.solve(precision[np.ix_(gaps, gaps)], precision[gaps] @ row)
    return z


def learn_precision(rows: DataFrame, center: np.ndarray, spread: np.ndarray, rounds: int = FILL_ROUNDS) -> np.ndarray:
    """The inverse covariance of the scaled sensors, learned with gaps: each round estimates them by the last round's result."""
    precision = np.eye(len(center))
    for _ in range(rounds):

        def run(batches, precision=precision):
            for pdf in batches:
                yield pd.DataFrame({"sensors": list(complete(scaled(pdf["sensors"], center, spread), precision))})

        g = gram.cross_products(rows.select("sensors").mapInPandas(run, "sensors array<double>"), [0.0] * len(center))
        count = max(1, rows.count())
        precision = np.linalg.inv(g / count + 0.01 * np.eye(len(center)))
    return precision
