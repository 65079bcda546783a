"""Kernel ridge regression of the outcome on sensors, cross-validated.

The exact solution has one coefficient for each training unit and needs their
whole kernel matrix, which grows with the square of the units. Here the solution
is sought among kernels centred at a bounded number of training units, the
landmarks. It then follows from one landmark-by-landmark matrix of products,
summed over all training units. Where there are no more training units than
landmarks, the result is the exact one.

Each class has half of the weight, so failed units, which are few, make up to
half of the landmarks too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.operators.classify import ClassSums, ranking_scores

WIDTH = 80.0  # the kernel is exp(-|a - b|^2 / WIDTH)
PENALTY = 0.01
LANDMARKS = 1024
SLICE = 1024  # units whose kernels are in memory at a time
TILE = 64  # matrix rows that are summed in one call
SHARES = 1 << 30


@dataclass
class Scale:
    """The sensors that a fold's model uses, and how they are standardized."""

    positions: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    weights: dict[int, float]  # of a training unit, by label

    def apply(self, sensors: np.ndarray) -> np.ndarray:
        return (sensors[:, self.positions] - self.center) / self.spread


def fit_scale(stats: ClassSums, centers: list[float], counts: dict[tuple[int, int], int], fold: int, n_features: int) -> Scale | None:
    """Statistics of all folds but ``fold``; None if they have fewer than two units of a class.

    ``counts`` holds the units of each fold and label. Sensors that don't vary are
    left out, and of the others the best by absolute t are taken.
    """
    of_class = {y: sum(n for (f, label), n in counts.items() if f != fold and label == y) for y in (-1, 1)}
    if min(of_class.values()) < 2:
        return None
    n, s1, s2, lo, hi = (np.asarray(x) for x in stats.without(fold))
    total = sum(of_class.values())
    shift = s1.sum(0) / total
    variance = np.maximum(s2.sum(0) - total * shift**2, 0) / (total - 1)
    usable = np.flatnonzero((lo.min(0) < hi.max(0)) & (variance > 0))
    t = ranking_scores(stats, fold)["t"]
    # Scores that agree in twelve digits tie, as in the published ranking.
    settled = [float(f"{x:.11e}") if np.isfinite(x) else -1.0 for x in t[usable]]
    best = usable[np.argsort(-np.array(settled), kind="stable")[:n_features]]
    return Scale(best, np.asarray(centers)[best] + shift[best], np.sqrt(variance[best]), {y: 0.5 / k for y, k in of_class.items()})


def kernel(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T
    return np.exp(-np.maximum(apart, 0) / WIDTH)


def choose_landmarks(rows: DataFrame, keys: list[str], counts: dict[tuple[int, int], int], most: int = LANDMARKS) -> pd.DataFrame:
    """About ``most`` units (fold, sensors) by a hash of their keys: half of them failed, or all that failed; all units if no more."""
    n = {y: sum(k for (_, label), k in counts.items() if label == y) for y in (-1, 1)}
    failed = min(n[1], max(most // 2, most - n[-1]))
    share = {1: failed / max(1, n[1]), -1: min(1.0, (most - failed) / max(1, n[-1]))}
    limit = F.when(F.col("label") == 1, F.lit(int(share[1] * SHARES))).otherwise(F.lit(int(share[-1] * SHARES)))
    return rows.where(F.pmod(F.xxhash64(*keys), F.lit(SHARES)) < limit).select("fold", "sensors").toPandas()


def _slices(pdf: pd.DataFrame):
    for start in range(0, len(pdf), SLICE):
        part = pdf.iloc[start : start + SLICE]
        yield part, np.vstack(part["sensors"].to_numpy()).astype(np.float64)


def _solve(centers: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Coefficients of the landmarks from their weighted products and, in the last column, those with the labels."""
    values, vectors = np.linalg.eigh(kernel(centers, centers))
    known = values > values[-1] * 1e-11
    basis = vectors[:, known] / np.sqrt(values[known])
    normal = basis.T @ products[:, :-1] @ basis + PENALTY * np.eye(basis.shape[1])
    return basis @ np.linalg.solve(normal, basis.T @ products[:, -1])


def fit(rows: DataFrame, scales: dict[int, Scale], landmarks: pd.DataFrame) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """By fold, the standardized landmarks of the other folds and their coefficients.

    ``rows`` (fold, label, sensors) are read once for all folds. A task keeps one
    matrix for each fold, whatever the number of its rows; the matrices are summed
    by tiles.
    """
    sensors = np.vstack(landmarks["sensors"].to_numpy()).astype(np.float64)
    centers = {f: scale.apply(sensors[landmarks["fold"].to_numpy() != f]) for f, scale in scales.items()}

    def multiply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = {f: np.zeros((len(c), len(c) + 1)) for f, c in centers.items()}
        for pdf in batches:
            for part, x in _slices(pdf):
                for f, scale in scales.items():
                    train = part["fold"].to_numpy() != f
                    y = part["label"].to_numpy(np.float64)[train]
                    near = kernel(scale.apply(x[train]), centers[f])
                    weighted = near * np.where(y > 0, scale.weights[1], scale.weights[-1])[:, None]
                    totals[f][:, :-1] += weighted.T @ near
                    totals[f][:, -1] += weighted.T @ y
        for f, total in totals.items():
            for tile in range(0, len(total), TILE):
                yield pd.DataFrame({"fold": f, "tile": tile, "cells": [total[tile : tile + TILE].ravel()]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for pdf in batches:
            for cells in pdf["cells"]:
                total = cells.copy() if total is None else total + cells
            keys = pdf.iloc[:1]
        yield keys.assign(cells=[total])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        f = int(pdf["fold"].iloc[0])
        products = np.concatenate(pdf.sort_values("tile")["cells"].to_numpy()).reshape(len(centers[f]), -1)
        return pd.DataFrame({"fold": [f], "coefficients": [_solve(centers[f], products)]})

    tiles = "fold long, tile long, cells array<double>"
    summed = rows.select("fold", "label", "sensors").mapInPandas(multiply, tiles).groupBy("fold", "tile").applyInPandas(add, tiles)
    solved = summed.groupBy("fold").applyInPandas(solve, "fold long, coefficients array<double>").collect()
    return {r["fold"]: (centers[r["fold"]], np.array(r["coefficients"])) for r in solved}


def score(rows: DataFrame, keys: list[str], scales: dict[int, Scale], models: dict[int, tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """*keys, fold, label, score: each unit by the model that was fitted without its fold, null where there is none."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for part, x in _slices(pdf):
                fold, found = part["fold"].to_numpy(), np.full(len(part), np.nan)
                for f in np.unique(fold):
                    if f in models:
                        centers, coefficients = models[f]
                        found[fold == f] = kernel(scales[f].apply(x[fold == f]), centers) @ coefficients
                yield part.drop(columns="sensors").assign(score=found)

    chosen = rows.select(*keys, "fold", "label", "sensors")
    schema = chosen.drop("sensors").schema.add("score", "double")
    return chosen.mapInPandas(apply, schema).withColumn("score", F.when(~F.isnan("score"), F.col("score")))
