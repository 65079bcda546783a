"""Fail prediction from sensors: balanced folds, t-score feature choice and a
diagonal linear discriminant fitted from per-class sufficient statistics.

The model is linear discriminant analysis with a shared diagonal covariance
on standardized sensors: the log-odds of failing is
``sum_k w_k (z_k - m_k) + log(prior_fail / prior_pass)`` with
``w_k = (mean_fail_k - mean_pass_k) / pooled_var_k``. It is fitted entirely
from per-(fold, class, sensor) counts and centred sums, one Spark aggregate
for all folds at once; training statistics of a fold are the totals minus
that fold's own. Scoring is a dot product inside each row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.operators.profile import to_long
from fabyield.sources.landing import BLOCK_LINES

N_FOLDS = 10
N_FEATURES = 40


def assign_folds(rows: DataFrame, n_folds: int = N_FOLDS, block: int = BLOCK_LINES) -> DataFrame:
    """Adds ``fold``: each row's rank within its label, in (export_id, unit_pos) order, mod n_folds.

    Fold sizes per class therefore differ by at most one. The rank is
    computed per block of positions plus the counts of earlier blocks, so
    the pass class (most of the rows) is never ranked in one task.
    """
    d = rows.withColumn("_blk", F.floor(F.col("unit_pos") / F.lit(block)).cast("bigint"))
    counts = d.groupBy("label", "export_id", "_blk").agg(F.count("*").alias("_n"))
    # Units of earlier exports, then of earlier blocks of the same export.
    exports = counts.groupBy("label", "export_id").agg(F.sum("_n").alias("_units"))
    by_export = Window.partitionBy("label").orderBy("export_id").rowsBetween(Window.unboundedPreceding, -1)
    by_block = Window.partitionBy("label", "export_id").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    earlier = exports.select("label", "export_id", F.coalesce(F.sum("_units").over(by_export), F.lit(0)).alias("_earlier"))
    offsets = counts.join(earlier, ["label", "export_id"]).select(
        "label", "export_id", "_blk", (F.col("_earlier") + F.coalesce(F.sum("_n").over(by_block), F.lit(0))).alias("_off")
    )
    w = Window.partitionBy("label", "export_id", "_blk").orderBy("unit_pos")
    ranked = d.withColumn("_r", F.row_number().over(w) - 1).join(offsets, ["label", "export_id", "_blk"])
    return ranked.withColumn(
        "fold", ((F.col("_off") + F.col("_r")) % F.lit(n_folds)).cast("bigint")
    ).drop("_blk", "_r", "_off")


@dataclass
class ClassSums:
    """Per (group, class, sensor) count, centred sum, centred sum of squares, min and max.

    Class index 0 is pass (-1), 1 is fail (1). Arrays have shape (groups, 2, K).
    """

    groups: list
    n: np.ndarray
    s1: np.ndarray
    s2: np.ndarray
    lo: np.ndarray
    hi: np.ndarray

    def without(self, group=None):
        """Totals over all groups but ``group``: (n, s1, s2, lo, hi), each of shape (2, K)."""
        keep = np.array([g != group for g in self.groups], dtype=bool)
        if not keep.any():
            k = self.n.shape[2]
            z = np.zeros((2, k))
            return z, z, z, np.full((2, k), np.inf), np.full((2, k), -np.inf)
        return (
            self.n[keep].sum(0),
            self.s1[keep].sum(0),
            self.s2[keep].sum(0),
            self.lo[keep].min(0),
            self.hi[keep].max(0),
        )


def class_sums(rows: DataFrame, centers: list[float], group: str = "fold") -> ClassSums:
    """Aggregate rows (group, label, sensors) into ``ClassSums`` around ``centers``."""
    long = to_long(rows, [group, "label"], "sensors")
    c = F.array(*[F.lit(float(x)) for x in centers])
    dev = F.col("value") - F.get(c, F.col("pos").cast("int"))
    agg = long.groupBy(group, "label", "pos").agg(
        F.count("value").alias("n"), F.sum(dev).alias("s1"), F.sum(dev * dev).alias("s2"),
        F.min("value").alias("lo"), F.max("value").alias("hi"),
    ).collect()
    k = len(centers)
    groups = sorted({r[group] for r in agg})
    gi = {g: i for i, g in enumerate(groups)}
    shape = (len(groups), 2, k)
    n, s1, s2 = np.zeros(shape), np.zeros(shape), np.zeros(shape)
    lo, hi = np.full(shape, np.inf), np.full(shape, -np.inf)
    for r in agg:
        if r["n"] == 0:
            continue
        idx = (gi[r[group]], 0 if r["label"] == -1 else 1, int(r["pos"]))
        n[idx], s1[idx], s2[idx] = r["n"], r["s1"], r["s2"]
        lo[idx], hi[idx] = r["lo"], r["hi"]
    return ClassSums(groups, n, s1, s2, lo, hi)


def ranking_scores(sums: ClassSums, exclude=None) -> dict[str, np.ndarray]:
    """How well each sensor tells the classes apart on all groups but ``exclude``, by signal-to-noise, t, F and Pearson.

    Scores are absolute and NaN where a class has too few rows or nothing varies.
    """
    n, s1, s2, _, _ = sums.without(exclude)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean, total = s1 / n, n.sum(0)
        m2 = np.maximum(s2 - s1 * s1 / n, 0.0)
        var, gap = m2 / (n - 1), np.abs(mean[0] - mean[1])
        within = m2.sum(0)
        between = n[0] * n[1] / total * gap**2
        scores = {
            "s2n": gap / np.sqrt(var).sum(0),
            "t": gap / np.sqrt((var / n).sum(0)),
            "f": between / (within / (total - 2)),
            "pearson": np.sqrt(between / (between + within)),
        }
    return {method: np.where(within > 0, score, np.nan) for method, score in scores.items()}


@dataclass
class DiagonalModel:
    """A fitted discriminant on a subset of sensor positions."""

    positions: list[int]
    center: list[float]  # training mean per feature (standardization)
    scale: list[float]  # training standard deviation per feature
    weight: list[float]  # discriminant weight per standardized feature
    offset: list[float]  # standardized midpoint of the two class means
    intercept: float  # log prior odds of failing

    def table(self, spark: SparkSession, names: list[str]) -> DataFrame:
        rows = [
            (names[p], p, self.center[i], self.scale[i], self.weight[i], self.offset[i], self.intercept)
            for i, p in enumerate(self.positions)
        ]
        return spark.createDataFrame(
            rows,
            "sensor string, position bigint, center double, scale double, weight double, offset double, intercept double",
        )


def fit_diagonal(
    sums: ClassSums, centers: list[float], n_features: int = N_FEATURES, exclude=None, chosen: list[int] | None = None
) -> DiagonalModel | None:
    """Fit on all groups but ``exclude``: drop constant sensors, keep the n best by |t|, or those that were ``chosen``."""
    n, s1, s2, lo, hi = sums.without(exclude)
    with np.errstate(divide="ignore", invalid="ignore"):
        mean = s1 / n  # class means around the centre
        m2 = s2 - s1 * s1 / n
        npass, nfail = n[0], n[1]
        var = m2 / (n - 1)
        den = np.sqrt(var[0] / npass + var[1] / nfail)
        t = (mean[0] - mean[1]) / den
    varies = np.minimum(lo[0], lo[1]) < np.maximum(hi[0], hi[1])
    ok = (npass >= 2) & (nfail >= 2) & varies & np.isfinite(t) & (den > 0)
    cand = [p for p in np.argsort(-np.abs(np.where(ok, t, 0.0)), kind="stable") if ok[p]]
    chosen = [int(p) for p in cand[:n_features]] if chosen is None else [p for p in chosen if ok[p]]
    if not chosen:
        return None
    center, scale, weight, offset = [], [], [], []
    for p in chosen:
        tot = npass[p] + nfail[p]
        mu = (npass[p] * mean[0, p] + nfail[p] * mean[1, p]) / tot
        total_m2 = m2[0, p] + m2[1, p] + npass[p] * (mean[0, p] - mu) ** 2 + nfail[p] * (mean[1, p] - mu) ** 2
        sd = np.sqrt(total_m2 / (tot - 1))
        pooled = (m2[0, p] + m2[1, p]) / (tot - 2) / (sd * sd)
        zp, zf = (mean[0, p] - mu) / sd, (mean[1, p] - mu) / sd
        center.append(float(centers[p] + mu))
        scale.append(float(sd))
        weight.append(float((zf - zp) / pooled) if pooled > 0 else 0.0)
        offset.append(float((zp + zf) / 2))
    p0 = chosen[0]
    intercept = float(np.log(nfail[p0] / npass[p0]))
    return DiagonalModel(chosen, center, scale, weight, offset, intercept)


def fail_score(models: dict[int, DiagonalModel | None], group: str = "fold") -> F.Column:
    """The log-odds of failing without the prior term, by the model of the row's group; NULL without one.

    Models are constant arrays, at most ``folds x features`` numbers, so a unit
    is scored where it lies.
    """
    score = F.lit(None).cast("double")
    for fold, model in models.items():
        if model is None:
            continue
        step = [w / s for w, s in zip(model.weight, model.scale)]
        shift = -sum(a * c + w * o for a, c, w, o in zip(step, model.center, model.weight, model.offset))
        positions, steps = F.array(*map(F.lit, model.positions)), F.array(*map(F.lit, step))
        terms = F.zip_with(positions, steps, lambda p, a: a * F.get(F.col("sensors"), p))
        total = F.aggregate(terms, F.lit(float(shift)), lambda total, term: total + term)
        score = F.when(F.col(group) == fold, total).otherwise(score)
    return score
