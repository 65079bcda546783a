"""Kernel ridge scores equal the solution with all training units, or come close to it with fewer landmarks."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow.parquet as pq
import pytest

from fabyield.operators import classify, kernel_ridge
from fabyield.plans import feature_reports
from fabyield.session import work_dir

FOLDS, BEST = 5, 3
KEYS = ["export_id", "unit_pos"]


def _units(n, seed=3):
    """Units made up for the test: they fail outside a ring of two sensors; sensor 3 is constant, sensor 4 noise."""
    pick = np.random.default_rng(seed)
    x = np.column_stack([pick.normal(0, 1, n), pick.normal(40, 9, n), pick.normal(0, 0.1, n), np.full(n, 7.0), pick.normal(0, 1, n)])
    y = np.where(x[:, 0] ** 2 + ((x[:, 1] - 40) / 9) ** 2 + x[:, 0] > 3, 1, -1)
    return x, y, np.arange(n) % FOLDS


def _scores(spark, x, y, fold, landmarks):
    rows = [(1, i, x[i].tolist(), int(y[i]), int(fold[i])) for i in range(len(y))]
    frame = spark.createDataFrame(rows, "export_id long, unit_pos long, sensors array<double>, label long, fold long").repartition(3)
    counts = {(f, l): int(((fold == f) & (y == l)).sum()) for f in range(FOLDS) for l in (-1, 1)}
    centers = x.mean(0).tolist()
    stats = classify.class_sums(frame, centers, "fold")
    fits = {f: kernel_ridge.fit_scale(stats, centers, counts, f, BEST) for f in range(FOLDS)}
    scales = {f: s for f, s in fits.items() if s is not None}
    chosen = kernel_ridge.choose_landmarks(frame, KEYS, counts, landmarks)
    models = kernel_ridge.fit(frame, scales, chosen) if scales else {}
    found = kernel_ridge.score(frame, KEYS, scales, models).orderBy("unit_pos").collect()
    return [r["score"] for r in found], len(chosen)


def _exact(x, y, fold):
    """One coefficient for each training unit, from the full kernel matrix."""
    want = np.zeros(len(y))
    for f in range(FOLDS):
        train = fold != f
        passed, failed = x[train & (y < 0)], x[train & (y > 0)]
        vary = np.array([0, 1, 2, 4])
        gap = np.abs(passed.mean(0) - failed.mean(0))[vary]
        t = gap / np.sqrt(passed.var(0, ddof=1) / len(passed) + failed.var(0, ddof=1) / len(failed))[vary]
        best = vary[np.argsort(-t)[:BEST]]
        z = (x[:, best] - x[train][:, best].mean(0)) / x[train][:, best].std(0, ddof=1)
        k = np.exp(-((z[:, None] - z[train][None]) ** 2).sum(2) / 80)
        weight = np.where(y[train] > 0, 0.5 / len(failed), 0.5 / len(passed))
        want[fold == f] = (k @ np.linalg.solve(k[train] + np.diag(0.01 / weight), y[train]))[fold == f]
    return want


def test_all_units_as_landmarks_give_the_exact_scores(spark):
    x, y, fold = _units(240)
    x[10], y[10] = x[11], y[11]  # a repeated unit
    found, landmarks = _scores(spark, x, y, fold, 1000)
    assert landmarks == 240
    assert np.allclose(found, _exact(x, y, fold), atol=1e-6)


def test_few_landmarks_come_close(spark):
    x, y, fold = _units(1500)
    found, landmarks = _scores(spark, x, y, fold, 200)
    assert 140 < landmarks < 260
    want = _exact(x, y, fold)
    for f in range(FOLDS):
        assert np.sqrt(np.mean((np.array(found) - want)[fold == f] ** 2)) < 0.02


@pytest.mark.parametrize("failed", [[0], [0, 1], [0, 5, 1]])
def test_folds_with_one_failed_unit_to_learn_from_have_no_score(spark, failed):
    x, _, fold = _units(40)
    y = np.full(40, -1)
    y[failed] = 1
    found, _ = _scores(spark, x, y, fold, 1000)
    enough = [f for f in range(FOLDS) if sum(fold[i] != f for i in failed) >= 2]
    assert [s is not None for s in found] == [f in enough for f in fold]


def test_folded_units_are_stored_in_little_space(spark, monkeypatch):
    x, y, _ = _units(60)
    rows = [(1, i, [float(v) for v in sensors], int(label), None) for i, (sensors, label) in enumerate(zip(x, y))]
    units = spark.createDataFrame(rows, "export_id long, unit_pos long, sensors array<double>, label long, timestamp timestamp_ntz")
    monkeypatch.setattr(feature_reports, "silver_of", lambda *_: SimpleNamespace(rows=units, n_sensors=x.shape[1]))
    before = set(Path(work_dir(spark).removeprefix("file:")).glob("folded-*"))
    feature_reports.kernel_ridge_scores(spark, "", n_folds=3)
    written = set(Path(work_dir(spark).removeprefix("file:")).glob("folded-*")) - before
    parts = [part for folder in written for part in folder.glob("part-*")]
    assert parts and {pq.read_metadata(part).row_group(0).column(0).compression for part in parts} == {"ZSTD"}
