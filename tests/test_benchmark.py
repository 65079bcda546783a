"""Sensor choices made on training folds equal those made on the training rows alone."""

import random

import numpy as np
import pytest

from fabyield.operators import classify, gram, relief, selection, sensor_stats
from fabyield.plans import feature_reports


@pytest.fixture(scope="module")
def folded(spark):
    """Units made up for the test: sensor 2 follows the outcome, sensor 4 is constant."""
    pick = random.Random(8)
    rows = []
    for i in range(240):
        y = 1 if pick.random() < 0.3 else -1
        x = [pick.gauss(0, 1), pick.gauss(50, 9), pick.gauss(y, 1), pick.random(), 7.0, pick.gauss(y / 3, 1)]
        rows.append((1, i, x, y, i % 4))
    return spark.createDataFrame(rows, "export_id long, unit_pos long, sensors array<double>, label long, fold long").cache(), rows


def test_fold_statistics_equal_those_of_the_training_rows(spark, folded):
    frame, rows = folded
    centers = [0.0, 50.0, 0.0, 0.0, 7.0, 0.0]
    stats, products = classify.class_sums(frame, centers, "fold"), gram.fold_products(frame, centers)
    for f in (0, 3):
        train = frame.where(f"fold != {f}")
        scores = classify.ranking_scores(stats, f)
        direct = sensor_stats.class_statistics(train)
        for method in ("s2n", "t", "f", "pearson"):
            column = sensor_stats.SCORES[method][0]
            want = {r["position"]: r[column] for r in sensor_stats.score_ranking(direct, method).collect()}
            assert np.isnan(scores[method][4]) and want[4] is None
            for k in (0, 1, 2, 3, 5):
                assert scores[method][k] == pytest.approx(abs(want[k]), rel=1e-6)
        x = np.array([[*s, y] for _, _, s, y, g in rows if g != f])
        plain = (x - x.mean(0)).T @ (x - x.mean(0))
        kept = gram.centred(sum(g for fold, g in products.items() if fold != f))
        assert np.allclose(kept, plain, atol=1e-6)
        varying = [0, 1, 2, 3, 5]
        assert selection.forward_selection(kept, varying, 3, len(x))[0][0] == 2


def test_fold_weights_equal_weighing_the_training_rows(folded):
    frame, rows = folded
    scales = np.array([np.ptp([s for _, _, s, _, g in rows if g != f], axis=0) for f in range(4)])
    found = relief.fold_weights(frame, scales)
    for f in range(4):
        x, y = (np.array([r[i] for r in rows if r[4] != f]) for i in (2, 3))
        scaled = x / np.where(scales[f] > 0, scales[f], np.inf)
        gaps = np.abs(scaled[:, None, :] - scaled[None, :, :])
        distance = gaps.sum(axis=2) + np.diag(np.full(len(x), np.inf))
        same = y[:, None] == y[None, :]
        hit, miss = np.where(same, distance, np.inf).argmin(1), np.where(same, np.inf, distance).argmin(1)
        every = np.arange(len(x))
        assert np.allclose(found[f], (gaps[every, miss] - gaps[every, hit]).mean(axis=0))


def test_laws_of_the_benchmark(spark, data_root):
    rows = {r["method"]: r for r in feature_reports.feature_method_benchmark(spark, f"{data_root}/sf0.01").collect()}
    assert set(rows) == set(feature_reports.BENCHMARK_METHODS)
    for r in rows.values():
        assert r["ber_mean"] == pytest.approx(100 - (r["tpr_mean"] + r["tnr_mean"]) / 2)
    assert abs(rows["f"]["ber_mean"] - rows["pearson"]["ber_mean"]) <= 1
