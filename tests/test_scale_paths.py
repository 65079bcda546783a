"""The distributed building blocks against brute force on small made-up inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabyield.operators import classify, gram, selection
from fabyield.operators.quantiles import approx_quantiles, exact_medians, order_statistics
from fabyield.sources.landing import unit_positions


def test_unit_positions_match_a_sequential_count(spark):
    rng = random.Random(7)
    rows = []
    expected = {}
    for f in (1, 2, 3):
        pos = 0
        for no in range(200):
            line = "" if rng.random() < 0.2 else (" \t\r" if rng.random() < 0.1 else f"{no} 1")
            copies = 3 if rng.random() < 0.05 else 1
            rows += [(f, no, line)] * copies
            if line.strip(" \t\r"):
                expected[(f, no)] = pos
                pos += 1
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "file_id long, line_no long, line string").repartition(7)
    got = {(r["file_id"], r["line_no"]): r["unit_pos"] for r in unit_positions(df, block_lines=16).collect()}
    assert got == expected


def test_exact_medians_through_refinement_rounds(spark):
    rng = np.random.default_rng(3)
    data = {
        0: rng.normal(0, 1, 501),
        1: np.round(rng.exponential(5, 600), 1),
        2: np.full(40, 3.25),
        3: np.concatenate([np.zeros(300), rng.normal(1e4, 1, 3)]),
    }
    rows = [(int(k), float(v)) for k, vs in data.items() for v in vs] + [(5, None)]
    df = spark.createDataFrame(rows, "pos long, value double").repartition(5)
    got = exact_medians(df, "pos", "value", buckets=4)
    for k, vs in data.items():
        assert got[k] == pytest.approx(float(np.median(vs)), abs=0, rel=1e-15)
    assert 5 not in got
    ranks = order_statistics(df, "pos", "value", lambda n: [0, n - 1], buckets=3)
    assert ranks[1][0] == data[1].min() and ranks[1][599] == data[1].max()


def test_approx_quantiles_keep_their_rank_error(spark):
    rng = np.random.default_rng(5)
    vals = rng.lognormal(0, 2, 20000)
    df = spark.createDataFrame([(0, float(v)) for v in vals], "pos long, value double")
    q = approx_quantiles(df, "pos", "value", [0.01, 0.5, 0.99], 10000).collect()[0]["q"]
    for p, v in zip([0.01, 0.5, 0.99], q):
        assert v in set(vals)
        below, above = (vals < v).sum(), (vals > v).sum()
        assert below <= (p + 0.001) * len(vals) and above <= (1 - p + 0.001) * len(vals)


def _rows(spark, x, y=None):
    data = [([float(v) for v in row], int(lab)) for row, lab in zip(x, y if y is not None else [1] * len(x))]
    return spark.createDataFrame(data, "sensors array<double>, label bigint").repartition(3)


def test_cross_products_and_correlated_pairs(spark):
    rng = np.random.default_rng(11)
    a = rng.normal(size=300)
    x = np.column_stack([a, a * 2 + rng.normal(scale=0.01, size=300), rng.normal(size=300), np.ones(300)])
    centers = list(x.mean(0))
    g = gram.cross_products(_rows(spark, x), centers)
    xc = x - x.mean(0)
    assert np.allclose(g, xc.T @ xc, rtol=1e-9, atol=1e-9)
    pairs = selection.correlated_pairs(g, [True, True, True, False], 0.9)
    assert [(p[0], p[1]) for p in pairs] == [(0, 1)]
    assert pairs[0][2] == pytest.approx(np.corrcoef(x[:, 0], x[:, 1])[0, 1])


def test_forward_selection_matches_explicit_projections(spark):
    rng = np.random.default_rng(2)
    n, k = 400, 6
    x = rng.normal(size=(n, k))
    y = np.where(x[:, 2] + 0.5 * x[:, 4] + rng.normal(scale=0.5, size=n) > 0, 1, -1)
    centers = list(x.mean(0)) + [float(y.mean())]
    g = gram.cross_products(_rows(spark, x, y), centers, with_label=True)
    got = selection.forward_selection(g, list(range(k)), 3, len(x))
    # Brute force: explicit residual vectors.
    xs = x - x.mean(0)
    ys = y - y.mean()
    chosen, basis = [], []
    for _ in range(3):
        best, best_s = None, -1
        for c in range(k):
            if c in chosen:
                continue
            r = xs[:, c].copy()
            for q in basis:
                r -= (r @ q) * q
            ry = ys.copy()
            for q in basis:
                ry -= (ry @ q) * q
            s = (r @ ry) ** 2 / ((r @ r) * (ry @ ry))
            if s > best_s:
                best, best_s = c, s
        r = xs[:, best].copy()
        for q in basis:
            r -= (r @ q) * q
        basis.append(r / np.linalg.norm(r))
        chosen.append(best)
        assert got[len(chosen) - 1][0] == best
        assert got[len(chosen) - 1][1] == pytest.approx(best_s, rel=1e-6)


def test_folds_are_balanced_per_class(spark):
    rows = [(e, u, 1 if (u * 7 + e) % 9 == 0 else -1) for e in (1, 2, 3) for u in range(137)]
    df = spark.createDataFrame(rows, "export_id long, unit_pos long, label bigint")
    folds = classify.assign_folds(df, 10, block=16)
    counts = folds.groupBy("label", "fold").count().collect()
    for lab in (-1, 1):
        sizes = [r["count"] for r in counts if r["label"] == lab]
        assert max(sizes) - min(sizes) <= 1
    assert folds.count() == len(rows)
    assert folds.select("export_id", "unit_pos").distinct().count() == len(rows)


def test_relief_matches_brute_force(spark):
    from fabyield.operators.relief import relief_weights

    rng = np.random.default_rng(4)
    n, k = 60, 4
    y = np.where(rng.random(n) < 0.4, 1, -1)
    x = rng.normal(size=(n, k))
    x[:, 1] += 2 * (y == 1)
    rows = spark.createDataFrame(
        [(1, i, [float(v) for v in x[i]], int(y[i])) for i in range(n)],
        "export_id long, unit_pos long, sensors array<double>, label bigint",
    ).repartition(4)
    ranges = list(x.max(0) - x.min(0))
    got = relief_weights(rows, ranges)
    want = np.zeros(k)
    sc = np.array(ranges)
    d = (np.abs(x[:, None, :] - x[None, :, :]) / sc).sum(axis=2)
    for j in range(n):
        for hit in (True, False):
            mask = (y == y[j]) if hit else (y != y[j])
            mask[j] = False
            cand = np.flatnonzero(mask)
            i = cand[np.lexsort((cand, d[cand, j]))[0]]
            diff = np.abs(x[j] - x[i]) / sc
            want += -diff if hit else diff
    assert np.allclose(got, want / n)
    assert int(np.argmax(got)) == 1


def test_relief_takes_up_some_units_but_looks_through_all(spark):
    from fabyield.operators import relief

    rng = np.random.default_rng(5)
    x, y = rng.normal(size=(900, 3)).round(1), np.where(rng.random(900) < 0.1, 1, -1)
    schema = "export_id long, unit_pos long, sensors array<double>, label bigint, fold int"
    rows = spark.createDataFrame([(i % 7, i, x[i].tolist(), int(y[i]), -1) for i in range(900)], schema).repartition(5)
    asked = relief._sample(rows, 40)
    assert len(asked) == 40
    found = {r["unit"]: r for r in relief.nearest_units(rows, asked, np.ones((1, 3))).collect()}
    assert len(found) == 40
    for u, i in enumerate(asked["unit_pos"]):
        for kind, wanted in (("hit", y == y[i]), ("miss", y != y[i])):
            near = min((np.abs(x[j] - x[i]).sum(), j % 7, j) for j in np.flatnonzero(wanted) if j != i)
            assert tuple(found[u][kind])[1:] == near[1:] and abs(found[u][kind]["distance"] - near[0]) < 1e-9


def test_numbering_units_leaves_their_lines_in_place(spark):
    lines = spark.createDataFrame([(1, 0, "1 2"), (1, 1, ""), (1, 2, "3 4")], "file_id long, line_no long, line string")
    numbered = unit_positions(lines)
    # A window would gather and sort the lines themselves, which are long.
    assert "Window" not in numbered._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["line"], r["unit_pos"]) for r in numbered.collect()} == {("1 2", 0), ("3 4", 1)}
