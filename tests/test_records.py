"""Reports on unit records against brute force and planted cases."""

from itertools import combinations

import numpy as np
import pytest

from fabyield.operators import change_points, missing_sets
from fabyield.plans import record_reports
from record_builder import write_records


def test_direct_drivers_without_indirect_links(spark, scratch):
    """A planted chain: sensor 0 drives 1, 1 drives 2, and 2 drives failure; 3 is noise and 4 constant."""
    rng = np.random.default_rng(1)
    n = 4000
    a = rng.normal(size=n)
    b = a + rng.normal(size=n) * 0.6
    c = b + rng.normal(size=n) * 0.6
    fail = np.where(c + rng.normal(size=n) > 1.5, 1, -1)
    x = np.column_stack([5 * a, b, 100 * c, rng.normal(size=n), np.full(n, 7.0)])
    x[::97, 1] = np.nan
    rows = record_reports.causal_discovery(spark, write_records(scratch, x, fail)).collect()
    assert {(r["sensor"], r["drives"], r["steps"]) for r in rows} == {("sensor_2", "outcome", 1), ("sensor_1", "sensor_2", 2), ("sensor_0", "sensor_1", 3)}
    assert all(r["strength"] > 0.05 for r in rows)


def test_unusual_units_look_normal_sensor_by_sensor(spark, scratch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(1500, 1))
    x = base + 0.1 * rng.normal(size=(1500, 6))
    x[10] = [1.5, -1.5, 1.5, -1.5, 1.5, -1.5]  # each is a usual reading
    x[20] = 9.0
    found = {r["unit_id"]: r for r in record_reports.unusual_units(spark, write_records(scratch, x)).collect()}
    assert [u for u, r in found.items() if r["unusual"]] == [11]
    assert found[21]["max_abs_z"] > 4
    z = (x - x.mean(0)) / x.std(0, ddof=1)
    s = 0.9 * np.corrcoef(x.T) + 0.1 * np.eye(6)
    for u in (1, 11, 21, 700):
        assert found[u]["distance"] == pytest.approx(np.sqrt(z[u - 1] @ np.linalg.inv(s) @ z[u - 1]))


def plain_cuts(n, mean, penalty):
    def cost(i, j):
        level = np.average(mean[i:j], weights=n[i:j])
        return float((n[i:j] * (mean[i:j] - level) ** 2).sum())

    options = []
    for size in range(len(n)):
        for cuts in combinations(range(1, len(n)), size):
            edges = [0, *cuts, len(n)]
            options.append((round(sum(cost(*e) for e in zip(edges, edges[1:])) + penalty * size, 9), size, [0, *cuts]))
    return min(options)[2]


def test_cuts_equal_trying_all(spark):
    rng = np.random.default_rng(3)
    for case in range(30):
        days = int(rng.integers(1, 10))
        n, mean = rng.integers(1, 5, days).astype(float), rng.integers(0, 4, days).astype(float) + 1e6 * (case % 2)
        for penalty in (0.0, 0.5, 3.0):
            assert change_points.best_cuts(n, mean, penalty) == plain_cuts(n, mean - 1e6 * (case % 2), penalty)


def test_level_shifts_worked_by_hand(spark, scratch):
    """Sensor 0 rises on the third day; sensor 1 never varies; sensor 2 has one reading a day."""
    x = [[d // 2 * 10 + i % 2, 0.1, np.nan if i else d] for d in range(4) for i in range(6)]
    rows = record_reports.sensor_change_points(spark, write_records(scratch, np.array(x, float), hours=[24 * (i // 6) + i % 6 for i in range(24)]))
    got = {(r["sensor"], r["segment"]): (r["first_day"].day, r["last_day"].day, r["readings"], r["mean"]) for r in rows.collect()}
    assert got == {("sensor_0", 1): (1, 2, 12, 0.5), ("sensor_0", 2): (3, 4, 12, 10.5), ("sensor_1", 1): (1, 4, 24, pytest.approx(0.1))}


def test_sets_equal_counting_every_set(spark):
    rng = np.random.default_rng(4)
    gone = rng.random((200, 7)) < 0.12
    gone[:30, [1, 3, 5, 6]] = True
    gone[20:50, [0, 2]] = True
    rows = spark.createDataFrame([([None if g else 1.0 for g in row],) for row in gone.tolist()], "sensors array<double>")
    for least in (2, 6, 25):
        often = {s: int(gone[:, s].all(axis=1).sum()) for size in range(2, 8) for s in combinations(range(7), size)}
        often = {s: n for s, n in often.items() if n >= least}
        largest = {s: n for s, n in often.items() if not any(set(s) < set(o) for o in often)}
        candidates = [k for k in range(7) if gone[:, k].sum() >= least]
        assert missing_sets.largest_sets(missing_sets.missing_patterns(rows), candidates, 7, least) == largest


def test_no_gaps_have_no_sets(spark, scratch):
    assert record_reports.sensors_missing_together(spark, write_records(scratch, np.ones((5, 3)))).count() == 0


def test_estimates_beat_the_median_on_hidden_readings(spark, scratch):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(1200, 2)) @ rng.normal(size=(2, 8)) + 0.2 * rng.normal(size=(1200, 8))
    x[:, 7] = 3.5
    x[rng.random(x.shape) < 0.05] = np.nan
    rows = record_reports.sensor_gap_filling(spark, write_records(scratch, x)).collect()
    hidden = (np.arange(1, 1201)[:, None] + np.arange(8)) % 20 == 0
    assert len(rows) == (hidden | np.isnan(x)).sum()
    opened = np.where(hidden, np.nan, x)
    spread, median = np.nanstd(opened, axis=0), np.nanmedian(opened, axis=0)
    errors = []
    for r in rows:
        i, k = r["unit_id"] - 1, int(r["sensor"].split("_")[1])
        assert r["hidden"] == (not np.isnan(x[i, k]))
        if k == 7:
            assert r["value"] == 3.5
        elif r["hidden"]:
            errors.append((abs(r["value"] - x[i, k]) / spread[k], abs(median[k] - x[i, k]) / spread[k]))
    ours, plain = np.mean(errors, axis=0)
    assert ours < 0.5 * plain
