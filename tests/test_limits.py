"""Sensor limits and fail rules against trying every limit on small rows."""

import random
from fractions import Fraction

import pytest

from fabyield.operators import limits
from fabyield.plans import limit_reports
from landing_builder import fx4


def made_units(spark, n, seed, steps=6):
    """Units made up for the test: few different readings, so that many limits tie."""
    pick = random.Random(seed)
    rows = []
    for _ in range(n):
        sensors = [float(pick.randrange(steps)), pick.randrange(steps) / 7, 1.0, float(pick.randrange(2))]
        fail = pick.random() < (0.7 if sensors[0] > 3 and sensors[1] < 0.4 else 0.15)
        rows.append((sensors, 1 if fail else -1))
    rows += [([s[0], *s[1:]], y) for s, y in rows[:5]]
    return spark.createDataFrame(rows, "sensors array<double>, label bigint"), rows


def plain_rules(rows, depth=3):
    found, total = {}, len(rows)

    def mix(part):
        fails = sum(y == 1 for _, y in part)
        return Fraction(fails * (len(part) - fails), len(part))

    def grow(node, part):
        fails = sum(y == 1 for _, y in part)
        best = None
        if node < 2**depth:
            for k in range(len(part[0][0])):
                for c in sorted({s[k] for s, _ in part}):
                    sides = [r for r in part if r[0][k] <= c], [r for r in part if r[0][k] > c]
                    if all(100 * len(side) >= total and side for side in sides):
                        best = min(best or (mix(part),), (sum(map(mix, sides)), k, c))
        split = best if best and len(best) == 3 and best[0] < mix(part) else None
        found[node] = (len(part), fails, *(split[1:] if split else (None, None)))
        if split:
            grow(2 * node, [r for r in part if r[0][split[1]] <= split[2]])
            grow(2 * node + 1, [r for r in part if r[0][split[1]] > split[2]])

    if rows:
        grow(1, rows)
    return found


@pytest.mark.parametrize("n,seed", [(150, 1), (400, 2), (3, 3), (0, 4)])
def test_rules_equal_trying_every_limit(spark, n, seed):
    frame, rows = made_units(spark, n, seed)
    got = {r.node: (r.units, r.fails, r.pos, r.limit) for r in limits.fail_rules(frame)}
    assert got == plain_rules(rows)


def test_separations_equal_trying_every_value(spark):
    frame, rows = made_units(spark, 300, 5, steps=200)
    fails, passes = [s for s, y in rows if y == 1], [s for s, y in rows if y == -1]
    for r in limits.best_separations(frame).collect():
        k = r["pos"]
        share = lambda part, c: Fraction(sum(s[k] <= c for s in part), len(part))
        best = max(((abs(share(fails, c) - share(passes, c)), -c) for c in {s[k] for s, _ in rows}))
        assert (Fraction(int(r["gap"]), len(fails) * len(passes)), -r["limit"]) == best


def test_alarm_limits_worked_by_hand(spark, scratch):
    rows = {r["sensor"]: r for r in limit_reports.sensor_alarm_limits(spark, fx4(scratch)).collect()}
    # Units 3, 9 and 10 failed. Up to reading 8 lie one of three fails and all seven passes.
    first = rows["sensor_0"]
    assert (first["limit"], first["side"], first["false_alarm_pct"]) == (8.0, "high", 0.0)
    assert first["separation"] == pytest.approx(2 / 3) and first["caught_pct"] == pytest.approx(200 / 3)
    constant = rows["sensor_2"]
    assert (constant["separation"], constant["limit"], constant["side"], constant["rank"]) == (0.0, None, None, 3)


def test_one_class_has_no_limits(spark, scratch):
    root = fx4(scratch, label_lines=['-1 "01/01/2021 00:00:00"'] * 10)
    rows = limit_reports.sensor_alarm_limits(spark, root).collect()
    assert [(r["rank"], r["separation"], r["caught_pct"]) for r in sorted(rows, key=lambda r: r["rank"])] == [(i, None, None) for i in (1, 2, 3)]
    assert [tuple(r) for r in limit_reports.fail_rules(spark, root).collect()] == [(1, None, None, 10, 0, 0.0)]
