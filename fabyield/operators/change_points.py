"""Days on which a sensor's level shifted for good.

Units are reduced to daily counts, means and squares first, so a sensor of any
size is a few hundred rows. The best division of its days is then found exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.operators.profile import to_long

# Costs closer than this share of the whole variation are equal; what lies beyond is rounding.
TOLERANCE = 1e-9


def daily_levels(rows: DataFrame) -> DataFrame:
    """pos, day, n, mean, within: each sensor's readings by day of test, with their squared distances from the day's mean."""
    v = F.col("value")
    long = to_long(rows, [F.to_date("tested_at").alias("day")], "sensors").where(v.isNotNull())
    within = F.when(F.min(v) == F.max(v), 0.0).otherwise(F.var_pop(v) * F.count("*"))
    return long.groupBy("pos", "day").agg(
        F.count("*").alias("n"), F.avg(v).alias("mean"), within.alias("within"), F.min(v).alias("lo"), F.max(v).alias("hi")
    )


def best_cuts(n: np.ndarray, mean: np.ndarray, penalty: float) -> list[int]:
    """The starts of the stretches into which days are best divided.

    A division costs the squared distances of the days' means from their
    stretch's mean, weighted by ``n``, plus ``penalty`` for each cut. Among
    equal costs the fewest cuts win, then the earliest. Works back from the
    last day, so that the first cut is settled with all that follows known.
    """
    days = len(n)
    mean = mean - np.average(mean, weights=n)
    sums = [np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * mean, n * mean**2)]
    near = TOLERANCE * max(sums[2][-1], penalty)
    cost, cuts, after = np.zeros(days + 1), np.zeros(days + 1, int), np.zeros(days + 1, int)
    cost[days], cuts[days] = -penalty, -1
    for i in range(days - 1, -1, -1):
        count, total, square = (s[i + 1 :] - s[i] for s in sums)
        costs = np.maximum(square - total**2 / count, 0.0) + penalty + cost[i + 1 :]
        equal = np.flatnonzero(costs <= costs.min() + near)
        best = equal[np.argmin(cuts[i + 1 + equal])]
        cost[i], cuts[i], after[i] = costs[best], cuts[i + 1 + best] + 1, i + 1 + best
    starts = [0]
    while after[starts[-1]] < days:
        starts.append(int(after[starts[-1]]))
    return starts


def level_segments(rows: DataFrame) -> DataFrame:
    """pos, segment, first_day, last_day, readings, mean: each sensor's stretches of steady level, in order.

    A further cut must save three times the readings' variance within days, times the logarithm of the number of days.
    """

    def divide(days: pd.DataFrame) -> pd.DataFrame:
        days = days.sort_values("day").reset_index(drop=True)
        n, mean = days["n"].to_numpy(np.float64), days["mean"].to_numpy()
        starts = [0]
        if n.sum() > len(n) and days["lo"].min() < days["hi"].max():
            starts = best_cuts(n, mean, 3 * days["within"].sum() / (n.sum() - len(n)) * np.log(len(n)))
        ends = [*starts[1:], len(n)]
        parts = [slice(a, b) for a, b in zip(starts, ends)]
        return pd.DataFrame({
            "pos": days["pos"].iloc[0],
            "segment": range(1, len(parts) + 1),
            "first_day": [days["day"][a] for a in starts],
            "last_day": [days["day"][b - 1] for b in ends],
            "readings": [int(n[p].sum()) for p in parts],
            "mean": [np.average(mean[p], weights=n[p]) for p in parts],
        })

    schema = "pos long, segment long, first_day date, last_day date, readings long, mean double"
    return daily_levels(rows).groupBy("pos").applyInPandas(divide, schema)
