"""Sensors that go missing together: the largest sets that enough units lack as a whole."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sets that are compared with a batch of patterns at a time, which bounds a worker's memory.
SETS_AT_ONCE = 1024


def missing_patterns(rows: DataFrame) -> DataFrame:
    """missing, units: the positions that a unit lacks, at least two, and how many units lack exactly these."""
    gaps = F.filter(F.transform("sensors", lambda x, i: F.when(x.isNull(), i)), lambda i: i.isNotNull())
    return rows.select(gaps.alias("missing")).where(F.size("missing") > 1).groupBy("missing").agg(F.count("*").alias("units"))


def count_sets(patterns: DataFrame, sets: list[tuple[int, ...]], k: int) -> list[int]:
    """How many units lack all sensors of each set. One pass counts all sets at once, each as a bitmap."""
    wanted = np.zeros((len(sets), k), np.float32)
    for i, members in enumerate(sets):
        wanted[i, list(members)] = 1

    def run(batches):
        total = np.zeros(len(sets), np.int64)
        for pdf in batches:
            lacks = np.zeros((len(pdf), k), np.float32)
            lacks[np.repeat(np.arange(len(pdf)), pdf["missing"].map(len)), np.concatenate(pdf["missing"].to_numpy())] = 1
            for i in range(0, len(sets), SETS_AT_ONCE):
                part = wanted[i : i + SETS_AT_ONCE]
                total[i : i + SETS_AT_ONCE] += pdf["units"].to_numpy() @ (lacks @ part.T == part.sum(axis=1)).astype(np.int64)
        yield pd.DataFrame({"i": np.arange(len(sets)), "units": total})

    found = patterns.mapInPandas(run, "i long, units long").groupBy("i").agg(F.sum("units").alias("units")).collect()
    counts = dict.fromkeys(range(len(sets)), 0) | {r["i"]: r["units"] for r in found}
    return [counts[i] for i in range(len(sets))]


def largest_sets(patterns: DataFrame, candidates: list[int], k: int, least: int) -> dict[tuple[int, ...], int]:
    """Every set of two or more sensors that at least ``least`` units lack, unless a larger such set contains it; with its units.

    Goes down from single sensors (``candidates``, rarest first), adding one at a
    time. All branches of a depth are counted in one pass. A branch ends where
    all that could still be added is missing together, or is in a set found before.
    """
    found: dict[frozenset[int], int] = {}
    branches = [((), candidates)]
    while branches:
        sets = [s for head, tail in branches for s in (*((*head, t) for t in tail), (*head, *tail))]
        counts = dict(zip(map(frozenset, sets), count_sets(patterns, sets, k)))
        deeper = []
        for head, tail in branches:
            whole = frozenset((*head, *tail))
            if len(whole) > 1 and counts[whole] >= least:
                found[whole] = counts[whole]
                continue
            kept = [t for t in tail if not head or counts[frozenset((*head, t))] >= least]
            kept.sort(key=lambda t: counts[frozenset((*head, t))])
            for i, t in enumerate(kept):
                new = (*head, t)
                if len(new) > 1:
                    found[frozenset(new)] = counts[frozenset(new)]
                if kept[i + 1 :]:
                    deeper.append((new, kept[i + 1 :]))
        done = [s for s in found if len(s) > 1]
        branches = [b for b in deeper if not any(s.issuperset((*b[0], *b[1])) for s in done)]
    return {tuple(sorted(s)): n for s, n in found.items() if not any(s < other for other in found)}
