"""Exact and approximate per-key quantiles that scale with the data.

``F.median`` gathers all values of a key into one task, which fails once a
sensor has billions of readings. ``exact_medians`` instead selects order
statistics by narrowing a value bracket per key:

1. One aggregate gives each key's count, min and max.
2. While a bracket holds different values, a histogram of equal-width buckets
   over it is aggregated (partial aggregation, fixed-size state). The bucket
   that holds the target rank is picked by a running count, and its own min and
   max become the new bracket.

Each round leaves at most one bucket's values, so few rounds are needed, and
no group of values is ever gathered. One row per key and rank reaches the
driver in a round. The answer is exact: the mean of the two middle values for an
even count.

``array_medians`` does the same for the positions of an array. Its tasks count whole
batches with NumPy, so no row is made for each single reading.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabyield.operators.profile import positioned

BUCKETS = 1024
SHARED_BUCKETS = 256


def order_statistics(
    values: DataFrame, key: str, value: str, ranks_for_count, buckets: int = BUCKETS
) -> dict[int, dict[int, float]]:
    """Exact order statistics per key.

    ``values`` holds an integer ``key`` and a ``value`` column; NULLs are
    ignored. ``ranks_for_count(n)`` names the 0-based ranks wanted for a key
    with ``n`` values. Returns ``{key: {rank: value}}``; keys without values
    are absent.
    """
    spark = values.sparkSession
    vals = values.select(
        F.col(key).cast("bigint").alias("k"), F.col(value).cast("double").alias("v")
    ).where(F.col("v").isNotNull())
    stats = vals.groupBy("k").agg(F.count("*").alias("n"), F.min("v").alias("lo"), F.max("v").alias("hi")).collect()

    def histogram(targets: list[Target]) -> DataFrame:
        wanted = spark.createDataFrame(targets, "k bigint, r bigint, lo double, hi double, offset bigint")
        # Bounded broadcast: a few ranks per key (sensor).
        inside = vals.join(F.broadcast(wanted), "k").where(F.col("v").between(F.col("lo"), F.col("hi")))
        # Halves keep the width of the widest brackets finite.
        share = (F.col("v") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.when(F.col("v") == F.col("hi"), F.lit(buckets)).otherwise(F.floor(share * F.lit(buckets)))
        return inside.groupBy("k", "r", "offset", bucket.cast("bigint").alias("b")).agg(
            F.count("*").alias("c"), F.min("v").alias("lo"), F.max("v").alias("hi")
        )

    targets = [(int(s["k"]), r, s["lo"], s["hi"], r) for s in stats for r in sorted(set(ranks_for_count(int(s["n"]))))]
    return {int(row["k"]): {} for row in stats} | _narrowed(targets, histogram)


# An open target: key, rank, bracket [lo, hi], and its rank among the bracket's values.
Target = tuple[int, int, float, float, int]


def _narrowed(targets: list[Target], histogram: Callable[[list[Target]], DataFrame]) -> dict[int, dict[int, float]]:
    """The value of each target, by key and rank.

    ``histogram`` counts the values in the targets' brackets: k, r, offset, b (bucket), c (count), lo, hi.
    """
    result: dict[int, dict[int, float]] = {}
    while True:
        for k, r, lo, hi, _ in targets:
            if lo == hi:
                result.setdefault(k, {})[r] = float(lo)
        targets = [t for t in targets if t[2] != t[3]]
        if not targets:
            return result
        upto = F.sum("c").over(Window.partitionBy("k", "r").orderBy("b"))
        picked = histogram(targets).withColumn("before", upto - F.col("c")).where(
            (F.col("before") <= F.col("offset")) & (F.col("offset") < F.col("before") + F.col("c"))
        )
        targets = [
            (int(p["k"]), int(p["r"]), p["lo"], p["hi"], int(p["offset"] - p["before"])) for p in picked.collect()
        ]


def _median_ranks(n: int) -> list[int]:
    return [(n - 1) // 2, n // 2] if n > 0 else []


def exact_medians(values: DataFrame, key: str, value: str, buckets: int = BUCKETS) -> dict[int, float]:
    """Exact median of ``value`` per integer ``key``: the middle value, or the mean of the two."""
    stats = order_statistics(values, key, value, _median_ranks, buckets)
    medians = {}
    for k, picked in stats.items():
        if picked:
            ranks = sorted(picked)
            lo, hi = picked[ranks[0]], picked[ranks[-1]]
            medians[k] = (lo + hi) / 2.0
    return medians


class _Cells:
    """Count, least and greatest of the numbers that fall in each of ``size`` cells."""

    def __init__(self, size: int):
        self.n, self.lo, self.hi = np.zeros(size, np.int64), np.full(size, np.inf), np.full(size, -np.inf)

    def add(self, cells: np.ndarray, numbers: np.ndarray) -> None:
        self.n += np.bincount(cells, minlength=len(self.n))
        np.minimum.at(self.lo, cells, numbers)
        np.maximum.at(self.hi, cells, numbers)


def array_medians(units: DataFrame, positions: Iterable[int], array_col: str, buckets: int = BUCKETS) -> dict[int, float]:
    """Exact median of each of the ``positions`` in an array of doubles, NULLs ignored; NaN is greater than any number.

    Positions without values are absent. A task keeps a histogram of fixed size for
    each position, whatever the number of its rows.
    """
    keys = np.array(sorted(positions), np.int64)
    if not len(keys):
        return {}
    slots = np.full(keys[-1] + 2, -1)  # the last one is for all positions beyond
    slots[keys] = np.arange(len(keys))
    arrays = units.select(F.col(array_col).cast("array<double>"))

    def numbers(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The wanted numbers: index of their position in ``keys``, and value."""
        for pos, values in positioned(batches):
            slot = slots[np.minimum(pos, len(slots) - 1)]
            known = (slot >= 0) & values.is_valid().to_numpy(zero_copy_only=False)
            yield slot[known], values.to_numpy(zero_copy_only=False)[known]

    def extremes(batches):
        found, nans = _Cells(len(keys)), np.zeros(len(keys), np.int64)
        for slot, x in numbers(batches):
            real = x == x
            found.add(slot[real], x[real])
            nans += np.bincount(slot[~real], minlength=len(keys))
        yield pa.record_batch([keys, found.n, nans, found.lo, found.hi], ["k", "n", "nans", "lo", "hi"])

    parts = arrays.mapInArrow(extremes, "k bigint, n bigint, nans bigint, lo double, hi double")
    sums = [f(c).alias(c) for f, c in ((F.sum, "n"), (F.sum, "nans"), (F.min, "lo"), (F.max, "hi"))]
    stats = {r["k"]: r for r in parts.groupBy("k").agg(*sums).collect() if r["n"] + r["nans"]}

    def histogram(targets: list[Target]) -> DataFrame:
        # By position. The two middle ranks mostly share a bracket, which is then counted once.
        layers: list[dict[int, tuple[float, float]]] = [{}, {}]
        for k, _, lo, hi, _ in targets:
            if layers[0].setdefault(k, (lo, hi)) != (lo, hi):
                layers[1][k] = lo, hi

        def count(batches):
            counted = []
            for layer in filter(None, layers):
                lows, highs = (np.array([layer.get(k, (np.inf, -np.inf))[side] for k in keys.tolist()]) for side in (0, 1))
                counted.append((lows, highs, _Cells(len(keys) * (buckets + 1))))
            for slot, x in numbers(batches):
                for lows, highs, cells in counted:
                    inside = (lows[slot] <= x) & (x <= highs[slot])
                    s, v = slot[inside], x[inside]
                    lo, hi = lows[s], highs[s]
                    with np.errstate(invalid="ignore"):
                        # Halves keep the width of the widest brackets finite; an infinite one has a single bucket.
                        share = np.nan_to_num((v / 2 - lo / 2) / (hi / 2 - lo / 2))
                    bucket = np.where(v == hi, buckets, np.floor(share * buckets)).astype(np.int64)
                    cells.add(s * (buckets + 1) + bucket, v)
            for k, r, lo, hi, offset in targets:
                cells = counted[layers[0][k] != (lo, hi)][-1]
                start = int(np.searchsorted(keys, k)) * (buckets + 1)
                b = np.flatnonzero(cells.n[start : start + buckets + 1])
                same = [np.full(len(b), x) for x in (k, r, offset)]
                yield pa.record_batch([*same, b, *(x[start + b] for x in (cells.n, cells.lo, cells.hi))], ["k", "r", "offset", "b", "c", "lo", "hi"])

        counted = arrays.mapInArrow(count, "k bigint, r bigint, offset bigint, b bigint, c bigint, lo double, hi double")
        return counted.groupBy("k", "r", "offset", "b").agg(F.sum("c").alias("c"), F.min("lo").alias("lo"), F.max("hi").alias("hi"))

    ranks = {k: _median_ranks(s["n"] + s["nans"]) for k, s in stats.items()}
    targets = [(k, r, stats[k]["lo"], stats[k]["hi"], r) for k in stats for r in sorted(set(ranks[k])) if r < stats[k]["n"]]
    found = _narrowed(targets, histogram)
    middle = {k: [found.get(k, {}).get(r, np.nan) for r in pair] for k, pair in ranks.items()}
    return {k: (lo + hi) / 2.0 for k, (lo, hi) in middle.items()}


def shared_medians(values: DataFrame, buckets: int = SHARED_BUCKETS) -> dict[tuple[int, int], float]:
    """Exact medians by (group, key) where most values belong to many groups.

    ``values`` holds ``groups`` (an array of integers, each value's groups), an
    integer ``key`` and a ``value``. Values are counted once for each set of groups,
    never copied to every group; only the counts are. All groups of a key narrow
    down the same brackets, so those with similar medians share the work.
    """
    spark = values.sparkSession
    vals = values.where(F.col("value").isNotNull())
    sizes = vals.groupBy("groups", "key").agg(F.count("*").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
    sizes = sizes.select(F.explode("groups").alias("g"), "key", "n", "lo", "hi").groupBy("g", "key").agg(
        F.sum("n").alias("n"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    every = Window.partitionBy("key")
    sizes = sizes.select("g", "key", "n", F.min("lo").over(every).alias("lo"), F.max("hi").over(every).alias("hi")).collect()
    # Each open target: group, key, rank, bracket, and its rank among the group's values in the bracket.
    targets = [(s["g"], s["key"], r, s["lo"], s["hi"], r) for s in sizes for r in sorted(set(_median_ranks(s["n"])))]
    middle: dict[tuple[int, int], list[float]] = {}
    while targets:
        for g, key, _, lo, hi, _ in targets:
            if lo == hi:
                middle.setdefault((g, key), []).append(lo)
        targets = [t for t in targets if t[3] != t[4]]
        if not targets:
            break
        numbers = {bracket: i for i, bracket in enumerate(dict.fromkeys((t[1], t[3], t[4]) for t in targets))}
        brackets = spark.createDataFrame([(i, *b) for b, i in numbers.items()], "i bigint, key bigint, lo double, hi double")
        wanted = spark.createDataFrame([(g, numbers[k, lo, hi], k, r, off) for g, k, r, lo, hi, off in targets],
                                       "g int, i bigint, key bigint, r bigint, offset bigint")
        # Bounded broadcast: at most two brackets for each group and key.
        inside = vals.join(F.broadcast(brackets), "key").where(F.col("value").between(F.col("lo"), F.col("hi")))
        share = (F.col("value") / 2 - F.col("lo") / 2) / (F.col("hi") / 2 - F.col("lo") / 2)
        bucket = F.when(F.col("value") == F.col("hi"), F.lit(buckets)).otherwise(F.floor(share * F.lit(buckets)))
        counted = inside.groupBy("groups", "i", bucket.cast("int").alias("b")).agg(
            F.count("*").alias("c"), F.min("value").alias("lo"), F.max("value").alias("hi")
        )
        by_group = counted.select(F.explode("groups").alias("g"), "i", "b", "c", "lo", "hi").groupBy("g", "i", "b").agg(
            F.sum("c").alias("c"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
        )
        same = Window.partitionBy("i", "b")
        common = by_group.select("g", "i", "b", "c", F.min("lo").over(same).alias("lo"), F.max("hi").over(same).alias("hi"))
        upto = F.sum("c").over(Window.partitionBy("g", "i", "r").orderBy("b"))
        picked = common.join(wanted, ["g", "i"]).withColumn("before", upto - F.col("c")).where(
            (F.col("before") <= F.col("offset")) & (F.col("offset") < F.col("before") + F.col("c"))
        )
        targets = [(p["g"], p["key"], p["r"], p["lo"], p["hi"], p["offset"] - p["before"]) for p in picked.collect()]
    return {found: (min(pair) + max(pair)) / 2.0 for found, pair in middle.items()}


def approx_quantiles(
    values: DataFrame, key: str, value: str, probs: list[float], accuracy: int = 10000
) -> DataFrame:
    """``percentile_approx`` per key: each result is one of the key's values, with rank
    error at most n / accuracy. Columns: key, n, q (array aligned with ``probs``)."""
    return values.where(F.col(value).isNotNull()).groupBy(key).agg(
        F.count("*").alias("n"),
        F.percentile_approx(value, list(probs), accuracy).alias("q"),
    )
