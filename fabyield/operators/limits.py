"""Limits on single sensors that separate failed from passed units.

Every limit is tried. Units are first counted by sensor and value, then the
counts are summed up over the sorted values. A sensor may have billions of
different values, so they are dealt out by range. Each range is summed on its
own and starts from the sums of the ranges before it.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fabyield.operators.outcomes import is_fail, is_pass
from fabyield.operators.profile import to_long
from fabyield.session import checkpoint, discard

# Share of all units that each side of a rule must have at least.
MIN_SIDE = Fraction(1, 100)
RULE_DEPTH = 3


def class_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """*keys, pos, value, passes, fails: labelled units by the value of each sensor."""
    long = to_long(rows, [*keys, "label"], "sensors").where(F.col("value").isNotNull())
    return long.groupBy(*keys, "pos", "value").agg(
        F.count_if(is_pass(F.col("label"))).alias("passes"), F.count_if(is_fail(F.col("label"))).alias("fails")
    )


def counts_upto(counts: DataFrame, keys: list[str]) -> DataFrame:
    """*keys, value, passes, fails, all_passes, all_fails: units with at most this value, and all units of the key."""
    kinds = ("passes", "fails")
    dealt = counts.repartitionByRange(*keys, "value").withColumn("part", F.spark_partition_id())
    dealt = checkpoint(dealt, "value-counts")
    # One row for each key and range.
    parts = dealt.groupBy(*keys, "part").agg(*(F.sum(c).alias(c) for c in kinds))
    every = Window.partitionBy(*keys)
    earlier = every.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        *keys, "part",
        *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in kinds),
        *(F.sum(c).over(every).alias(f"all_{c}") for c in kinds),
    )
    upto = Window.partitionBy(*keys, "part").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    summed = dealt.select(*keys, "part", "value", *(F.sum(c).over(upto).alias(c) for c in kinds))
    return summed.join(offsets, [*keys, "part"]).select(
        *keys, "value", *((F.col(c) + F.col(f"{c}_before")).alias(c) for c in kinds), *(f"all_{c}" for c in kinds)
    )


def best_separations(rows: DataFrame) -> DataFrame:
    """pos, gap, limit, passes, fails, all_passes, all_fails: where the classes' shares up to a value differ most.

    ``gap`` is the difference of the two shares times both class sizes, an
    integer, so equal differences tie exactly; the smallest such value is taken.
    """
    counts = counts_upto(class_counts(rows, []), ["pos"])
    exact = [F.col(c).cast("decimal(19,0)") for c in ("fails", "all_passes", "passes", "all_fails")]
    gap = F.abs(exact[0] * exact[1] - exact[2] * exact[3])
    numbers = [F.col(c) for c in ("passes", "fails", "all_passes", "all_fails")]
    best = counts.groupBy("pos").agg(F.max(F.struct(gap.alias("gap"), (-F.col("value")).alias("v"), *numbers)).alias("b"))
    return best.select("pos", "b.gap", (-F.col("b.v")).alias("limit"), "b.passes", "b.fails", "b.all_passes", "b.all_fails")


@dataclass
class RuleNode:
    """A group of units and, unless it is a last one, the sensor limit that divides it: up to ``limit`` to node 2i, the rest to 2i + 1."""

    node: int
    units: int
    fails: int
    pos: int | None = None
    limit: float | None = None


def _mix(passes: int, fails: int) -> Fraction:
    return Fraction(passes * fails, passes + fails)


def _best_splits(rows: DataFrame, nodes: dict[int, RuleNode], smallest: int) -> dict[int, tuple[int, float]]:
    """For each node, the sensor and limit whose sides mix passes and fails least, if that is less than the node does.

    Doubles leave a few candidates that are equal up to rounding, at most one
    for each pair of counts. Exact fractions decide between those.
    """
    sides = counts_upto(class_counts(rows, ["node"]), ["node", "pos"])
    left, right = F.col("passes") + F.col("fails"), F.col("all_passes") + F.col("all_fails") - F.col("passes") - F.col("fails")
    fits = sides.where((left >= smallest) & (right >= smallest))
    passes, fails, other_passes, other_fails = (
        x.cast("double") for x in (F.col("passes"), F.col("fails"), F.col("all_passes") - F.col("passes"), F.col("all_fails") - F.col("fails"))
    )
    mix = passes * fails / left + other_passes * other_fails / right
    found = fits.groupBy("node", "passes", "fails").agg(F.min(mix).alias("mix"), F.min(F.struct("pos", "value")).alias("at"))
    found = checkpoint(found, "splits")
    least = found.groupBy("node").agg(F.min("mix").alias("least"))
    near = found.join(least, "node").where(F.col("mix") <= F.col("least") * (1 + 1e-9) + 1e-9)
    best: dict[int, tuple] = {}
    for r in near.collect():
        node = nodes[r["node"]]
        all_passes = node.units - node.fails
        exact = _mix(r["passes"], r["fails"]) + _mix(all_passes - r["passes"], node.fails - r["fails"])
        if exact < _mix(all_passes, node.fails):
            best[r["node"]] = min(best.get(r["node"], (exact, *r["at"])), (exact, *r["at"]))
    discard(found)
    return {node: (pos, limit) for node, (_, pos, limit) in best.items()}


def fail_rules(rows: DataFrame, depth: int = RULE_DEPTH, min_side: Fraction = MIN_SIDE) -> list[RuleNode]:
    """Divide labelled units (``sensors``, ``label``) by up to ``depth`` sensor limits in a row.

    One pass over the units for each level serves all its nodes, which are at most 2 ** depth.
    """
    rows = rows.select("sensors", "label", F.lit(1).alias("node"))
    found: dict[int, RuleNode] = {}
    for level in range(depth + 1):
        counts = rows.where("node IS NOT NULL").groupBy("node").agg(F.count("*").alias("n"), F.count_if(is_fail(F.col("label"))).alias("f"))
        new = {r["node"]: RuleNode(r["node"], r["n"], r["f"]) for r in counts.collect()}
        found |= new
        if level == depth or not new:
            break
        smallest = -(-found[1].units * min_side.numerator // min_side.denominator)
        node = F.lit(None).cast("int")
        for i, (pos, limit) in _best_splits(rows.where("node IS NOT NULL"), new, smallest).items():
            found[i].pos, found[i].limit = pos, limit
            above = (F.get(F.col("sensors"), F.lit(pos)) > F.lit(limit)).cast("int")
            node = F.when(F.col("node") == i, 2 * i + above).otherwise(node)
        rows = rows.withColumn("node", node)
    return [found[i] for i in sorted(found)]
