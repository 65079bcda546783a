"""Connected components of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fabyield.session import checkpoint, discard


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link.

    ``links`` holds pairs ``(a, b)`` of orderable, non-null nodes; direction,
    repeats and self-links don't matter. Returns ``(node, component)`` for every
    node linked to another one.

    Each round moves every link to the smallest neighbour of one of its ends,
    first among larger neighbours, then among smaller ones. Both steps keep the
    components, and the links shrink to stars around the smallest node after a
    number of rounds that grows with the logarithm of the longest path. A hub's
    links are never gathered: its smallest neighbour is an aggregate, joined
    back. Each round is written to the shared work folder, so the lineage stays
    short and lost executors recompute one round only.
    """
    edges = checkpoint(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct(),
        "links",
    )
    state = None
    while True:
        both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.where(F.col("v") > F.col("u")).join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        large = checkpoint(large.where("u != v").distinct(), "links")
        discard(edges)
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(lowest, "u")
        small = joined.select("u", F.col("m").alias("v")).unionByName(
            joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        edges = checkpoint(small.where("u != v").distinct(), "links")
        discard(large)
        # Stars around the smallest nodes are the only state that both steps leave as it is.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
