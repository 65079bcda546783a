"""Near-duplicate vectors through an index of their nearest reference points."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.components import connected_components
from fabyield.llm.local_links import join_groups
from fabyield.llm.tables import read_table
from fabyield.session import checkpoint

COSINE = 0.93
# A vector is described by its eight nearest pivots, and pairs that share two of
# them are compared. At cosine 0.93 in 64 dimensions that finds 99 pairs in 100,
# with 64 pivots as with 4,000.
NEAREST, SHARED = 8, 2
LEAST_PIVOTS = 64
# No two pivots are as near as this. Many pivots inside one dense group would all be about
# equally far from its members, which then seldom share two. The bound lies below
# ``COSINE``, as groups too loose for their pivots to be linked have the same trouble.
APART = 0.85
TILE = 1024
ROWS_PER_CALL = 1 << 13


def sample_pivots(vectors: DataFrame, seed: int = 5) -> np.ndarray:
    """Unit-length pivots: as many distinct vectors as the root of their number, at least ``LEAST_PIVOTS``, by hash.

    An inverted list then grows with the root of the number of vectors too, except for dense groups, which share their
    pivots: of vectors closer than ``APART`` only the first is used. Random directions make up for missing pivots.
    Pivots only steer the search; every vector is indexed.
    """
    wanted = max(LEAST_PIVOTS, math.isqrt(vectors.count()))
    rows = vectors.orderBy(F.xxhash64(F.lit(seed), "embedding"), "embedding").select("embedding").limit(wanted).collect()
    size = max((len(r[0]) for r in rows), default=0)
    pivots = np.array([r[0] + [0.0] * (size - len(r[0])) for r in rows], dtype=np.float64).reshape(len(rows), size)
    pivots = spread_out(pivots / np.maximum(np.linalg.norm(pivots, axis=1, keepdims=True), 1e-300))
    more = np.random.default_rng(seed).normal(size=(max(0, LEAST_PIVOTS - len(pivots)), size))
    return np.concatenate([pivots, more / np.maximum(np.linalg.norm(more, axis=1, keepdims=True), 1e-300)])


def spread_out(pivots: np.ndarray) -> np.ndarray:
    """The pivots without those closer than ``APART`` to an earlier one that stays."""
    kept, n = np.empty_like(pivots), 0
    for pivot in pivots:
        if not (kept[:n] @ pivot >= APART).any():
            kept[n] = pivot
            n += 1
    return kept[:n]


def pivot_order(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector its nearest pivots, nearest first; ties go to the pivot sampled first."""
    shared = min(vectors.shape[1], pivots.shape[1])
    return np.argsort(-(vectors[:, :shared] @ pivots[:, :shared].T), axis=1, kind="stable")[:, :NEAREST]


def _unit(embeddings: pd.Series) -> np.ndarray:
    vectors = np.stack(embeddings.to_numpy()).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # keeps tiny and huge numbers in range
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def link_block(pivot: int, tile: np.ndarray, order: np.ndarray, vectors: np.ndarray, copies: np.ndarray, cosine: float):
    """The links inside one block of a pivot's list: each vector's number of partners, and the group it joins.

    Counts the pivots that two vectors share, and verifies the cosine of pairs that share ``SHARED``. A pair is in the
    list of each pivot that it shares and counts in the first of them only; where two tiles meet, only pairs across them count.
    """
    used, place = np.unique(order, return_inverse=True)
    has = np.zeros((len(order), len(used)), dtype=np.float32)
    np.put_along_axis(has, place.reshape(order.shape), 1, axis=1)
    earlier = has[:, used < pivot]
    found = (has @ has.T >= SHARED) & (earlier @ earlier.T == 0)
    if tile.min() != tile.max():
        found &= tile[:, None] != tile[None, :]
    np.fill_diagonal(found, False)
    found &= vectors @ vectors.T >= cosine
    group = np.arange(len(order))
    join_groups(group, *np.nonzero(np.triu(found)))
    return found @ copies, group


def vector_links(distinct: DataFrame, cosine: float = COSINE) -> tuple[DataFrame, DataFrame]:
    """Links between distinct vectors: how many other rows each is linked to, and links enough to connect the components.

    ``distinct`` has ``vec, label, embedding, copies``. Every vector enters the inverted lists of its nearest
    pivots, by label and number of dimensions. A long list is dealt into tiles, and each pair of tiles is a block of
    its own. A block reports sums and fewer links than it has vectors, never its pairs.
    """
    pivots = sample_pivots(distinct)

    @F.pandas_udf("array<int>")
    def nearest(embeddings: pd.Series) -> pd.Series:
        sizes = embeddings.map(len)
        parts = [
            pd.Series(list(pivot_order(_unit(same), pivots).astype(np.int32)), index=same.index)
            for _, same in embeddings.groupby(sizes)
        ]
        return pd.concat(parts).reindex(embeddings.index)

    listed = checkpoint(distinct.withColumn("order", nearest("embedding")), "pivot-orders")
    lists = listed.withColumn("pivot", F.explode("order")).withColumn("size", F.size("embedding"))
    key = ["label", "size", "pivot"]
    tiles = lists.groupBy(*key).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("rows"))
    tiles = checkpoint(tiles, "pivot-tiles")
    # Each vector is copied to all tiles of its list, so the copies are what calls share out.
    copied = tiles.agg(F.coalesce(F.sum(F.col("rows") * F.col("tiles")), F.lit(0))).first()[0]
    blocks = (
        lists.join(tiles.drop("rows"), key)
        .withColumn("tile", F.pmod(F.xxhash64("vec"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("block", F.xxhash64(*key, F.least("tile", "other"), F.greatest("tile", "other")))
    )
    calls = 1 + copied // ROWS_PER_CALL

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, block in rows.groupby("block"):
            if len(block) < 2:
                continue
            block = block.sort_values("vec")
            partners, group = link_block(
                block["pivot"].iloc[0], block["tile"].to_numpy(), np.stack(block["order"].to_numpy()),
                _unit(block["embedding"]), block["copies"].to_numpy(), cosine,
            )
            vec = block["vec"].to_numpy()
            linked = partners > 0
            out.append(pd.DataFrame({"vec": vec[linked], "partners": partners[linked], "to": vec[group[linked]]}))
        return pd.concat(out) if out else pd.DataFrame({"vec": [], "partners": [], "to": []}, dtype=np.int64)

    found = blocks.groupBy(F.pmod("block", F.lit(calls)).alias("call")).applyInPandas(link, "vec long, partners long, to long")
    found = checkpoint(found, "pivot-links")
    return found.groupBy("vec").agg(F.sum("partners").alias("partners")), found.select(F.col("vec").alias("a"), F.col("to").alias("b"))


def near_duplicate_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``embeddings``.

    Vectors with the same label are linked from ``cosine`` on; the component is the smallest id reachable, and
    that vector is kept. Rows without label, vector or id, vectors of length zero and those
    with null or non-finite components have no links. Vectors of different dimensions aren't
    compared. Repeated rows are vectors of their own. Other columns aren't read.
    """
    rows = embeddings.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0), F.lit(False)
    )
    rows = rows.withColumn("usable", usable)
    same = ["label", "embedding"]
    distinct = rows.where("usable").groupBy(*same).agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies"))
    distinct = checkpoint(distinct, "vectors")
    partners, links = vector_links(distinct, cosine)
    components = connected_components(links).withColumnRenamed("node", "vec")
    result = (
        distinct.join(partners, "vec", "left")
        .join(components, "vec", "left")
        .select(*same, (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id"))
    )
    linked = rows.where("usable").join(result, same).select("vec_id", "n_links", "component_id")
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The number of near-duplicates of each embedding, and its component."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))
