"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.components import connected_components
from fabyield.llm.local_links import join_groups
from fabyield.llm.tables import read_table, unused
from fabyield.session import checkpoint

HASH_SEED = 42
# Distinct fingerprints that one tile of a block holds, and block rows that one
# task call compares; larger blocks are dealt over several tiles.
TILE = 4096
ROWS_PER_CALL = 1 << 16

# For each byte, its eight bits as eight byte-wide counters.
_SPREAD = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").view(np.uint64).ravel()


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a UTF-8 text, as an unsigned integer.

    Letters A-Z count as lower case and words end at ASCII white space. Every
    shingle of ``shingle_words`` words, repeats included, votes with its XXH64;
    a bit is set when over half of them have it. A shorter text is one shingle,
    and a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, HASH_SEED) for s in shingles], dtype=np.uint64)
    # Byte-wide counters hold up to 255 votes, so sum that many at a time.
    votes = np.add.reduceat(_SPREAD[hashes.view(np.uint8).reshape(-1, 8)], np.arange(0, len(hashes), 255), axis=0)
    counts = votes.view(np.uint8).reshape(len(votes), 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view(np.uint64)[0])


def _version():
    """A number that tells texts of one id apart, and rows without an id from those with id 0."""
    return F.xxhash64(F.col("doc_id").isNull(), F.col("text").cast("string"))


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``(doc_id, version, bits)``: each text's SimHash as a signed 64-bit number; a null text counts as empty."""

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            bits = np.fromiter((simhash(t.as_py() or b"", shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([batch.column("doc_id"), batch.column("version"), pa.array(bits.view(np.int64))], ["doc_id", "version", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), _version().alias("version"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, version long, bits long")


def block_masks(max_distance: int, blocks: int) -> list[int]:
    """Masks that each keep ``blocks - max_distance`` of the blocks of a fingerprint.

    Two fingerprints with at most ``max_distance`` different bits differ in at
    most as many blocks, so they agree under one of the masks at least.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    block = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(block, blocks - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def close_links(distinct: DataFrame, max_distance: int = 3, blocks: int | None = None) -> DataFrame:
    """Links ``(a, b)`` that join all fingerprints within ``max_distance`` bits into the right components.

    ``distinct`` holds one row ``(bits, doc)`` for each fingerprint. Fingerprints meet under every block mask where
    another one agrees with them, and the Hamming distance of those that meet is
    measured. A block reports only the links needed to connect its members, so
    a block of n fingerprints yields fewer than n links. A block with more than
    ``TILE`` members is dealt into tiles, and each pair of tiles is compared as
    a task of its own, so nothing is left out and no task grows with a block.
    """
    masks = block_masks(max_distance, blocks or 2 * max_distance or 1)
    keys = distinct.select(
        "bits",
        "doc",
        F.explode(F.array(*(F.struct(F.lit(i).alias("mask"), F.col("bits").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(masks)))).alias("at"),
    ).select("bits", "doc", "at.mask", "at.key")
    shared = keys.groupBy("mask", "key").agg(F.count("*").alias("n")).where("n > 1")
    tiles = F.ceil(F.col("n") / TILE).cast("int")
    met = (
        keys.join(shared, ["mask", "key"])
        .withColumn("tiles", tiles)
        .withColumn("own", F.pmod(F.xxhash64("bits"), F.col("tiles")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .select("bits", "doc", F.xxhash64("mask", "key", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )
    met = checkpoint(met, "simhash-blocks")
    calls = 1 + met.count() // ROWS_PER_CALL

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["block", "doc"])
        block, bits, doc = (rows[c].to_numpy() for c in ("block", "bits", "doc"))
        group, near = np.arange(len(rows)), np.arange(len(rows))
        for step in range(1, len(rows)):
            near = near[near + step < len(rows)]
            near = near[block[near] == block[near + step]]
            if not len(near):
                break
            close = near[np.bitwise_count((bits[near] ^ bits[near + step]).view(np.uint64)) <= max_distance]
            join_groups(group, close, close + step)
        linked = np.flatnonzero(group != np.arange(len(rows)))
        return pd.DataFrame({"a": doc[linked], "b": doc[group[linked]]})

    return met.groupBy(F.pmod("block", F.lit(calls)).alias("call")).applyInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprint of every row, and ``(bits, group)`` for every distinct fingerprint: the smallest one reachable over links."""
    marked = checkpoint(fingerprints(docs, shingle_words), "simhash")
    # Equal fingerprints are one node, however many documents have them, with an id or without.
    distinct = marked.select("bits").distinct()
    links = close_links(distinct.withColumn("doc", F.col("bits")), max_distance)
    joined = connected_components(links).withColumnRenamed("node", "bits")
    return marked, distinct.join(joined, "bits", "left").select("bits", F.coalesce("component", "bits").alias("group"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``(doc_id, bits, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in ``max_distance`` bits
    at most; the component is the smallest ``doc_id`` reachable over links.
    Texts that are null, empty or without words share fingerprint 0. Repeated
    rows each keep their row. Rows without ``doc_id`` link others as any row does;
    a component of such rows alone is null. Other columns of ``docs`` aren't read.
    """
    marked, groups = _grouped(docs, shingle_words, max_distance)
    lowest = marked.groupBy("bits").agg(F.min("doc_id").alias("doc")).join(groups, "bits")
    component = lowest.groupBy("group").agg(F.min("doc").alias("component_id"))
    return marked.join(groups.join(component, "group"), "bits").select("doc_id", "bits", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_distance: int = 3) -> DataFrame:
    """``docs`` with one row of each component: the one with the smallest id, or any id before none.

    This holds for repeated rows, for different texts under one id and for rows without an id too.
    """
    marked, groups = _grouped(docs, shingle_words, max_distance)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.coalesce("doc_id", F.lit(0)).alias("id"), "version")
    first = marked.groupBy("bits").agg(F.min(place).alias("first")).join(groups, "bits").groupBy("group").agg(F.min("first").alias("first"))
    row_id, version = unused(docs, "row_id"), unused(docs, "version")
    kept = first.select(F.col("first.id").alias(row_id), F.col("first.version").alias(version))
    # Copies of a row go before the join, so that one that is repeated very often fills no task.
    rows = docs.withColumns({row_id: F.coalesce(F.col("doc_id").cast("long"), F.lit(0)), version: _version()})
    return rows.dropDuplicates([row_id, version]).join(kept, [row_id, version], "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's SimHash over three-word shingles, and its component at three bits."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
