"""Placing documents on shards through a lookup table that few documents leave when the shards change."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.tables import read_table

# A prime well over a hundred times the usual number of shards keeps them within a percent of each other.
SLOTS = 65_537
SHARDS = tuple(f"shard-{i:03d}" for i in range(64))


def fill_slots(shards: list[str], slots: int = SLOTS) -> np.ndarray:
    """For each slot of the table, the index of the shard that owns it.

    ``slots`` is a prime, so each shard's start and stride, both hashed from its
    name, visit every slot: that is its order of preference. The shards take
    turns, each claiming its next free choice, until the table is full. Names
    count once and their order doesn't matter.
    """
    if slots < 2 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: the table needs a prime size")
    names = sorted(set(shards))
    if not 0 < len(names) <= slots:
        raise ValueError(f"{len(names)} shards don't fit a table of {slots} slots")
    start = [xxhash.xxh64_intdigest(name, 1) % slots for name in names]
    stride = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in names]
    owner = np.full(slots, -1, dtype=np.int32)
    for claim in range(slots):
        shard = claim % len(names)
        while owner[start[shard]] >= 0:
            start[shard] = (start[shard] + stride[shard]) % slots
        owner[start[shard]] = shard
    return owner


def place(docs: DataFrame, shards: list[str] = SHARDS, slots: int = SLOTS) -> DataFrame:
    """``(doc_id, slot, shard)`` for every row of ``docs``.

    A document's slot is a hash of its id, so repeated rows stay together and
    a later run places it alike; rows without an id go by their text, so that
    they don't pile up on one shard. The broadcast table has ``slots`` rows,
    whatever the size of the corpus. Adding or removing a shard moves about one
    shard's share of the documents. Other columns aren't read.
    """
    spark = docs.sparkSession
    names = sorted(set(shards))
    table = spark.createDataFrame(
        [(slot, names[shard]) for slot, shard in enumerate(fill_slots(names, slots).tolist())], "slot long, shard string"
    )
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    return docs.select("doc_id", F.pmod(key, F.lit(slots)).alias("slot")).join(F.broadcast(table), "slot").select("doc_id", "slot", "shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 64."""
    return place(read_table(spark, folder, "documents"))
