"""How filters interact: what each removes after others, in every order in which they can be applied."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import permutations
from string import ascii_uppercase

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.llm.tables import in_slices, read_table
from fabyield.session import checkpoint

# Rows whose posting lists are merged together: one range of row numbers.
RANGE_BITS = 16

MIN_WORDS = 200
MIN_DISTINCT_PCT = 50
MAX_CAPITALS_PCT = 3
SYMBOLS = b"#$%&*|"


def found(ids: np.ndarray, among: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted list ``among``. Each search goes on from where the last one ended."""
    if not len(among):
        return np.zeros(len(ids), bool)
    at = np.searchsorted(among, ids)
    return among[np.minimum(at, len(among) - 1)] == ids


def difference(ids: np.ndarray, without: np.ndarray) -> np.ndarray:
    """The sorted ids that are not in ``without``; the shorter list is searched for in the longer one."""
    if len(ids) <= len(without):
        return ids[~found(ids, without)]
    return np.delete(ids, np.searchsorted(ids, without[found(without, ids)]))


def union(*lists: np.ndarray) -> np.ndarray:
    """The ids of any number of sorted lists, each once: what the longest lacks is searched for in it and put in its place."""

    def add(ids: np.ndarray, more: np.ndarray) -> np.ndarray:
        new = more[~found(more, ids)]
        return np.insert(ids, np.searchsorted(ids, new), new)

    return reduce(add, sorted(lists, key=len, reverse=True))


def removals(fails: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each set of filters already applied (as bits) and each further filter: the ids that it removes, and all removed so far."""
    gone = {0: fails[0][:0]}
    for before in range(1 << len(fails)):
        if before:
            last = before.bit_length() - 1
            gone[before] = union(gone[before ^ 1 << last], fails[last])
        for k, ids in enumerate(fails):
            if not before >> k & 1:
                removed = difference(ids, gone[before])
                yield before, k, removed, gone[before]


def interactions(rows: DataFrame, filters: tuple[str, ...], marks: tuple[str, ...]) -> DataFrame:
    """What every filter removes at its place in every order of the filters, within each part.

    ``rows`` has a distinct number ``row``, a string ``part``, and a boolean
    column for each filter (true: it removes the row) and each mark. Null
    counts as false, and as a part it is the empty string.

    Returns for each part, ``filter_order`` (the filters' names joined) and
    ``step``: rows ``kept`` after the step, ``removed`` by it, ``redundant`` (its
    filter would remove them, but an earlier one did), ``unique_fails`` (no other
    filter removes them), ``shapley`` (what the filter removes, summed over all
    orders), and for each mark ``<mark>_lost``, the marked rows among the removed.

    Each part's rows are split into ranges of row numbers. In a range, every
    filter has a sorted list of the rows that fail it, and sizes of unions and
    differences of these lists are summed over the ranges. So a part of any
    size is spread over many tasks, and only sums are put in order.
    """
    flags = [*filters, *marks]
    bits = reduce(lambda a, b: a.bitwiseOR(b), (F.when(F.col(f"`{c}`"), 1 << i).otherwise(0) for i, c in enumerate(flags)))
    coded = rows.select(F.coalesce("part", F.lit("")).alias("part"), F.shiftright("row", RANGE_BITS).alias("range"), "row", bits.alias("flags"))
    counts = ["kept", "removed", *(f"{m}_lost" for m in marks)]

    def sizes(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        ids, flags = rows.sort_values("row")[["row", "flags"]].to_numpy().T
        lists = [ids[flags >> i & 1 == 1] for i in range(len(filters) + len(marks))]
        fails, marked = lists[: len(filters)], lists[len(filters) :]
        found_sizes = [
            (key[0], before, k, len(ids) - len(gone) - len(removed), len(removed), *(int(found(removed, m).sum()) for m in marked))
            for before, k, removed, gone in removals(fails)
        ]
        return pd.DataFrame(found_sizes, columns=["part", "before", "filter", *counts])

    schema = ", ".join(["part string, before int, filter int", *(f"`{c}` long" for c in counts)])
    summed = coded.groupBy("part", "range").applyInPandas(sizes, schema).groupBy("part", "before", "filter")
    summed = summed.agg(*(F.sum(f"`{c}`").alias(c) for c in counts))

    orders = [
        ("".join(filters[k] for k in order), step + 1, sum(1 << k for k in order[:step]), order[step], step + 1 == len(order))
        for order in permutations(range(len(filters)))
        for step in range(len(filters))
    ]
    orders = rows.sparkSession.createDataFrame(orders, "filter_order string, step int, before int, filter int, last boolean")
    same = Window.partitionBy("part", "filter")
    return (
        summed.join(orders, ["before", "filter"])
        .withColumn("redundant", F.max(F.when(F.col("step") == 1, F.col("removed"))).over(same) - F.col("removed"))
        .withColumn("unique_fails", F.max(F.when(F.col("last"), F.col("removed"))).over(same))
        .withColumn("shapley", F.sum("removed").over(same))
        .select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *(f"`{m}_lost`" for m in marks), "shapley")
    )


def text_checks(text: str) -> tuple[bool, bool, bool, bool]:
    """Whether a text is short, repeats its words, shouts, or holds symbols of markup."""
    data = text.encode()
    words = data.split()  # at ASCII white space
    capitals = len(data) - len(data.translate(None, ascii_uppercase.encode()))
    return (
        len(words) < MIN_WORDS,
        100 * len(set(words)) < MIN_DISTINCT_PCT * len(words),
        100 * capitals > MAX_CAPITALS_PCT * len(text),
        len(data.translate(None, SYMBOLS)) < len(data),
    )


def checked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each document: a number ``row``, its language as ``part``, the filters A to E that it fails, ``good`` and ``toxic``.

    A: under 200 words; B: under half of its words are distinct; C: over 3 % of
    its characters are capitals; D: it holds one of ``#$%&*|``; E: a document
    with a smaller id has the same text. A null text is empty. A document
    without an id is never a copy and has no label; repeated rows count each.
    Other columns aren't read.
    """

    def run(batches):
        row = TaskContext.get().partitionId() << 33
        for batch in in_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            checks = [pa.array(x, pa.bool_()) for x in zip(*map(text_checks, texts))]
            same = pa.array([blake2b(text.encode(), digest_size=16).digest() for text in texts], pa.binary())
            numbers = pa.array(np.arange(row, row + len(texts)), pa.int64())
            row += len(texts)
            yield pa.record_batch([batch.column("doc_id"), numbers, batch.column("part"), *checks, same], ["doc_id", "row", "part", *"ABCD", "same"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string").alias("part"), F.col("text").cast("string"))
    schema = "doc_id long, row long, part string, A boolean, B boolean, C boolean, D boolean, same binary"
    rows = checkpoint(texts.mapInArrow(run, schema), "text-checks")
    firsts = rows.groupBy("same").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    found_rows = rows.join(firsts, "same", "left").withColumn("E", F.col("doc_id") > F.col("first"))
    return found_rows.join(known, "doc_id", "left").select("row", "part", *"ABCDE", "good", "toxic")


def document_filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """How five text filters interact in each language, in all 120 orders, with what they cost in good and toxic texts."""
    rows = checked(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return interactions(rows, tuple("ABCDE"), ("good", "toxic"))
