"""Scoring texts by a class-based bigram model."""

from __future__ import annotations

import zlib
from collections import Counter
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fabyield.llm.tables import in_fold, in_slices, read_table
from fabyield.session import checkpoint, discard

FOLDS, HELD_OUT = 7, 2
END = b""  # the token behind a text's last word
CLASSES = 64
SWEEPS = 8
# Exchange moves the most frequent words, whose pairs are all counted, until each is in its best class. The words after
# them then take the class that their own neighbours make likeliest. Rarer and new words share types by their endings.
# All statistics for clustering so have a fixed size.
EXCHANGED = 2048
TYPES, ENDING_TYPES, ENDING_BYTES = 1 << 15, 4096, 3
OWN_TYPES = TYPES - ENDING_TYPES
UNKNOWN = -1  # the class of types that have none yet
# Words whose counts every task holds; the counts of all others are joined.
COMMON_WORDS = 1 << 17
TYPES_PER_ROW = 256
PRIOR = 5.0


def tokens(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text between ASCII white space, with A-Z in lower case, and the end."""
    return [*(text or b"").lower().split(), END]


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch.column("text").cast(pa.large_binary()).to_pylist()


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in all texts, added up in each batch before the shuffle."""

    def run(batches):
        for batch in batches:
            counts = Counter(chain.from_iterable(map(tokens, _texts(batch))))
            yield pa.record_batch([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.select(F.col("text").cast("string")).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The counts of common words, in order of frequency after ``END``, and totals over all words."""

    common: dict[bytes, tuple[int, int]]
    total: int
    distinct: int
    discount: float

    @classmethod
    def of(cls, counts: DataFrame) -> Vocabulary:
        total, distinct, once, twice = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
        ).first()
        # The lowest count that few enough words reach, so that only those are collected.
        reached = F.sum("words").over(Window.orderBy(F.desc("n")))
        by_count = counts.groupBy("n").agg(F.count("*").alias("words")).withColumn("reached", reached)
        least = by_count.where(F.col("reached") <= COMMON_WORDS).agg(F.min("n")).first()[0] or total + 1
        top = [(bytes(r["word"]), r["n"]) for r in counts.where((F.col("n") >= least) | (F.col("word") == END)).collect()]
        top.sort(key=lambda r: (r[0] != END, -r[1], r[0]))
        common = {word: (n, i if i < OWN_TYPES else _ending(word)) for i, (word, n) in enumerate(top)}
        return cls(common, total, distinct, min(0.95, max(0.05, once / max(1, once + 2 * twice))))

    def type_of(self, word: bytes) -> int:
        return self.common[word][1] if word in self.common else _ending(word)


def _ending(word: bytes) -> int:
    return OWN_TYPES + zlib.crc32(word[-ENDING_BYTES:]) % ENDING_TYPES if word else 0


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Each text as types, with the sums over its common words, and its rare words with their numbers.

    ``row`` numbers the rows; it holds once the result is written.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches):
        known = shared.value
        common = {w: (t, np.log10(n + 1), np.log10(n - known.discount)) for w, (n, t) in known.common.items()}
        row = TaskContext.get().partitionId() << 33
        for batch in in_slices(batches):
            rows = []
            for text in _texts(batch):
                words = tokens(text)
                found = [common.get(w) for w in words]
                rare = Counter(w for w, f in zip(words, found) if f is None)
                types = np.array([f[0] if f else _ending(w) for w, f in zip(words, found)], dtype=np.uint16)
                held = [f for f in found if f]
                rows.append(
                    {
                        "row": row,
                        "types": types.tobytes(),
                        "n_tokens": len(words),
                        "n_common": len(held),
                        "base": float(sum(f[1] for f in held)),
                        "own": float(sum(f[2] for f in held)),
                        "rare": [{"word": w, "type": _ending(w), "n": n} for w, n in rare.items()],
                    }
                )
                row += 1
            columns = pa.RecordBatch.from_pylist(rows, schema=kinds)
            yield pa.record_batch(
                [batch.column("doc_id"), batch.column("held_out"), *columns.columns], ["doc_id", "held_out", *kinds.names]
            )

    kinds = pa.schema(
        [
            ("row", pa.int64()), ("types", pa.binary()), ("n_tokens", pa.int64()), ("n_common", pa.int64()), ("base", pa.float64()),
            ("own", pa.float64()), ("rare", pa.list_(pa.struct([("word", pa.binary()), ("type", pa.int32()), ("n", pa.int64())]))),
        ]
    )
    return docs.select("doc_id", "held_out", F.col("text").cast("string")).mapInArrow(
        run,
        "doc_id long, held_out boolean, row long, types binary, n_tokens long, n_common long, base double, own double,"
        " rare array<struct<word binary, type int, n long>>",
    )


def _sequence(batch: pa.RecordBatch) -> np.ndarray:
    """The types of all texts in a row. Each text ends with the end token, which also stands before the next one."""
    return np.frombuffer(b"".join([b"\0\0", *batch.column("types").to_pylist()]), dtype=np.uint16).astype(np.int64)


def frequent_pairs(encoded: DataFrame) -> np.ndarray:
    """Rows (type, next type, count) of all pairs of the ``EXCHANGED`` most frequent types; at most the square of their number."""

    def count(batches):
        sums = np.zeros(EXCHANGED**2, dtype=np.int64)
        for batch in batches:
            types = _sequence(batch)
            both = (types[:-1] < EXCHANGED) & (types[1:] < EXCHANGED)
            sums += np.bincount(types[:-1][both] * EXCHANGED + types[1:][both], minlength=EXCHANGED**2)
        seen = np.flatnonzero(sums)
        yield pa.record_batch([pa.array(seen.astype(np.int32)), pa.array(sums[seen])], ["pair", "n"])

    found = encoded.select("types").mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair, n = (found.column(c).to_numpy().astype(np.int64) for c in ("pair", "n"))
    return np.column_stack([pair // EXCHANGED, pair % EXCHANGED, n])


def neighbours(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """For each type, how often each class stands before it and after it: an array (2, ``TYPES``, ``CLASSES``).

    Types without a class don't count as neighbours. The result's size doesn't depend on the corpus. Tasks send their sums in rows of ``TYPES_PER_ROW`` types, which are added up by key.
    """

    def count(batches):
        sums = np.zeros((2, TYPES * CLASSES), dtype=np.int32)
        for batch in batches:
            # Each text ends with the end token, which also stands before the next one.
            types = _sequence(batch)
            of = classes[types]
            for side, near, far in ((0, types[1:], of[:-1]), (1, types[:-1], of[1:])):
                known = far != UNKNOWN
                sums[side] += np.bincount(near[known] * CLASSES + far[known], minlength=TYPES * CLASSES).astype(np.int32)
        parts = sums.reshape(2, -1, TYPES_PER_ROW * CLASSES).transpose(1, 0, 2)
        yield pa.record_batch([pa.array(range(len(parts)), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], ["part", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(s, dtype=np.int32 if len(s) == small else np.int64).astype(np.int64) for s in rows["sums"])
        return pd.DataFrame({"part": rows["part"].iloc[:1], "sums": [total.tobytes()]})

    small = 4 * 2 * TYPES_PER_ROW * CLASSES  # bytes of one task's sums; those of many are twice as wide
    found = encoded.select("types").mapInArrow(count, "part int, sums binary")
    while_many = found.withColumn("task", F.spark_partition_id() % 16).groupBy("part", "task").applyInPandas(add, "part int, sums binary")
    rows = while_many.groupBy("part").applyInPandas(add, "part int, sums binary").collect()
    out = np.zeros((TYPES // TYPES_PER_ROW, 2, TYPES_PER_ROW, CLASSES), dtype=np.int64)
    for r in rows:
        out[r["part"]] = np.frombuffer(r["sums"], dtype=np.int64).reshape(2, TYPES_PER_ROW, CLASSES)
    return out.transpose(1, 0, 2, 3).reshape(2, TYPES, CLASSES)


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def likelihood(classes: np.ndarray, pairs: np.ndarray) -> float:
    """The part of the log-likelihood of pairs of words that depends on their classes."""
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (classes[pairs[:, 0]], classes[pairs[:, 1]]), pairs[:, 2])
    return float(_xlogx(table).sum() - _xlogx(table.sum(axis=0)).sum() - _xlogx(table.sum(axis=1)).sum())


def exchange(classes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """One sweep: each word in turn moves to the class that makes the corpus likeliest, given where all others are now.

    ``pairs`` has rows (word, next word, count). A move changes the row, the
    column and the sums of the classes that a word leaves and joins, so the
    likelihood is never lower afterwards. Word 0, the end, has class 0 for itself.
    """
    classes = classes.copy()
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table, (classes[pairs[:, 0]], classes[pairs[:, 1]]), pairs[:, 2])
    others = pairs[pairs[:, 0] != pairs[:, 1]]
    twice = dict(pairs[pairs[:, 0] == pairs[:, 1]][:, [0, 2]].tolist())
    sides = []
    for own, other in ((0, 1), (1, 0)):
        rows = others[np.argsort(others[:, own], kind="stable")]
        sides.append((rows[:, other], rows[:, 2], np.searchsorted(rows[:, own], np.arange(len(classes) + 1))))
    for word in range(1, len(classes)):
        after, before = (
            np.bincount(classes[far[at[word] : at[word + 1]]], n[at[word] : at[word + 1]], CLASSES) for far, n, at in sides
        )
        same, old = twice.get(word, 0), classes[word]
        table[old] -= after
        table[:, old] -= before
        table[old, old] -= same
        rows, columns, cell = table.sum(axis=1), table.sum(axis=0), np.diag(table)
        gain = (
            (_xlogx(table + after) - _xlogx(table)).sum(axis=1)
            + (_xlogx(table.T + before) - _xlogx(table.T)).sum(axis=1)
            + _xlogx(cell + after + before + same) - _xlogx(cell + after) - _xlogx(cell + before) + _xlogx(cell)
            - _xlogx(rows + after.sum() + same) + _xlogx(rows)
            - _xlogx(columns + before.sum() + same) + _xlogx(columns)
        )
        gain[0] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= gain[old] + 1e-9 * abs(gain[old]):
            best = old
        classes[word] = best
        table[best] += after
        table[:, best] += before
        table[best, best] += same
    return classes


def likeliest(classes: np.ndarray, before: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The classes, with each type that has none in the class that makes it likeliest between its neighbours."""
    known = classes != UNKNOWN
    table = np.zeros((CLASSES, CLASSES))
    np.add.at(table.T, classes[known], before[known])
    size = table.sum(axis=0) + 1
    share = size / size.sum()
    step = np.log((table + PRIOR * share) / (table.sum(axis=1, keepdims=True) + PRIOR))
    scores = before @ (step - np.log(size)) + after @ step.T
    scores[:, 0] = -np.inf
    return np.where(known, classes, scores.argmax(axis=1))


@dataclass
class ClassModel:
    """``P(word | text before it) = P(class | class before) * P(word | class)``, in log10.

    Transitions are mixed with the classes' own shares. In a class, each word's
    count is discounted, and the rest goes to the event of a word that training doesn't have.
    """

    classes: np.ndarray
    step: np.ndarray  # from class to class, less the log of the size of the second
    new_word: np.ndarray  # for each type, before division by its class's size

    @classmethod
    def of(cls, classes: np.ndarray, before: np.ndarray, words: np.ndarray, discount: float) -> ClassModel:
        pairs = np.zeros((CLASSES, CLASSES))
        np.add.at(pairs.T, classes, before)
        size, distinct = pairs.sum(axis=0), np.bincount(classes, weights=words, minlength=CLASSES)
        share = (size + 1) / (size + 1).sum()
        step = (pairs + PRIOR * share) / (pairs.sum(axis=1, keepdims=True) + PRIOR)
        return cls(classes, np.log10(step) - np.log10(size + 1), np.log10(discount * distinct + 1)[classes])

    def path(self, types: bytes) -> float:
        of = self.classes[np.frombuffer(b"\0\0" + types, dtype=np.uint16)]
        return float(self.step[of[:-1], of[1:]].sum())


def fit(encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary) -> ClassModel:
    """Cluster the frequent words by exchange and the other types by their neighbours, from counts over the whole corpus."""
    classes = np.full(TYPES, UNKNOWN)
    classes[:EXCHANGED] = np.arange(EXCHANGED) % (CLASSES - 1) + 1
    classes[0] = 0
    pairs = frequent_pairs(encoded)
    for _ in range(SWEEPS):
        classes[:EXCHANGED] = exchange(classes[:EXCHANGED], pairs)
    classes = likeliest(classes, *neighbours(encoded, classes))
    shared = counts.sparkSession.sparkContext.broadcast(vocabulary)

    def by_type(batches):
        sums = np.zeros(TYPES, dtype=np.int64)
        for batch in batches:
            sums += np.bincount([shared.value.type_of(w) for w in batch.column("word").to_pylist()], minlength=TYPES)
        yield pa.record_batch([pa.array(np.arange(TYPES, dtype=np.int32)), pa.array(sums)], ["type", "words"])

    words = np.zeros(TYPES)
    for r in counts.select("word").mapInArrow(by_type, "type int, words long").groupBy("type").agg(F.sum("words").alias("words")).collect():
        words[r["type"]] = r["words"]
    return ClassModel.of(classes, neighbours(encoded, classes)[0], words, vocabulary.discount)


def score(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model learned from those that aren't ``held_out``.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity``. ``score`` is the log10
    probability of a text's words and its end; ``base_score`` that of single words with one added to each
    count. Both treat any word that training doesn't have as one event. A null text counts as empty: just the end. Repeated rows
    each count and keep their row. Other columns aren't read.
    """
    counts = checkpoint(count_words(docs.where("NOT held_out")), "word-counts")
    vocabulary = Vocabulary.of(counts)
    encoded = checkpoint(encode(docs, vocabulary), "typed-texts")
    model = fit(encoded.where("NOT held_out"), counts, vocabulary)
    spark = docs.sparkSession
    new_word = spark.createDataFrame([(t, float(x)) for t, x in enumerate(model.new_word)], "type int, new_word double")
    rare = encoded.select("row", F.inline("rare")).withColumnRenamed("n", "times")
    rare = (
        rare.join(counts, "word", "left")
        .join(F.broadcast(new_word), "type")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
            F.sum(F.col("times") * F.coalesce(F.log10(F.col("n") - vocabulary.discount), "new_word")).alias("rare_own"),
        )
    )
    shared = spark.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            paths = [shared.value.path(t) for t in batch.column("types").to_pylist()]
            yield pa.record_batch([batch.column("row"), pa.array(paths, pa.float64())], ["row", "path"])

    paths = encoded.select("row", "types").mapInArrow(run, "row long, path double")
    none = F.lit(0)
    whole = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return (
        encoded.drop("types", "rare")
        .join(paths, "row")
        .join(rare, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_common") + F.coalesce("rare_known", none)).alias("n_known"),
            F.lit(vocabulary.total).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * whole).alias("base_score"),
            (F.col("path") + F.col("own") + F.coalesce("rare_own", none)).alias("score"),
        )
        .withColumn("perplexity", F.pow(F.lit(10.0), F.least(-F.col("score") / F.col("n_tokens"), F.lit(300.0))))
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """The likelihood of every document under a class bigram model learned from six sevenths of them."""
    return score(read_table(spark, folder, "documents").select("doc_id", "text", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out")))
