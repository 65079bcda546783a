"""A text quality classifier on learned vectors of hashed words and character n-grams."""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm.tables import in_fold, read_table, unused

BUCKETS = 1 << 14
NGRAMS = (2, 3, 4)
DIMENSIONS = 16
REPEATED = 0
# The labelled documents that the classifier is fitted on, at most. More of them
# hardly change a model of this size; scoring always covers all documents.
TRAINING_ROWS = 6_000
STEPS, BATCH, RATE, DECAY = 800, 64, 2.0, 1e-5
THRESHOLD = 0.3
FOLDS, HELD_OUT = 5, 0


def features(text: bytes) -> np.ndarray:
    """The buckets of a text's words and of its character n-grams, in bytes and over word ends, repeats included.

    A word that follows itself is hashed as ``REPEATED``, whatever the word, so
    that stuttering texts have a feature in common.
    """
    words = np.fromiter(map(zlib.crc32, text.split()), np.uint32)
    words[1:][words[1:] == words[:-1]] = REPEATED
    data = np.frombuffer(text, dtype=np.uint8).astype(np.uint32)
    parts = [words]
    for n in NGRAMS:
        if len(data) >= n:
            gram = np.full(len(data) - n + 1, n, dtype=np.uint32)
            for i in range(n):
                gram = gram * np.uint32(0x01000193) + data[i : len(data) - n + 1 + i]
            parts.append(gram * np.uint32(0x9E3779B1))
    # The upper bits of the products depend on all bytes, the lower ones on few.
    return np.concatenate(parts) >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass
class QualityModel:
    """One number for each bucket and a bias: the document's logit is the mean over its features, plus the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: bytes) -> float:
        found = features(text)
        logit = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))


def fit(texts: list[bytes], labels: np.ndarray, seed: int = 3) -> QualityModel:
    """Learn a vector for each bucket and an output layer by stochastic gradient descent.

    A document is the mean of its features' vectors, and a softmax over two
    outputs gives its class. Both layers are linear up to the softmax, so the
    fitted model folds them into one weight for each bucket.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (BUCKETS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    output = rng.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, dtype=np.float32)
    bags = []
    for text in texts:
        bucket, count = np.unique(features(text), return_counts=True)
        bags.append((bucket, (count / max(1, count.sum())).astype(np.float32)))
    order = np.empty(0, dtype=np.int64)
    for done in range(STEPS):
        if len(order) < BATCH:
            order = np.concatenate([order, rng.permutation(len(texts))])
        rows, order = order[:BATCH], order[BATCH:]
        share = np.zeros((len(rows), BUCKETS), dtype=np.float32)
        for i, r in enumerate(rows):
            share[i, bags[r][0]] = bags[r][1]
        hidden = share @ vectors
        logits = hidden @ output + bias
        logits -= logits.max(axis=1, keepdims=True)
        error = np.exp(logits)
        error /= error.sum(axis=1, keepdims=True)
        error[np.arange(len(rows)), labels[rows]] -= 1
        rate = RATE * (1 - done / STEPS)
        step = share.T @ (error @ output.T)
        output -= rate / len(rows) * (hidden.T @ error)
        bias -= rate / len(rows) * error.sum(axis=0)
        vectors -= rate * (step + DECAY * vectors)
    return QualityModel(vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on at most ``rows`` labelled documents outside the held-out fold, those with the smallest hashed ids.

    Without any labelled text the model scores every document 0.5. An id
    that is labelled twice counts with its higher label.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~in_fold("doc_id", FOLDS, HELD_OUT))
    sample = (
        known.groupBy("doc_id").agg(F.max("quality").alias("_quality")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    )
    found = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
    found = sorted((r["doc_id"], r["text"], r["_quality"]) for r in found.dropDuplicates(["doc_id"]).collect())
    if not found:
        return QualityModel(np.zeros(BUCKETS, dtype=np.float32), 0.0)
    return fit([text.encode() for _, text, _ in found], np.array([q for _, _, q in found], dtype=np.int64))


def score(docs: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``, the probability of good quality, from the text alone; null texts count as empty.

    An existing column of that name is replaced.
    """

    def run(batches):
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            scores = pa.array([model.score(t.as_py() or b"") for t in texts], pa.float64())
            kept = [i for i, other in enumerate(batch.schema.names) if other != name]
            yield pa.record_batch(
                [*(batch.column(i) for i in kept), scores], [*(batch.schema.names[i] for i in kept), name]
            )

    schema = docs.drop(name).schema.add(name, "double")
    return docs.mapInArrow(run, schema)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score ``threshold`` or more, with all their columns as they were.

    Null and empty texts are scored as empty ones, repeated rows each by themselves. An empty table stays empty.
    """
    name = unused(docs, "quality_score")
    scored = score(docs, fit_on_labels(docs, labels), name)
    return scored.where(F.col(name) >= threshold).select(*(F.col(f"`{c}`") for c in docs.columns))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it was held out from learning."""
    docs = read_table(spark, folder, "documents")
    model = fit_on_labels(docs, read_table(spark, folder, "labels"))
    return score(docs.select("doc_id", "text"), model).select(
        "doc_id",
        in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
