"""Byte-pair encoding of texts by a public rank file, and its exact inverse."""

from __future__ import annotations

import base64
import os
from collections import defaultdict
from hashlib import sha256
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, BooleanType, IntegerType

from fabyield.llm.tables import in_slices, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's split pattern, with white space as Unicode defines it.
SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
# A worker forgets its encoded words when it has so many; they are encoded anew if they return.
WORDS_KEPT = 1 << 18
# Words up to this many bytes are merged side by side in an array, longer ones alone.
LONG_WORD = 48
NO_RANK = 1 << 31


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file: each piece of bytes and its rank, which is its id."""
    lines = open(path, "rb").read().split(b"\n") if os.path.exists(path) else [r[0].encode() for r in spark.read.text(path).collect()]
    return {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line)}


def fold(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of one word: its bytes, merged pair by pair, the lowest rank first and the leftmost of equals.

    Pairs wait in a heap, and each part knows its neighbours, so a word of n
    bytes takes n log n steps however long it is.
    """
    if word in ranks:
        return [ranks[word]]
    end = len(word)
    stop = list(range(1, end + 1))  # where the part that starts here ends; 0 once it is merged into another
    before = list(range(-1, end - 1))
    waiting = [(ranks[word[i : i + 2]], i, i + 2) for i in range(end - 1) if word[i : i + 2] in ranks]
    heapify(waiting)
    while waiting:
        _, start, until = heappop(waiting)
        middle = stop[start]
        # Skip a pair if one of its parts has changed since it was put in.
        if not middle or middle >= until or stop[middle] != until:
            continue
        stop[start], stop[middle] = until, 0
        if until < end:
            before[until] = start
            if (rank := ranks.get(word[start : stop[until]])) is not None:
                heappush(waiting, (rank, start, stop[until]))
        if (left := before[start]) >= 0 and (rank := ranks.get(word[left:until])) is not None:
            heappush(waiting, (rank, left, until))
    return [ranks[word[i:j]] for i, j in enumerate(stop) if j]


class BytePairs:
    """A vocabulary at work. A worker process keeps one over its tasks, with the distinct words that it has encoded."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces = dict(zip(ranks.values(), ranks))
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {
            (ranks[piece[:i]] << 32 | ranks[piece[i:]]): rank
            for piece, rank in ranks.items()
            for i in range(1, len(piece))
            if piece[:i] in ranks and piece[i:] in ranks
        }
        self.pairs = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)
        self.known: dict[str, bytes] = {}

    def rank_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids, which is also the id of both together; ``NO_RANK`` if the vocabulary lacks it."""
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NO_RANK)

    def fold_all(self, words: list[bytes]) -> list[bytes]:
        """What ``fold`` gives for words of one length, as 32-bit numbers, merging one pair in each word at a time."""
        parts = self.bytes[np.frombuffer(b"".join(words), np.uint8)].reshape(len(words), -1)
        ranks = self.rank_pairs(parts[:, :-1], parts[:, 1:])
        rows, found = np.arange(len(words)), [b""] * len(words)
        while len(rows):
            lowest = ranks.min(axis=1, initial=NO_RANK)
            done = lowest == NO_RANK
            size, ids = 4 * parts.shape[1], parts[done].astype(np.int32).tobytes()
            for i, row in enumerate(rows[done].tolist()):
                found[row] = ids[i * size : (i + 1) * size]
            rows, parts, ranks, lowest = rows[~done], parts[~done], ranks[~done], lowest[~done]
            if not len(rows):
                break
            here, at = np.arange(len(rows)), ranks.argmin(axis=1)
            parts[here, at] = lowest
            kept = np.ones(parts.shape, bool)
            kept[here, at + 1] = False
            parts = parts[kept].reshape(len(rows), -1)
            ranks = ranks[kept[:, 1:]].reshape(len(rows), -1)
            for first in (at - 1, at):  # the pairs on both sides of the merged one
                there = (first >= 0) & (first < ranks.shape[1])
                i, j = here[there], first[there]
                ranks[i, j] = self.rank_pairs(parts[i, j], parts[i, j + 1])
        return found

    def learn(self, words: set[str]) -> None:
        """Encode words that weren't met before."""
        by_size = defaultdict(list)
        for word in words:
            data = word.encode()
            if data in self.ranks:
                self.known[word] = self.ranks[data].to_bytes(4, "little")
            elif len(data) > LONG_WORD:
                self.known[word] = np.array(fold(data, self.ranks), np.int32).tobytes()
            else:
                by_size[len(data)].append((word, data))
        for same in by_size.values():
            self.known.update(zip((w for w, _ in same), self.fold_all([d for _, d in same])))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers; each distinct word is merged once and looked up after that."""
        split = [SPLIT.findall(text) for text in texts]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        self.learn(set().union(*split).difference(self.known))
        return [b"".join(map(self.known.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> bytes:
        """The pieces of the ids, 32-bit numbers, joined."""
        return b"".join(map(self.pieces.__getitem__, memoryview(ids).cast("i")))


def encode(docs: DataFrame, vocabulary: Broadcast[BytePairs]) -> DataFrame:
    """``docs`` with ``ids``, the token ids of ``text``, and ``exact``, whether they decode to the same bytes.

    A null text has no ids, as an empty one. The broadcast has the vocabulary's size, whatever the corpus.
    Special tokens' names are ordinary text. Existing columns ``ids`` and ``exact`` are replaced.
    """

    def run(batches):
        for batch in in_slices(batches):
            texts = _texts(batch)
            rows = vocabulary.value.encode(texts)
            exact = [vocabulary.value.decode(ids) == text.encode() for ids, text in zip(rows, texts)]
            offsets = np.cumsum([0, *map(len, rows)]) // 4
            ids = pa.LargeListArray.from_arrays(offsets, np.frombuffer(b"".join(rows), np.int32))
            yield _with(batch, {"ids": ids.cast(pa.list_(pa.int32())), "exact": pa.array(exact, pa.bool_())})

    schema = docs.drop("ids", "exact").schema.add("ids", ArrayType(IntegerType())).add("exact", BooleanType())
    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, vocabulary: Broadcast[BytePairs]) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that ``ids`` stand for, null where they are. An existing column ``decoded`` is replaced."""

    def run(batches):
        for batch in batches:
            ids = [None if x is None else np.array(x, np.int32).tobytes() for x in batch.column("ids").to_pylist()]
            texts = [None if x is None else vocabulary.value.decode(x) for x in ids]
            yield _with(batch, {"decoded": pa.array(texts, pa.binary())})

    return docs.mapInArrow(run, docs.drop("decoded").schema.add("decoded", BinaryType()))


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [text or "" for text in batch.column("text").to_pylist()]


def _with(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    columns = {name: batch.column(i) for i, name in enumerate(batch.schema.names) if name not in added} | added
    return pa.record_batch(list(columns.values()), list(columns))


def open_vocabulary(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast[BytePairs]:
    """The vocabulary in a folder of tokenizers, by default the one that ``TOKENIZER_DIR`` names, sent to all executors."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return spark.sparkContext.broadcast(BytePairs(read_ranks(spark, f"{folder}/{RANK_FILE}")))


def tokenized(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` in place of ``text``, whether they are ``exact``, and their number ``n_tokens``."""
    found = encode(docs, open_vocabulary(docs.sparkSession, tokenizer_dir))
    return found.withColumn("n_tokens", F.size("ids").cast("long")).drop("text")


def encoded_digests(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode every text and decode its ids again, keeping digests only.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``: the number of tokens, and SHA-256 of the ids as
    little-endian 32-bit numbers and of the decoded bytes.
    """
    vocabulary = open_vocabulary(docs.sparkSession, tokenizer_dir)

    def run(batches):
        for batch in in_slices(batches):
            rows = vocabulary.value.encode(_texts(batch))
            columns = [
                batch.column("doc_id"),
                pa.array([len(ids) // 4 for ids in rows], pa.int64()),
                pa.array([sha256(ids).hexdigest() for ids in rows], pa.string()),
                pa.array([sha256(vocabulary.value.decode(ids)).hexdigest() for ids in rows], pa.string()),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The digests of every document's token ids and of the bytes decoded from them."""
    return encoded_digests(read_table(spark, folder, "documents"))
