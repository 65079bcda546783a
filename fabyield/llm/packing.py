"""Packing tokenized documents into training sequences of one length."""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import islice
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fabyield.llm.tables import in_slices, read_table
from fabyield.session import checkpoint

VOCABULARY = "word_bpe_49k.json"
WINDOW = 2048
END = 1
# Windows that a partition keeps open at a time.
OPEN_WINDOWS = 32
# Left-over windows that one call merges.
WINDOWS_PER_CALL = 128
# A worker forgets half of its encoded words when it has so many; they are encoded anew if they return.
WORDS_KEPT = 1 << 19
TOKENS_AT_ONCE = 1 << 20
# Marks that are a token of their own behind a letter, at the end of a word.
MARKS = tuple(".,;:!?")

PIECES = "doc_id long, start long, length long, ids array<int>, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

# A stretch of one document's ids: document, ids before it, the ids, and the document's number of ids.
Piece = tuple[int | None, int, np.ndarray, int]


class WordIds:
    """A tokenizer that keeps the words it has encoded. Its words must end at a space, so that each can be encoded alone."""

    def __init__(self, tokenizer: Tokenizer):
        tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.tokenizer = tokenizer
        self.known: dict[str, bytes] = {}

    def __reduce__(self):
        return WordIds, (self.tokenizer,)

    def _learn(self, words: set[str]) -> None:
        new = list(words.difference(self.known))
        for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, np.int32).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as 32-bit numbers."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        split = [text.replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > WORDS_KEPT:  # words met first are met most
            self.known = dict(islice(self.known.items(), WORDS_KEPT // 2))
        new = set().union(*split).difference(self.known)
        marked = {word for word in new if word[-1:] in MARKS and word[-2:-1].isalpha()}
        self._learn(new.difference(marked).union(MARKS, (word[:-1] for word in marked)))
        self.known.update({word: self.known[word[:-1]] + self.known[word[-1]] for word in marked})
        return [b"".join(map(self.known.__getitem__, words)) for words in split]


def pack(documents: Iterable[tuple[int | None, np.ndarray]], size: int, limit: int) -> Iterator[tuple[list[Piece], bool]]:
    """Windows of ``size`` ids, each a list of pieces and whether it is full.

    Whole windows are cut off a document first. What remains goes into the open
    window with the least room that holds it, or else into a new one. With
    ``limit`` windows open, the fullest takes as much as it has room for and is
    emitted; the rest is placed in the same way. Windows that are still open at
    the end come last.
    """
    opened: list[tuple[int, int, list[Piece]]] = []  # room, order of opening, pieces
    count = 0
    for doc, ids in documents:
        total, start = len(ids), 0
        while total - start >= size:
            yield [(doc, start, ids[start : start + size], total)], True
            start += size
        while start < total:
            left = total - start
            at = bisect_left(opened, (left,))
            if at == len(opened) and len(opened) < limit:
                count += 1
                room, order, pieces = size, count, []
            else:
                room, order, pieces = opened.pop(at if at < len(opened) else 0)
            taken = min(room, left)
            pieces.append((doc, start, ids[start : start + taken], total))
            start += taken
            if taken == room:
                yield pieces, True
            else:
                insort(opened, (room - taken, order, pieces))
    for _, _, pieces in opened:
        yield pieces, False


def merge(pieces: Iterable[Piece], size: int) -> Iterator[list[Piece]]:
    """Left-over pieces, laid end to end and cut at ``size`` ids; the last ids fill sequences whose lengths are powers of two."""
    pieces = list(pieces)
    left = sum(len(ids) for _, _, ids, _ in pieces)
    room, sequence = min(size, 1 << left.bit_length() >> 1), []
    for doc, start, ids, total in pieces:
        while len(ids):
            sequence.append((doc, start, ids[:room], total))
            taken = len(sequence[-1][2])
            start, ids, room, left = start + taken, ids[taken:], room - taken, left - taken
            if not room:
                yield sequence
                room, sequence = min(size, 1 << left.bit_length() >> 1), []


def _rows(sequence: list[Piece], number: int) -> Iterator[tuple]:
    offset = 0
    for doc, start, ids, total in sequence:
        yield doc, start, ids, total, number, offset
        offset += len(ids)


def _batch(rows: list[tuple], more: dict[str, pa.Array]) -> pa.RecordBatch:
    doc, start, ids, total, number, offset = zip(*rows)
    lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, ids)]), pa.int32()), np.concatenate(ids))
    sums = [crc32(x.astype("<i4", copy=False)) for x in ids]
    numbers = {"doc_id": doc, "start": start, "length": list(map(len, ids)), "ids_crc32": sums, "doc_tokens": total, "sequence_id": number, "offset": offset}
    columns = {name: pa.array(x, pa.int64()) for name, x in numbers.items()} | {"ids": lists} | more
    names = [*(column.split()[0] for column in PIECES.split(", ")), *more]
    return pa.record_batch([columns[name] for name in names], names)


def packed(docs: DataFrame, vocabulary: str, size: int = WINDOW, limit: int = OPEN_WINDOWS, end: int = END) -> DataFrame:
    """The texts' token ids in sequences of ``size`` ids, with one row for each piece of a document.

    Returns ``doc_id, start, length, ids, ids_crc32, doc_tokens, sequence_id, offset``:
    the piece's place in its document and in its sequence, and its ids with
    their CRC-32 as little-endian 32-bit numbers. Each text is followed by the id
    ``end``, so a null or empty text still has one id. Every id lies in exactly
    one piece. Each partition packs its texts with ``limit`` windows open. Those
    left open at the end are dealt to calls of bounded size and merged there.
    A sequence is shorter than ``size`` only where its length is a power of two.

    Repeated rows are packed each by itself, and rows without ``doc_id`` keep
    null. Other columns aren't read. ``vocabulary`` is the path of a tokenizer
    whose words end at spaces; only its own size is broadcast.
    """
    spark = docs.sparkSession
    words = spark.sparkContext.broadcast(WordIds(Tokenizer.from_str(_read(spark, vocabulary))))

    def encoded(batches) -> Iterator[tuple[int | None, np.ndarray]]:
        last = np.array([end], np.int32).tobytes()
        for batch in in_slices(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            for doc, ids in zip(batch.column("doc_id").to_pylist(), words.value.encode(texts)):
                yield doc, np.frombuffer(ids + last, np.int32)

    def run(batches):
        first, rows, full, held = TaskContext.get().partitionId() << 32, [], [], 0
        for n, (pieces, whole) in enumerate(pack(encoded(batches), size, limit)):
            rows.extend(_rows(pieces, 2 * (first + n)))
            full.extend([whole] * len(pieces))
            held += size
            if held >= TOKENS_AT_ONCE:
                yield _batch(rows, {"whole": pa.array(full)})
                rows, full, held = [], [], 0
        if rows:
            yield _batch(rows, {"whole": pa.array(full)})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    windows = checkpoint(texts.mapInArrow(run, f"{PIECES}, whole boolean"), "packed")
    left = windows.where("NOT whole").drop("whole")
    calls = 1 + (left.agg(F.sum("length")).first()[0] or 0) // (WINDOWS_PER_CALL * size)

    def merged(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
        call = rows.column("call")[0].as_py()
        ids = [np.asarray(x.values) for x in rows.column("ids")]
        pieces = zip(rows.column("doc_id").to_pylist(), rows.column("start").to_pylist(), ids, rows.column("doc_tokens").to_pylist())
        found = [row for n, sequence in enumerate(merge(pieces, size)) for row in _rows(sequence, 2 * ((call << 32) + n) + 1)]
        return pa.Table.from_batches([_batch(found, {})])

    dealt = left.withColumn("call", F.pmod(F.xxhash64("sequence_id"), F.lit(calls)))
    return windows.where("whole").drop("whole").unionByName(dealt.groupBy("call").applyInArrow(merged, PIECES))


def _read(spark: SparkSession, path: str) -> str:
    """The text of a file on this machine or in any store that Spark reads."""
    if os.path.exists(path):
        return Path(path).read_text(encoding="utf-8")
    return spark.read.text(path, wholetext=True).first()[0]


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 ids, with a checksum of its ids."""
    return packed(read_table(spark, folder, "documents"), f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}").drop("ids")
