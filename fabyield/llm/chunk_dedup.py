"""Passages that repeat across documents, found by content-defined chunks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from fabyield.llm.tables import in_slices, read_table
from fabyield.session import checkpoint

# The rolling hash covers this many bytes; a cut falls behind one window in 24.
WINDOW = 16
CUT_BELOW = (1 << 16) // 24
# Text without cuts, such as one character over and over, is cut after this many bytes.
MAX_CHUNK = 256
# A repeat is a run of whole chunks that together have this many bytes at least, about 26 words. A passage begins and
# ends inside a chunk, so it must be longer to hold such a run for sure. At six bytes a word, an expected 97 in 100 passages of 50 words do.
MIN_BYTES = 160

# One random number for each byte; zero for the padding between texts.
_GEAR = np.array([0] + [xxhash.xxh32_intdigest(bytes([b])) & 0xFFFF for b in range(1, 256)], dtype=np.uint16)


def chunk_bounds(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes]:
    """Chunks of all texts: the text's index, first and last offset in a joined buffer, and that buffer.

    The gear hash of a position is the sum of the last 16 bytes' numbers, each
    doubled with every step since. It is summed in four doublings of the window
    rather than byte by byte. A cut depends on those 16 bytes alone, so after an
    insertion the chunks fall into step again. Cuts never split a character.
    """
    pad = bytes(WINDOW)
    buffer = pad.join(texts) + pad
    data = np.frombuffer(buffer, dtype=np.uint8)
    rolling = _GEAR[data]
    for step in (1, 2, 4, 8):
        rolling[step:] += rolling[:-step] << np.uint16(step)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    first = np.concatenate([[0], np.cumsum(sizes[:-1] + WINDOW)]).astype(np.int64)
    cuts = np.flatnonzero(rolling[:-1] < CUT_BELOW) + 1
    cuts = cuts[(data[cuts] & 0xC0) != 0x80]
    text = np.searchsorted(first, cuts, side="right") - 1
    inside = (cuts > first[text]) & (cuts < first[text] + sizes[text])
    filled = np.flatnonzero(sizes)
    starts = np.sort(np.concatenate([first[filled], cuts[inside]]))
    ends = np.sort(np.concatenate([cuts[inside], first[filled] + sizes[filled]]))
    pieces = -(-(ends - starts) // MAX_CHUNK)
    if pieces.size and pieces.max() > 1:
        step = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts = np.repeat(starts, pieces) + step * MAX_CHUNK
        for _ in range(3):
            starts -= (data[starts] & 0xC0) == 0x80
        last = np.cumsum(pieces) - 1
        ends, whole = np.append(starts[1:], 0), ends
        ends[last] = whole
    return np.searchsorted(first, starts, side="right") - 1, starts, ends, buffer, first


def run_bounds(texts: list[bytes], min_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, bytes, np.ndarray]:
    """Runs of whole chunks that have ``min_bytes`` at least, in the form of :func:`chunk_bounds`.

    Each chunk starts a run, which takes in as many chunks as it needs. One more run ends with the text,
    so the runs of a text cover all of it. Texts under ``min_bytes`` have none.
    """
    owner, starts, ends, buffer, first = chunk_bounds(texts)
    upto = np.searchsorted(ends, starts + min_bytes)
    begins = np.flatnonzero(upto < len(ends))
    begins = begins[owner[upto[begins]] == owner[begins]]
    upto = upto[begins]
    # The last run of each text, and the last chunk of that text.
    final = np.flatnonzero(np.diff(owner[begins], append=-1))
    closing = np.searchsorted(owner, owner[begins[final]], side="right") - 1
    more = closing > upto[final]
    begins, upto = np.concatenate([begins, begins[final][more]]), np.concatenate([upto, closing[more]])
    return owner[begins], starts[begins], ends[upto], buffer, first


def runs(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, start, size, high, low)`` for every run of every text, in bytes, with a 96-bit digest in two parts.

    At that width, one false match is expected in 10,000 corpora of 100 TB.

    Rows without an id or text have none.
    """

    def run(batches):
        digest = xxhash.xxh3_128_digest
        for batch in in_slices(batches):
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            owner, starts, ends, buffer, first = run_bounds(texts, min_bytes)
            view = memoryview(buffer)
            digests = b"".join([digest(view[a:b]) for a, b in zip(starts.tolist(), ends.tolist())])
            high, low = np.frombuffer(digests, np.int64)[::2], np.frombuffer(digests, np.int32)[2::4]
            ids = batch.column("doc_id").to_numpy()
            places = [(starts - first[owner]).astype(np.int32), (ends - starts).astype(np.int32)]
            columns = [ids[owner], *places, np.ascontiguousarray(high), np.ascontiguousarray(low)]
            yield pa.record_batch([pa.array(x) for x in columns], ["doc_id", "start", "size", "high", "low"])

    named = docs.where("doc_id IS NOT NULL AND text IS NOT NULL")
    return named.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, start int, size int, high long, low int"
    )


def repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``(doc_id, start, end, first_doc_id)``: passages that a document with a smaller id has too, in UTF-8 bytes.

    Variable chunks are compared by digest, in runs of whole chunks that together have ``min_bytes`` at least. A run counts as
    repeated when all of it occurs in a smaller document, so common phrases in a new order don't count. Runs that touch and that ``first_doc_id`` was the first to have, in the same place, form one span. Where
    parts of a passage are older than the rest, its spans name several documents and may overlap. The first
    copy is never reported, nor are repeats inside one document. Rows with equal
    ids are taken for copies of one document. Other columns aren't read.
    """
    found = runs(docs, min_bytes)
    shared = (
        found.groupBy("high", "low")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"), F.max("doc_id").alias("last"))
        .where("first.doc_id < last")
        .select("high", "low", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
    )
    repeated = found.join(shared, ["high", "low"]).where("doc_id > first_doc_id")
    place = ["doc_id", "first_doc_id", "offset"]
    in_place = Window.partitionBy(*place).orderBy("start")
    return (
        repeated.select("doc_id", "first_doc_id", (F.col("first_start") - F.col("start")).alias("offset"), "start", (F.col("start") + F.col("size")).alias("end"))
        .withColumn("gap", F.coalesce((F.lag("end").over(in_place) < F.col("start")).cast("int"), F.lit(1)))
        .withColumn("span", F.sum("gap").over(in_place))
        .groupBy(*place, "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .select("doc_id", F.col("start").cast("long"), F.col("end").cast("long"), "first_doc_id")
    )


@F.pandas_udf(StringType())
def _without(text: pd.Series, spans: pd.Series) -> pd.Series:
    def cut(text, spans):
        if text is None or spans is None:
            return text
        data, kept, at = text.encode(), [], 0
        for span in sorted(spans, key=lambda s: s["start"]):
            kept.append(data[at : span["start"]])
            at = max(at, span["end"])
        return b"".join([*kept, data[at:]]).decode(errors="ignore")

    return pd.Series([cut(*x) for x in zip(text, spans)], dtype=object)


def drop_repeated_spans(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """``docs`` with every repeated passage cut from all texts but the first that has it; ``n_chars``, if there, is counted anew."""
    spans = repeated_spans(docs, min_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("_spans"))
    cut = docs.join(spans, "doc_id", "left")
    cut = cut.withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(_without("text", "_spans")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("_spans").isNull(), F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return cut.select(docs.columns)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents repeat text of 160 bytes or more, and the document that has it first. This finds nearly all passages from 50 words on."""
    return repeated_spans(read_table(spark, folder, "documents"))
