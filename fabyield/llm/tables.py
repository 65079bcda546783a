"""Reading the corpus tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Text that a Python worker takes up at once; what it builds from it is many times larger.
BYTES_AT_ONCE = 1 << 22


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def unused(docs: DataFrame, name: str) -> str:
    """``name``, or the first longer one that no column of ``docs`` has."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_fold(key: str, folds: int, fold: int):
    """Whether crc32 of the key, written as text, falls into ``fold`` of ``folds``; a null key doesn't."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def in_slices(batches: Iterable[pa.RecordBatch], size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each has about ``size`` bytes of ``text`` at most, or one row."""
    for batch in batches:
        upto = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
        start = 0
        while start < len(upto):
            before = upto[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(upto, before + size, side="right")))
            yield batch.slice(start, stop - start)
            start = stop
