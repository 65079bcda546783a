"""From raw documents to a token mixture for training a language model.

Each stage takes the session, the documents that the stages before it kept, and
the folder of the corpus tables. All but the last return documents with the
same columns, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.llm import byte_pairs, chunk_dedup, mixing, quality, simhash
from fabyield.llm.tables import read_table, unused
from fabyield.session import checkpoint, discard


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a classifier, learned from the labelled ones, takes for poor text."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has too."""
    return chunk_dedup.drop_repeated_spans(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents by the target weights of their languages; scarce ones appear once for each epoch that uses them."""
    mixed = mixing.mix(docs, mixing.source_domain(), epoch=unused(docs, "epoch"))
    return mixed.select(*(F.col(f"`{c}`") for c in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into token ids, and confirm that these decode to the same bytes."""
    return byte_pairs.tokenized(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("mixture", mix_sources),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents. Each result is written to the shared work folder before the next stage reads it."""
    docs, stored = read_table(spark, sf_dir, "documents"), None
    for name, stage in STAGES:
        result = checkpoint(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        if stored is not None:
            discard(stored)
        docs = stored = result
    return docs
