import os
import random

import pytest
import tiktoken

from fabyield.llm import byte_pairs

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ALPHABET = "abcdefgh  \n\t\r\x1c\x1f\x85\xa0 éüß’'stm0١½Ⅷ日本😀́<|endoftext|>"


@pytest.fixture(scope="module")
def ranks(spark):
    return byte_pairs.read_ranks(spark, f"{os.environ['TOKENIZER_DIR']}/{byte_pairs.RANK_FILE}")


@pytest.fixture(scope="module")
def reference(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_public_library(ranks, reference):
    pick, vocabulary = random.Random(1), byte_pairs.BytePairs(ranks)
    texts = ["".join(pick.choices(ALPHABET, k=pick.randrange(40))) for _ in range(5000)]
    texts += ["a" * 5000, "a" * 48, "a" * 49, "ab" * 3000, " " * 3000, "".join(pick.choices("etaoinshrdlu", k=20_000))]
    for text, encoded in zip(texts, vocabulary.encode(texts)):
        ids = memoryview(encoded).cast("i").tolist()
        assert ids == reference.encode_ordinary(text)
        assert vocabulary.decode(encoded) == text.encode()


def test_tables_keep_every_row_and_decode_exactly(odd_docs, reference):
    found = byte_pairs.tokenized(odd_docs)
    assert "text" not in found.columns and "label" in found.columns
    rows = found.collect()
    assert len(rows) == odd_docs.count() and all(r["exact"] for r in rows)
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.where("doc_id IS NOT NULL").collect()}
    assert all(r["ids"] == reference.encode_ordinary(texts[r["doc_id"]]) for r in rows if r["doc_id"] is not None)


def test_decoding_a_table(spark, odd_docs):
    vocabulary = byte_pairs.open_vocabulary(spark)
    rows = byte_pairs.decode(byte_pairs.encode(odd_docs, vocabulary), vocabulary).select("text", "decoded").collect()
    assert all(bytes(r["decoded"]) == (r["text"] or "").encode() for r in rows)


def test_empty_table(odd_docs):
    assert byte_pairs.encoded_digests(odd_docs.limit(0)).count() == 0
