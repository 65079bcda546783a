import hashlib
from collections import Counter, defaultdict

import xxhash
from made_up import words
from pyspark.sql import functions as F

from fabyield.llm import order_minhash as m


def chained(*parts):
    """Hash words and numbers one after another, each seeded by the one before; a signed number."""
    seed = 42
    for part in parts:
        data = part.encode() if isinstance(part, str) else (part & (1 << 64) - 1).to_bytes(8, "little")
        seed = xxhash.xxh64_intdigest(data, seed)
    return seed - (1 << 64) if seed >> 63 else seed


def plain_fingerprint(text):
    """The same fingerprint, by counting words one by one. A count of up to 2**31 is hashed as four bytes."""
    tokens, seen, bins = text.split(" "), Counter(), defaultdict(list)
    for i in range(len(tokens)):
        pair = chained(*tokens[i : i + 2]) >> m.POSITION_BITS
        start = chained(pair) & (1 << 64) - 1
        digest = xxhash_int(seen[pair], start) >> m.POSITION_BITS
        seen[pair] += 1
        bins[digest >> 64 - m.BIN_BITS - m.POSITION_BITS].append((digest, i))
    return {chained(*(d for d, _ in sorted(sorted(found)[:2], key=lambda x: x[1]))) for found in bins.values()}


def xxhash_int(number, seed):
    value = xxhash.xxh64_intdigest(number.to_bytes(4, "little"), seed)
    return value - (1 << 64) if value >> 63 else value


def test_fingerprint_equals_plain_counting(spark):
    texts = ["", "one", "a b", "a a a a a a a", words(1, 50), words(2, 3000), "the cat " * 300 + words(3, 40), "x  y\n z"]
    table = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    for row in table.select("i", m.fingerprint(F.col("text")).alias("tuples")).collect():
        assert set(row["tuples"]) == plain_fingerprint(texts[row["i"]]), texts[row["i"]][:30]


def test_next_document_and_edited_text(make_docs, odd_docs):
    docs = make_docs({k * k: words(k, 20 + k) for k in range(40)})
    texts = sorted((r["doc_id"], r["text"]) for r in docs.collect())
    found = {r["doc_id"]: r for r in m.compare_with_edits(docs).collect()}
    assert len(found) == len(texts)
    for i, (doc_id, text) in enumerate(texts):
        following, quarter = texts[(i + 1) % len(texts)], len(text) // 4
        edited = text[: len(text) - quarter] + following[1][:quarter]
        row = found[doc_id]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest() and row["n_chars"] == len(text)
        shared = set(row["tuples"]) & set(found[following[0]]["tuples"])
        assert row["near_next"] == len(shared) / max(len(row["tuples"]), len(found[following[0]]["tuples"]))
        assert row["near_edited"] > row["near_next"]


def test_odd_rows(odd_docs):
    rows = m.compare_with_edits(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in rows)
    tuples = {r["doc_id"]: r["tuples"] for r in rows}
    assert tuples[5] == tuples[6] and tuples[1] == tuples[2]
    assert next(r for r in rows if r["doc_id"] == 5)["near_next"] == 1
    assert m.compare_with_edits(odd_docs.limit(0)).count() == 0
