import os
import random
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from fabyield.llm import packing

VOCABULARY = f"{os.environ['TOKENIZER_DIR']}/{packing.VOCABULARY}"


def whole_documents(pieces):
    """The ids of every row's document, put together again; fails if ids are lost, doubled or out of place."""
    found = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        ids = found.setdefault(p["doc_id"], [])
        assert p["start"] == len(ids)
        ids.extend(p["ids"])
    assert all(len(found[p["doc_id"]]) == p["doc_tokens"] for p in pieces)
    return found


def sequence_lengths(pieces):
    lengths = {}
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == lengths.get(p["sequence_id"], 0) and p["ids"]
        lengths[p["sequence_id"]] = p["offset"] + len(p["ids"])
    return list(lengths.values())


def test_every_id_lies_in_one_piece_of_the_library_s_own_ids(spark, make_docs, monkeypatch):
    monkeypatch.setattr(packing, "WINDOWS_PER_CALL", 4)
    pick = random.Random(5)
    made = ["The", "cat's", "don't", "É", "42x", "\n", "ΟΔΟΣ", "<|endoftext|>", "w" * 50, "", "naïve", "é"]  # made up for the test
    texts = {i: " ".join(pick.choice(made) for _ in range(pick.choice([0, 1, 30, 400]))) for i in range(300)} | {900: None, 901: "long " * 9000}
    pieces = packing.packed(make_docs(texts).repartition(7), VOCABULARY, size=256, limit=5).collect()
    plain = Tokenizer.from_file(VOCABULARY)
    plain.encode_special_tokens = True
    assert whole_documents(pieces) == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in texts.items()}
    lengths = sequence_lengths(pieces)
    assert all(n == 256 or n < 256 and n & n - 1 == 0 for n in lengths)
    assert sum(n < 256 for n in lengths) < 0.3 * len(lengths)


def test_documents_stay_whole_where_a_window_has_room():
    sizes = [60, 70, 30, 40, 95, 5]
    windows = list(packing.pack(((i, np.zeros(n, np.int32)) for i, n in enumerate(sizes)), 100, 3))
    assert [[p[0] for p in pieces] for pieces, whole in windows if whole] == [[1, 2], [0, 3], [4, 5]]


def test_a_full_house_emits_the_fullest_window():
    windows = list(packing.pack(((i, np.zeros(n, np.int32)) for i, n in enumerate([60, 70, 50])), 100, 2))
    assert [(pieces[0][0], [len(p[2]) for p in pieces], whole) for pieces, whole in windows] == [(1, [70, 30], True), (0, [60, 20], False)]


def test_odd_rows(odd_docs):
    pieces = packing.packed(odd_docs, VOCABULARY).collect()
    assert {p["doc_id"] for p in pieces} == {r["doc_id"] for r in odd_docs.collect()}
    assert [(p["ids"], p["doc_tokens"]) for p in pieces if p["doc_id"] in (1, 2, 3)] == [([1], 1)] * 3
    sixth = [p for p in pieces if p["doc_id"] == 6]  # a repeated row is packed twice
    assert sum(len(p["ids"]) for p in sixth) == 2 * sixth[0]["doc_tokens"]
    assert packing.packed(odd_docs.limit(0), VOCABULARY).count() == 0
    for p in pieces:
        assert (p["length"], p["ids_crc32"]) == (len(p["ids"]), crc32(np.array(p["ids"], "<u4").tobytes()))
