import random
from itertools import combinations

import xxhash
from made_up import words

from fabyield.llm import simhash
from fabyield.llm.components import connected_components


def roots(nodes, links):
    """The smallest node reachable from each, by following links one by one."""
    above = {n: n for n in nodes}

    def top(n):
        while above[n] != n:
            n = above[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        above[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def plain_simhash(text):
    words = text.encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_components_of_chains_stars_and_loops(spark):
    pick = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(5, 5), (300, 301), (301, 300)]
    links += [(pick.randrange(1000, 1400), pick.randrange(1000, 1400)) for _ in range(150)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({n for link in links for n in link}, links)
    assert {n: found.get(n, n) for n in expected} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_fingerprints_follow_the_definition():
    pick = random.Random(2)
    for n in [0, 1, 2, 3, 4, 50, 400, 3000]:
        text = " ".join(pick.choice(["The", "cat", "SAT", "é", "on\n", "\tmat"]) + str(pick.randrange(40)) for _ in range(n))
        assert simhash.simhash(text.encode()) == plain_simhash(text)


def test_every_close_pair_agrees_under_a_mask():
    masks = simhash.block_masks(3, 6)
    for bits in [*combinations(range(0, 64, 5), 3), (0, 1, 2), (10, 11, 63)]:
        assert any(not sum(1 << b for b in bits) & m for m in masks)


def test_links_equal_brute_force_even_when_blocks_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 16)
    pick = random.Random(3)
    centres = [pick.getrandbits(64) for _ in range(6)]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randrange(6))) for c in centres for _ in range(60)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = list(enumerate(signed))
    links = simhash.close_links(spark.createDataFrame([(p, i) for i, p in rows], "bits long, doc long"))
    found = [(r["a"], r["b"]) for r in links.collect()]
    close = [(i, j) for (i, p), (j, q) in combinations(rows, 2) if ((p ^ q) & (1 << 64) - 1).bit_count() <= 3]
    assert roots(range(len(rows)), found) == roots(range(len(rows)), close)


def test_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r["doc_id"]: r["component_id"] for r in rows if r["doc_id"] is not None}
    assert found[1] == found[2] == found[3] == 1  # no words
    assert found[5] == found[6] == 5 and found[4] == 4
    kept = simhash.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert ids.count(None) == 1 and 5 in ids and 6 not in ids and 2 not in ids
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


def test_one_row_of_each_group_stays_whatever_its_id(make_docs):
    copy, other = words(1, 300), words(2, 300)
    rows = [(4, copy), (4, copy), (4, other), (9, copy), (None, copy), (None, other), (None, words(3, 90)), (None, words(3, 90)), (0, words(4, 90))]
    kept = simhash.drop_near_duplicates(make_docs(rows)).collect()
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0, r["text"]) for r in kept) == sorted(
        [(False, 4, copy), (False, 4, other), (True, 0, words(3, 90)), (False, 0, words(4, 90))]
    )


def test_a_row_without_an_id_links_its_neighbours(spark, monkeypatch):
    marked = spark.createDataFrame([(1, 1, 0b000000), (None, 2, 0b000111), (3, 3, 0b111111)], "doc_id long, version long, bits long")
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle_words: docs)
    assert {r["component_id"] for r in simhash.near_duplicates(marked).collect()} == {1}
