from made_up import words

from fabyield.llm import chunk_dedup


def test_cuts_depend_on_nearby_bytes_only():
    text = words(5, 3000).encode()
    _, starts, _, _, first = chunk_dedup.chunk_bounds([text, b"inserted " + text])
    a = set((starts[starts < first[1]] - first[0]).tolist())
    b = set((starts[starts > first[1]] - first[1] - 9).tolist())
    assert len(a) > 400 and len(a ^ b) <= 6


def test_repeated_passages_are_found_and_cut(make_docs):
    passages = {k: words(100 + k, 60) for k in range(30)}
    line = words(99, 12)
    texts = {k: f"{words(k, 150)} {passages[k]} {words(500 + k, 90)}" for k in range(30)}
    texts |= {100 + k: f"{words(200 + k, 40 + k)} {passages[k]} {words(300 + k, 100)}" for k in range(30)}
    texts |= {200 + k: f"{words(700 + k, 80)} {line} {words(800 + k, 80)}" for k in range(30)}  # a short line in common
    docs = make_docs(texts)
    spans = chunk_dedup.repeated_spans(docs).collect()
    found = {(r["doc_id"], r["first_doc_id"]) for r in spans}
    assert found <= {(100 + k, k) for k in range(30)} and len(found) >= 28
    for r in spans:
        assert texts[r["doc_id"]].encode()[r["start"] : r["end"]] in texts[r["first_doc_id"]].encode()
    cut = {r["doc_id"]: r for r in chunk_dedup.drop_repeated_spans(docs).collect()}
    assert all(cut[k]["text"] == texts[k] for k in texts if k not in {d for d, _ in found})
    assert all(passages[d - 100] not in cut[d]["text"] and cut[d]["n_chars"] == len(cut[d]["text"]) for d, _ in found)


def test_copies_of_texts_whose_parts_are_older_are_cut(make_docs):
    old = {k: words(k, 70) for k in (1, 2, 3)}
    lines = {10 + k: words(10 + k, 12) for k in range(8)}  # each too short to count alone
    texts = {k: f"{words(20 + k, 50)} {t} {words(30 + k, 50)}" for k, t in (old | lines).items()}
    texts[100] = " ".join([words(50, 40), old[1], words(51, 40), old[2], words(52, 40), old[3]])
    texts[101] = f"{words(53, 50)} {' '.join(lines.values())} {words(54, 50)}"
    texts |= {200: texts[100], 201: f"{words(55, 50)} {' '.join(lines.values())} {words(56, 50)}"}
    docs = make_docs(texts)
    for r in chunk_dedup.repeated_spans(docs).collect():
        assert texts[r["doc_id"]].encode()[r["start"] : r["end"]] in texts[r["first_doc_id"]].encode()
    cut = {r["doc_id"]: r["text"] for r in chunk_dedup.drop_repeated_spans(docs).collect()}
    assert cut[200] == "" and cut[101] == texts[101]
    assert len(cut[201]) < len(texts[201]) - 300 and words(55, 50) in cut[201] and words(56, 50) in cut[201]


def test_runs_are_whole_chunks_and_cover_texts():
    texts = [words(1, 500).encode(), b"", b"short", "日本語😀é".encode() * 90, b"a" * 1000, b"b" * 160]
    _, chunk_starts, chunk_ends, _, _ = chunk_dedup.chunk_bounds(texts)
    owner, starts, ends, buffer, first = chunk_dedup.run_bounds(texts, 160)
    assert set(owner.tolist()) == {0, 3, 4, 5} and (ends - starts >= 160).all()
    assert set(starts.tolist()) <= set(chunk_starts.tolist()) and set(ends.tolist()) <= set(chunk_ends.tolist())
    for k in (0, 3, 4, 5):
        spans = sorted(zip((starts[owner == k] - first[k]).tolist(), (ends[owner == k] - first[k]).tolist()))
        assert spans[0][0] == 0 and max(b for _, b in spans) == len(texts[k])
        assert all(b <= d for (_, d), (b, _) in zip(spans, spans[1:]))
        assert all(texts[k][i:j].decode() for i, j in spans)


def longest_common_words(a: str, b: str) -> int:
    """Length of the longest run of words that both texts have, by trying all pairs of places."""
    a, b = a.split(), b.split()
    best, row = 0, [0] * (len(b) + 1)
    for x in a:
        row = [0] + [row[j] + 1 if x == y else 0 for j, y in enumerate(b)]
        best = max(best, *row)
    return best


def test_recall_by_length_against_all_pairs_of_places(make_docs):
    lengths = {n: range(1000 * n, 1000 * n + 60) for n in (10, 20, 50, 60, 80)}
    texts = {}
    for n, ids in lengths.items():
        for i in ids:
            passage = words(10 * i, n)
            texts[i] = f"{words(10 * i + 1, 60)} {passage} {words(10 * i + 2, 60)}"
            texts[i + 500_000] = f"{words(10 * i + 3, 70)} {passage} {words(10 * i + 4, 50)}"
    found = {(r["first_doc_id"], r["doc_id"]) for r in chunk_dedup.repeated_spans(make_docs(texts)).collect()}
    assert all(b == a + 500_000 for a, b in found)
    caught = {n: sum((i, i + 500_000) in found for i in ids) / len(ids) for n, ids in lengths.items()}
    assert all(n <= longest_common_words(texts[ids[0]], texts[ids[0] + 500_000]) <= n + 1 for n, ids in lengths.items())
    assert caught[10] == caught[20] == 0 and caught[50] >= 0.9 and caught[60] >= 0.95 and caught[80] >= 0.98


def test_odd_rows(odd_docs):
    cut = chunk_dedup.drop_repeated_spans(odd_docs)
    assert cut.columns == odd_docs.columns and cut.count() == odd_docs.count()
    texts = {r["doc_id"]: r["text"] for r in cut.collect()}
    assert texts[1] is None and texts[2] == "" and texts[6] == "" and len(texts[5]) > 100_000
    assert chunk_dedup.repeated_spans(odd_docs.limit(0)).count() == 0
