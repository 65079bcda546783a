import math
import re
from collections import Counter

import numpy as np
from made_up import words

from fabyield.llm import class_model as m
from fabyield.llm.tables import in_fold


def plain_tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or "")), ""]


def test_base_score_and_counts_equal_brute_force(make_docs, odd_docs, monkeypatch):
    monkeypatch.setattr(m, "COMMON_WORDS", 50)  # most words then take the joined path
    docs = odd_docs.unionByName(make_docs({100 + k: words(k, 30 + k).upper() for k in range(60)}))
    docs = docs.withColumn("held_out", in_fold("doc_id", 7, 2))
    texts = [(r["doc_id"], r["text"], r["held_out"]) for r in docs.collect()]
    counts = Counter(w for _, t, held in texts if not held for w in plain_tokens(t))
    total, distinct = sum(counts.values()), len(counts)
    found = m.score(docs).collect()
    assert len(found) == len(texts)
    by_id = {r["doc_id"]: r for r in found if r["doc_id"] is not None}
    for doc_id, text, held in texts:
        if doc_id is not None:
            row, tokens = by_id[doc_id], plain_tokens(text)
            base = sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in tokens)
            assert (row["held_out"], row["n_tokens"], row["train_tokens"]) == (held, len(tokens), total)
            assert row["n_known"] == sum(counts[w] > 0 for w in tokens)
            assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0


def test_probabilities_of_the_next_word_sum_to_one():
    rng = np.random.default_rng(1)
    classes = np.arange(m.TYPES) % (m.CLASSES - 1) + 1
    classes[0] = 0
    before = rng.integers(0, 5, (m.TYPES, m.CLASSES))
    size = before.sum(axis=1)
    model = m.ClassModel.of(classes, before, np.ones(m.TYPES), 0.5)  # one word for each type
    known = 10.0 ** (np.log10(np.maximum(size - 0.5, 1e-9)) + model.step[:, classes])
    new = 10.0 ** (model.step + np.array([model.new_word[classes == c][0] for c in range(m.CLASSES)]))
    assert np.allclose(known.sum(axis=1) + new.sum(axis=1), 1)


def test_no_sweep_lowers_the_likelihood_and_each_move_is_the_best(monkeypatch):
    monkeypatch.setattr(m, "CLASSES", 5)
    rng = np.random.default_rng(2)
    text = [0, *rng.choice(12, 3000, p=np.arange(12, 0, -1) / 78).tolist(), 0]
    text = [w for i, w in enumerate(text) if w % 3 != text[i - 1] % 3 or rng.random() < 0.4]  # made up: some kinds follow others
    pairs = np.array([(a, b, n) for (a, b), n in Counter(zip(text, text[1:])).items()])
    classes = np.arange(12) % 4 + 1
    classes[0] = 0
    first = last = m.likelihood(classes, pairs)
    for _ in range(6):
        classes = m.exchange(classes, pairs)
        assert m.likelihood(classes, pairs) >= last - 1e-6
        last = m.likelihood(classes, pairs)
        # The last word moved when all others were where they are now.
        options = [m.likelihood(np.array([*classes[:-1], c]), pairs) for c in range(1, 5)]
        assert last >= max(options) - 1e-6
    assert last > first


def test_other_words_join_the_class_of_their_neighbours():
    classes = np.full(m.TYPES, m.UNKNOWN)
    classes[:3] = 0, 1, 2
    before, after = np.zeros((2, m.TYPES, m.CLASSES))
    before[1, 2], before[2, 1], after[1, 2], after[2, 1] = 90, 90, 90, 90  # the classes take turns
    before[7, 1] = after[7, 1] = 3
    before[8, 2] = after[8, 2] = 3
    assert m.likeliest(classes, before, after)[[0, 1, 2, 7, 8]].tolist() == [0, 1, 2, 2, 1]


def test_word_order_is_learned(make_docs):
    # Made up: words of two kinds take turns, so the kind of the next word is known.
    texts = {k: " ".join(f"{'ab'[i % 2]}{(k * 7 + i * i) % 40}" for i in range(60)) for k in range(200)}
    rows = m.score(make_docs(texts).withColumn("held_out", in_fold("doc_id", 7, 2))).where("held_out").collect()
    assert sum(r["score"] - r["base_score"] for r in rows) / sum(r["n_tokens"] for r in rows) > 0.2


def test_empty_table(odd_docs):
    assert m.score(odd_docs.limit(0).withColumn("held_out", in_fold("doc_id", 7, 2))).count() == 0
