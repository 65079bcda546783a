import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fabyield.llm import mixing


def plain_fill(budget, children):
    """Pour ``budget`` into ``{name: (weight, capacity)}``, again and again what full ones leave."""
    given, left, open_ = dict.fromkeys(children, 0.0), budget, set(children)
    while left > 1e-9 and open_:
        unit = left / sum(children[c][0] for c in open_)
        for c in list(open_):
            more = min(unit * children[c][0], children[c][1] - given[c])
            given[c], left = given[c] + more, left - more
            if children[c][1] - given[c] < 1e-9:
                open_.remove(c)
    return given


def plain_budgets(tokens, weights, total, epochs):
    def pour(budget, prefix):
        if len(prefix) == 3:
            return {prefix: budget}
        below = defaultdict(float)
        for path, n in tokens.items():
            if path[: len(prefix)] == prefix:
                below[path[len(prefix)]] += n * epochs
        level = weights.get(mixing.LEVELS[len(prefix)], {})
        given = plain_fill(budget, {name: (level.get(name, 1.0), capacity) for name, capacity in below.items()})
        return {p: b for name, share in given.items() for p, b in pour(share, (*prefix, name)).items()}

    return pour(min(total, sum(tokens.values()) * epochs), ())


@pytest.mark.parametrize("total", [500.0, 4_000.0, 50_000.0])
def test_budgets_equal_repeated_pouring(spark, total):
    pick = random.Random(5)
    tokens = {(d, lang, s): pick.randrange(1, 400) for d in "AB" for lang in "xyz" for s in "1234" if pick.random() < 0.8}
    weights = {"domain": {"A": 3.0}, "lang": {"x": 5.0, "y": 0.5}}
    leaves = spark.createDataFrame([(*p, n) for p, n in tokens.items()], "_domain string, _lang string, _source string, tokens long")
    found = {(r[0], r[1], r[2]): r["budget"] for r in mixing.leaf_budgets(leaves, weights, total, 2).collect()}
    expected = plain_budgets(tokens, weights, total, 2)
    assert found.keys() == expected.keys()
    assert all(found[p] == pytest.approx(expected[p], abs=1e-6) for p in expected)


def test_epochs_use_up_the_budget(spark):
    rows = [(i, "t" * (4 * (i % 7 + 1)), "en" if i % 10 else "de", "s") for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    sizes = {i: len(t) // 4 for i, t, _, _ in rows}
    weights = {"lang": {"en": 1.0, "de": 1.0}}
    found = mixing.mix(docs, F.lit("d"), weights, total=4000, max_epochs=3).collect()
    times = Counter(r["doc_id"] for r in found)
    german = sum(n * sizes[i] for i, n in times.items() if i % 10 == 0)
    assert 2000 - 7 <= german <= 2000
    assert 4000 - 14 <= sum(n * sizes[i] for i, n in times.items()) <= 4000
    assert max(times.values()) - min(times[i] for i in range(0, 3000, 10)) <= 1
    assert sorted(map(tuple, found)) == sorted(map(tuple, mixing.mix(docs, F.lit("d"), weights, total=4000, max_epochs=3).collect()))


def test_odd_rows(odd_docs):
    mixed = mixing.mix(odd_docs, mixing.source_domain())
    assert set(mixed.columns) == set(odd_docs.columns)  # "epoch" is replaced
    rows = mixed.collect()
    assert {r["doc_id"] for r in rows} >= {3, 4, 5, 6, 7, 8}
    assert mixing.mix(odd_docs.limit(0), F.lit("d")).count() == 0
    assert mixing.mix(odd_docs.where("text IS NULL OR text = ''"), F.lit("d")).count() == 0
