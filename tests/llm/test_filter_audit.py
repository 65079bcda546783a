import random
from itertools import permutations

import numpy as np

from fabyield.llm import filter_audit
from made_up import words


def applied_one_by_one(rows, filters, marks):
    """Every order of the filters, applied to the rows themselves."""
    found, removed_by = {}, {}
    for part in {r["part"] or "" for r in rows}:
        own = [r for r in rows if (r["part"] or "") == part]
        for order in permutations(filters):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                fails = [r for r in own if r[f]]
                alone = sum(not any(r[g] for g in filters if g != f) for r in fails)
                lost = [sum(bool(r[m]) for r in gone) for m in marks]
                found[part, "".join(order), step] = (len(left), len(gone), len(fails) - len(gone), alone, *lost)
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    return {key: (*sizes, removed_by[key[0], key[1][key[2] - 1]]) for key, sizes in found.items()}


def results(frame):
    return {tuple(r[:3]): tuple(r[3:]) for r in frame.collect()}


def test_every_order_equals_filtering_row_by_row(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BITS", 5)
    pick = random.Random(3)
    flag = lambda share: pick.choices([True, False, None], [share, 1 - share, 0.05])[0]
    rows = [(pick.choice(["x", "y", None, ""]), i * 3, flag(0.5), flag(0.1), flag(0.02), flag(0.3)) for i in range(400)]
    rows += [("clean", 5000 + i, False, False, False, True) for i in range(3)]
    frame = spark.createDataFrame(rows, "part string, row long, p boolean, q boolean, r boolean, seen boolean")
    got = results(filter_audit.interactions(frame, ("p", "q", "r"), ("seen",)))
    assert got == applied_one_by_one([r.asDict() for r in frame.collect()], ("p", "q", "r"), ("seen",))


def test_sorted_lists_follow_sets():
    pick = random.Random(1)
    for n, m in [(0, 0), (0, 5), (5, 0), (300, 4), (4, 300), (200, 200)]:
        a, b, c = (sorted(pick.sample(range(500), k)) for k in (n, m, 50))
        x, y, z = (np.array(v, np.int64) for v in (a, b, c))
        assert filter_audit.difference(x, y).tolist() == sorted(set(a) - set(b))
        assert filter_audit.union(x, y, z).tolist() == sorted({*a, *b, *c})


def test_text_checks():
    good = words(1, 400)
    assert filter_audit.text_checks(good) == (False, False, False, False)
    assert filter_audit.text_checks("") == (True, False, False, False)
    assert filter_audit.text_checks("same " * 400) == (False, True, False, False)
    assert filter_audit.text_checks(good.upper()) == (False, False, True, False)
    assert filter_audit.text_checks(good + " 5 % off") == (False, False, False, True)


def test_odd_rows(spark, odd_docs):
    labels = spark.createDataFrame([(5, 1, 0), (5, 1, None), (6, None, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.checked(odd_docs, labels)
    found = {(r["row"], r["E"]) for r in rows.collect()}
    assert len(found) == odd_docs.count()
    audit = filter_audit.interactions(rows, tuple("ABCDE"), ("good", "toxic")).where("filter_order = 'EABCD' AND step = 1").first()
    # Both rows of document 6 copy document 5; 2 copies the null text of 1.
    assert (audit["removed"], audit["good_lost"], audit["toxic_lost"]) == (3, 0, 2)
    assert filter_audit.interactions(filter_audit.checked(odd_docs.limit(0), labels), tuple("ABCDE"), ("good", "toxic")).count() == 0
