import numpy as np

from fabyield.llm import shard_table


def test_shares_are_even_and_few_slots_move():
    names = [f"shard-{i}" for i in range(20)]
    owner = shard_table.fill_slots(names, 10_007)
    assert np.ptp(np.bincount(owner)) <= 1
    assert np.array_equal(owner, shard_table.fill_slots(names[::-1] + names[:3], 10_007))
    order = sorted(names)
    fewer = [n for n in order if n != "shard-7"]
    after = np.array(fewer)[shard_table.fill_slots(fewer, 10_007)]
    before = np.array(order)[owner]
    assert (after != before)[before != "shard-7"].mean() < 0.05


def test_odd_rows(odd_docs):
    rows = shard_table.place(odd_docs, ["a", "b", "c"], 101).collect()
    assert len(rows) == odd_docs.count() and all(r["shard"] in "abc" for r in rows)
    assert len({r["shard"] for r in rows if r["doc_id"] == 6}) == 1
    assert shard_table.place(odd_docs.limit(0)).count() == 0
