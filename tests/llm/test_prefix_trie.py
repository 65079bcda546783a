import random
from hashlib import sha256

import pytest

from fabyield.llm import prefix_trie as pt


def plain_trie(chats):
    """Every node by its sequence of turns, counted one by one."""
    members = {}
    for conv, turns in chats:
        for d in range(len(turns) + 1):
            members.setdefault(turns[:d], []).append(conv)
    rows = {}
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = sum(not any(len(m) > len(n) and m[: len(n)] == n for m in below) for n in below)
        saved = sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n)
        smallest = lambda ids: min((c for c in ids if c is not None), default=None)
        parent = smallest(members[node[:-1]]) if node else None
        ends = ",".join(str(c) for c in sorted(c for c, turns in chats if turns == node and c is not None))
        rows[smallest(convs), len(node)] = (parent, len(convs), len(children), leaves, saved, sha256(ends.encode()).hexdigest())
    return rows


def made_chats(spark, chats):
    rows = [(conv, [{"role": r, "text": t} for r, t in turns], "x", "x") for conv, turns in chats]
    return spark.createDataFrame(rows, "conv_id long, turns array<struct<role string, text string>>, node string, path string")


def results(nodes, members):
    ends = {bytes(r["node"]): r["ends_sha256"] for r in pt.end_digests(members).collect()}
    nothing = sha256(b"").hexdigest()
    return {
        (r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"], ends.get(bytes(r["node"]), nothing))
        for r in nodes.collect()
    }


@pytest.mark.parametrize("batch", [1, 4, 1 << 13])
def test_nodes_equal_counting_every_beginning(spark, monkeypatch, batch):
    monkeypatch.setattr(pt, "BATCH", batch)
    pick = random.Random(batch)
    turn = lambda: (pick.choice(["user", "assistant"]), pick.choice(["a", "bb", "", "é😀"]))  # made up for the test
    long = tuple(turn() for _ in range(40))
    chats = [(1000 - i, tuple(turn() for _ in range(pick.randrange(5)))) for i in range(120)]
    chats += [(2000 + i, long[: pick.randrange(41)] + tuple(turn() for _ in range(pick.randrange(3)))) for i in range(60)]
    chats += [(3000 + i, long) for i in range(30)]
    assert results(*pt.prefix_trie(made_chats(spark, chats))) == plain_trie(chats)


def test_odd_rows(spark):
    rows = [(1, None), (2, []), (3, [(None, "hi")]), (4, [("", "hi")]), (4, [("", "hi")]), (None, [("", "hi"), ("user", None)])]  # made up for the test
    frame = spark.createDataFrame([(c, t) for c, t in rows], "conv_id long, turns array<struct<role string, text string>>")
    chats = [(c, tuple((r or "", x or "") for r, x in t or ())) for c, t in rows]
    assert results(*pt.prefix_trie(frame)) == plain_trie(chats)
    nodes, members = pt.prefix_trie(frame.limit(0))
    assert nodes.count() == 0 and members.count() == 0


def test_handles():
    for low in range(40):
        for high in range(low + 1, 60):
            best = max(range(low + 1, high + 1), key=lambda n: n & -n)
            assert pt.two_fattest(low, high) == best
