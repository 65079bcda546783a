import random
from collections import defaultdict
from itertools import product

from fabyield.llm import chat_roles as m


def least_cost(roles):
    """Try every new role and every choice of merging; the fewest empty messages follow from them."""
    best = None
    for new in product(m.ROLES, repeat=len(roles)):
        for merged in product([False, True], repeat=len(roles)):
            cost, last = 0, ""
            for role, to, joins in zip(roles, new, merged):
                cost += m.RELABEL * (role != to)
                if joins:
                    cost += m.MERGE if last == to else 1000
                else:
                    fillers = m._fillers(last, to)
                    cost += 1000 if fillers is None else m.INSERT * len(fillers)
                last = to
            cost += m.INSERT * len(m.ENDINGS[last])
            best = cost if best is None else min(best, cost)
    return best


def messages(rendered):
    """The roles and contents of a rendered chat."""
    parts = [p for p in rendered.split("<|im_start|>") if p]
    assert all(p.endswith("<|im_end|>\n") for p in parts)
    return [(p.split("\n", 1)[0], p.split("\n", 1)[1].removesuffix("<|im_end|>\n")) for p in parts]


def test_repaired_chats_are_legal_and_cheapest(spark):
    # Made-up chats with speakers in any order.
    pick = random.Random(8)
    chats = {c: [pick.choice(["system", "user", "assistant", " User", "tool", None]) for _ in range(pick.randrange(1, 6))] for c in range(60)}
    rows = [(c, i, role, f"text {c}.{i}", "x") for c, roles in chats.items() for i, role in enumerate(roles)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string").repartition(5)
    found = defaultdict(list)
    for r in sorted(m.repair(table).collect(), key=lambda r: r["position"]):
        found[r["conv_id"]].append(r)
    for c, roles in chats.items():
        said = messages("".join(r["rendered"] for r in found[c]))
        last = ""
        for role, _ in said:
            assert role in m.LEGAL[last]
            last = role
        assert last == "assistant"
        texts = [t for _, content in said for t in content.split("\n\n") if t]
        assert texts == [f"text {c}.{i}" for i in range(len(roles))]
        plain = [r.strip().lower() if r and r.strip().lower() in m.ROLES else None for r in roles]
        assert sum(r["cost"] for r in found[c]) == least_cost(plain)


def test_stretches_join_to_the_same_cost():
    pick = random.Random(9)
    for _ in range(50):
        roles = [pick.choice([*m.ROLES, None]) for _ in range(12)]
        cuts = sorted({0, 12, *pick.sample(range(1, 12), 3)})
        parts = [roles[a:b] for a, b in zip(cuts, cuts[1:])]

        def total(parts):
            ways = m.join_stretches([m.stretch_costs(p) for p in parts])
            plans = [step for p, way in zip(parts, ways) for step in m.repair_stretch(p, *way)]
            return sum(cost for *_, cost in plans) + m.INSERT * len(m.ENDINGS[plans[-1][0]])

        assert total(parts) == total([roles])


def test_one_long_chat_and_odd_rows(spark):
    rows = [(1, i, "user" if i % 2 else "assistant", "t" * (i % 50)) for i in range(4000)]
    rows += [(2, None, None, None), (2, 1, "user", None), (2, 1, "user", None), (3, 1, "user", ""), (None, 0, "assistant", "lost")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = m.repair(table).collect()
    assert len(found) == len(rows) - 1  # one row is there twice
    assert sum(r["cost"] for r in found if r["conv_id"] == 1) == 2 * m.INSERT - m.INSERT * (rows[3999][2] == "assistant")
    assert m.repair(table.limit(0)).count() == 0
