import numpy as np
from test_simhash import roots

from fabyield.llm import pivot_index


def brute_force(rows):
    usable = [
        (i, np.array(v, float), label)
        for i, v, label in rows
        if v is not None and label is not None and None not in v and np.isfinite(v).all() and np.any(v)
    ]
    links = [
        (i, j)
        for n, (i, a, k) in enumerate(usable)
        for j, b, m in usable[:n]
        if k == m and len(a) == len(b) and a @ b >= 0.93 * np.linalg.norm(a) * np.linalg.norm(b)
    ]
    return links, roots([r[0] for r in rows], links)


def test_links_and_components_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "TILE", 24)
    rng = np.random.default_rng(7)
    vectors = []
    for _ in range(25):  # groups that lie around the bound, and exact copies
        centre = rng.normal(size=32)
        vectors += [centre + rng.normal(size=32) * rng.choice([0, 0.1, 0.25]) for _ in range(12)]
    rows = [(i, v.astype(np.float32).tolist(), i // 12 % 3) for i, v in enumerate(vectors)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0] * 32, [None] * 32, [nan] * 32, [inf] + [1.0] * 31, [1.0, 2.0], [2.0, 4.0], [1e-30] * 32, [1e30] * 32]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)] + [(2000, [1.0] * 32, None), (2001, [1.0] * 32, None)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, component string")
    links, components = brute_force(rows)
    found = {r["vec_id"]: r for r in pivot_index.near_duplicate_vectors(table).collect()}
    assert found.keys() == components.keys()
    assert sum(r["n_links"] for r in found.values()) >= 0.98 * 2 * len(links)
    same = [found[i]["component_id"] == c and found[i]["kept"] == (i == c) for i, c in components.items()]
    assert np.mean(same) > 0.98
    for i in [1000, 1001, 1002, 1003, 1004, 1005, 2000, 2001]:
        assert found[i]["n_links"] == 0 and found[i]["kept"]
    assert found[1007]["component_id"] == 1006 and found[1009]["component_id"] == 1008
    assert pivot_index.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_inside_a_large_dense_group(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "LEAST_PIVOTS", 600)  # half of the vectors, so many lie in the group
    rng = np.random.default_rng(11)
    for spread in (0.25, 0.32):  # cosines of about 0.94 and 0.91
        vectors = np.concatenate([rng.normal(size=64) + spread * rng.normal(size=(400, 64)), rng.normal(size=(800, 64))])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        links = (unit @ unit.T >= 0.93).sum() - len(unit)
        table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
        found = sum(r["n_links"] for r in pivot_index.near_duplicate_vectors(table).collect())
        assert links > 10_000 and 0.98 * links <= found <= links
