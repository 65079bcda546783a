"""Alarms, site quantiles and unit pairing keep up with arrivals, restarts and redeliveries."""

import os
import shutil

import numpy as np

from fabyield.plans import site_quantiles
from fabyield.sources.landing import Landing
from fabyield.streaming import alarms, ingest
from landing_builder import write_landing
from record_builder import write_records
from test_streaming_and_incremental import _landing, _stage


def plain_alarms(column):
    """The rule, reading by reading, for one column of (unit, reading)."""
    found, learned, level = [], [], None
    for unit, x in column:
        if level is None:
            learned.append(x)
            if len(learned) == 200:
                level = None if len(set(learned)) == 1 else (np.mean(learned), np.std(learned, ddof=1))
                learned, high, low = [], 0.0, 0.0
            continue
        z = (x - level[0]) / level[1]
        high, low = max(0, high + z - 0.5), max(0, low - z - 0.5)
        if high > 12 or low > 12:
            found.append((unit, "high" if high > 12 else "low"))
            level = None
    return found


def test_alarms_equal_a_plain_loop_also_after_a_restart(spark, scratch):
    rng = np.random.default_rng(6)
    n = 1500
    x = np.column_stack([rng.normal(size=n) + 2 * (np.arange(n) > 700), rng.normal(size=n) - (np.arange(n) > 400), np.where(np.arange(n) < 300, 1.0, rng.normal(size=n))])
    x[rng.random(x.shape) < 0.05] = np.nan
    want = {(k, *a) for k in range(3) for a in plain_alarms([(i + 1, v) for i, v in enumerate(x[:, k]) if not np.isnan(v)])}
    cuts = [0, 350, 720, 721, n]
    for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
        ids = list(range(max(a, 1), b + 1))  # the last unit of a file comes again with the next
        path = write_records(f"{scratch}/staged", x[[u - 1 for u in ids]], ids=ids, hours=[u // 3 for u in ids], name=f"part-{i}")
        os.utime(f"{path}/part-{i}.parquet", (1_600_000_000 + i,) * 2)
    os.makedirs(f"{scratch}/arrived")
    for files in (["part-0", "part-1"], ["part-2", "part-3"]):
        for name in files:
            shutil.copy2(f"{scratch}/staged/{name}.parquet", f"{scratch}/arrived/{name}.parquet")
        got = alarms.drift_alarms(spark, f"{scratch}/arrived", f"{scratch}/out", max_files=1)
    assert len(want) > 2 and {(r["pos"], r["unit_id"], r["side"]) for r in got.collect()} == want == {tuple(w) for w in want}
    assert got.count() == len(want)


def test_site_quantiles_follow_redeliveries_and_read_each_file_once(spark, scratch):
    rng = np.random.default_rng(7)
    data = {1: rng.random((9000, 2)), 2: rng.random((300, 2)) + 5, 3: rng.random((400, 2)) - 3, 4: rng.random((5, 2))}
    files = [
        {"file_id": 1, "export_id": 1, "kind": "matrix", "site": "site-a"},
        {"file_id": 2, "export_id": 2, "kind": "matrix", "site": "site-a"},
        {"file_id": 3, "export_id": 2, "kind": "matrix", "site": "site-a"},  # replaces file 2
        {"file_id": 4, "export_id": 3, "kind": "matrix", "site": "site-b"},
    ]
    lines = {f: [f"{a} {b}" for a, b in rows] for f, rows in data.items()}
    landing = Landing.read(spark, write_landing(f"{scratch}/landing", files, lines, {1: []}))
    store = f"{scratch}/store"
    assert site_quantiles.sum_up_new_files(spark, landing.only(landing.files.where("file_id < 3")), store)
    assert site_quantiles.sum_up_new_files(spark, landing, store)
    assert site_quantiles.sum_up_new_files(spark, landing, store) is None
    assert spark.read.parquet(f"{store}/shapes").count() == 4
    rows = {(r["site"], r["column"]): r for r in site_quantiles.site_quantiles(spark, landing, store).collect()}
    assert len(rows) == 4
    for site, parts in (("site-a", (1, 3)), ("site-b", (4,))):
        for k in range(2):
            values, r = np.concatenate([data[f][:, k] for f in parts]), rows[site, f"c{k}"]
            assert r["n"] == len(values)
            for q, name in ((0.01, "p01"), (0.5, "p50"), (0.99, "p99")):
                assert r[name] in values
                assert (values < r[name]).sum() <= (q + 0.005) * len(values) and (values > r[name]).sum() <= (1 - q + 0.005) * len(values)


def test_units_pair_when_their_second_file_lands(spark, scratch):
    root = _landing(f"{scratch}/landing")
    registry, out = Landing.read(spark, root).files, f"{scratch}/out"
    labels, matrix = (_stage(spark, root, kind, f"{scratch}/{kind}") for kind in ("labels", "matrix"))

    def paired(label_batches=None, matrix_batches=None):
        label_log, _ = ingest.ingest_labels(spark, labels, out, max_batches=label_batches)
        logs = ingest.ingest_matrix(spark, matrix, out, max_batches=matrix_batches)
        rows = ingest.paired_units(spark, label_log, *logs, registry).collect()
        return {(r["export_id"], r["unit_pos"]): (r["readings"], r["label"]) for r in rows}

    waiting = paired(matrix_batches=0)
    assert waiting[1, 0] == (None, -1) and waiting[2, 1] == (None, 1)
    assert paired() == {
        (1, 0): ([1, 2, None], -1), (1, 1): ([4, 5, 6], -1),
        (2, 0): ([1, None, 3], -1), (2, 1): ([7, 8, 9], 1), (2, 2): ([1, 1, None], -1),
        (3, 0): (None, 1),
    }
