"""Streams resume after a stop with exact results; incremental loads equal one full build."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fabyield.plans import incremental
from fabyield.plans.bronze import parse_bronze
from fabyield.sources.landing import Landing
from fabyield.streaming import ingest
from landing_builder import write_landing

LAB = '-1 "0{d}/03/2021 10:00:00"\r'


def _landing(root):
    # Made-up exports: export 2 has its labels redelivered with one outcome changed.
    files = [
        {"file_id": 1, "export_id": 1, "kind": "matrix"},
        {"file_id": 2, "export_id": 1, "kind": "labels", "site": "site-a"},
        {"file_id": 3, "export_id": 2, "kind": "matrix"},
        {"file_id": 4, "export_id": 2, "kind": "labels", "site": "site-b"},
        {"file_id": 5, "export_id": 2, "kind": "labels", "site": "site-b"},
        {"file_id": 6, "export_id": 3, "kind": "labels", "site": "site-a"},
    ]
    matrix = {1: ["1 2 NaN", "", "4 5 6"], 3: ["1 NaN 3", "7 8 9", "1 1"]}
    labels = {
        2: [LAB.format(d=1), LAB.format(d=2)],
        4: [LAB.format(d=3), LAB.format(d=4), LAB.format(d=5)],
        5: [LAB.format(d=3), "", '1 "04/03/2021 10:00:00"', LAB.format(d=5)],
        6: ['1 "09/04/2021 10:00:00"'],
    }
    return write_landing(root, files, matrix, labels)


def _stage(spark, root, kind, target):
    landing = Landing.read(spark, root)
    lines = (landing.matrix_lines if kind == "matrix" else landing.label_lines).toPandas()
    files = landing.files.where(F.col("kind") == kind).orderBy("received_at").collect()
    os.makedirs(target)
    for i, f in enumerate(files):
        part = lines[lines["file_id"] == f["file_id"]]
        path = f"{target}/arrival-{i:03d}.parquet"
        pq.write_table(pa.Table.from_pandas(part, preserve_index=False), path)
        os.utime(path, (1_600_000_000 + i, 1_600_000_000 + i))
    return target


def test_label_stream_restart_is_exact(spark, scratch):
    root = _landing(scratch + "/landing")
    src = _stage(spark, root, "labels", scratch + "/src")
    registry = Landing.read(spark, root).files
    out = scratch + "/out"
    ingest.monthly_counts(spark, src, out, max_batches=1)
    log = ingest.monthly_counts(spark, src, out)
    got = {r["month"]: (r["units"], r["yield_rate_pct"]) for r in ingest.monthly_yield_view(spark, log, registry).collect()}
    assert got == {"2021-03": (5, 80.0), "2021-04": (1, 0.0)}
    units_log, _ = ingest.ingest_labels(spark, src, scratch + "/units", max_batches=2)
    units_log, _ = ingest.ingest_labels(spark, src, scratch + "/units")
    units = ingest.current_label_units(spark, units_log, registry)
    b = parse_bronze(Landing.read(spark, root))
    batch = {(r["export_id"], r["unit_pos"], r["label"]) for r in b.label_units.collect()}
    assert {(r["export_id"], r["unit_pos"], r["label"]) for r in units.collect()} == batch


def test_matrix_stream_counts_equal_batch(spark, scratch):
    root = _landing(scratch + "/landing")
    src = _stage(spark, root, "matrix", scratch + "/src")
    registry = Landing.read(spark, root).files
    counts, shapes = ingest.column_counts(spark, src, scratch + "/out", max_batches=1)
    counts, shapes = ingest.column_counts(spark, src, scratch + "/out")
    got = {r["column"]: (r["units"], r["n_missing"]) for r in ingest.missing_counts_view(spark, counts, shapes, registry).collect()}
    assert got == {"c0": (5, 0), "c1": (5, 1), "c2": (5, 2)}


def test_incremental_runs_equal_a_full_build(spark, scratch):
    root = _landing(scratch + "/landing")
    landing = Landing.read(spark, root)
    store = scratch + "/store"
    times = sorted(r["received_at"] for r in landing.files.collect())
    for cut in times[2:]:
        incremental.load_new_exports(spark, landing.restrict(cut), store)
    incremental.load_new_exports(spark, landing, store)
    assert incremental.load_new_exports(spark, landing, store) is None
    b = parse_bronze(landing)
    full = {(r["export_id"], r["unit_pos"], tuple(r["readings"])) for r in b.sensors.collect()}
    inc = {(r["export_id"], r["unit_pos"], tuple(r["readings"])) for r in incremental.bronze_sensors(spark, store).collect()}
    assert inc == full
    full_l = {(r["export_id"], r["unit_pos"], r["label"]) for r in b.labels.collect()}
    inc_l = {(r["export_id"], r["unit_pos"], r["c0"]) for r in incremental.bronze_labels(spark, store).collect()}
    assert inc_l == full_l
    report = {r["export_id"]: tuple(r)[1:] for r in incremental.load_report(spark, store).collect()}
    assert report[2] == (3, 5, 3, 3)


def test_late_registration_and_empty_redelivery(spark, scratch):
    root = _landing(scratch + "/landing")
    registry = Landing.read(spark, root).files
    log, _ = ingest.ingest_labels(spark, _stage(spark, root, "labels", scratch + "/src"), scratch + "/units")

    def exports(files):
        return {r["export_id"] for r in ingest.current_label_units(spark, log, files).collect()}

    assert exports(registry.where("file_id != 6")) == {1, 2}
    assert exports(registry) == {1, 2, 3}  # the row came after the lines
    # A redelivery without any unit empties its export.
    empty = registry.where("file_id = 2").withColumn("file_id", F.lit(99).cast("long")).withColumn(
        "received_at", F.col("received_at") + F.expr("INTERVAL 90 DAYS")
    )
    assert exports(registry.unionByName(empty)) == {2, 3}


def test_smallest_export_may_bring_another_width_last(spark, scratch):
    files = [{"file_id": f, "export_id": e, "kind": k} for f, e, k in
             [(1, 1, "labels"), (2, 2, "matrix"), (3, 3, "matrix"), (4, 1, "matrix")]]
    root = write_landing(scratch + "/landing", files, {2: ["1 2"], 3: ["1 2 3"], 4: ["4 5 6"]}, {1: [LAB.format(d=1)]})
    landing, store = Landing.read(spark, root), scratch + "/store"
    incremental.load_new_exports(spark, landing.restrict(dt.datetime(2023, 1, 1, 3, 30)), store)
    assert {r["export_id"] for r in incremental.bronze_sensors(spark, store).collect()} == {2}
    incremental.load_new_exports(spark, landing, store)
    found = {(r["export_id"], tuple(r["readings"])) for r in incremental.bronze_sensors(spark, store).collect()}
    assert found == {(r["export_id"], tuple(r["readings"])) for r in parse_bronze(landing).sensors.collect()}
    assert {e for e, _ in found} == {1, 3}


def test_label_lines_of_a_batch_are_parsed_once(spark):
    # Made-up lines, some of them unreadable.
    lines = [LAB.format(d=1), ' 1\t "02/03/2021 10:00:00" ', "1", '1 "31/02/2021 10:00:00"', "1 03/03/2021 10:00:00", 'x "03/03/2021 10:00:00"']
    batch = spark.createDataFrame([(7, i, line) for i, line in enumerate(lines)], ingest.LINES_SCHEMA)
    units = ingest.parse_label_batch(batch)
    assert "rlike" not in units._jdf.queryExecution().optimizedPlan().toString().lower()
    got = {r["unit_pos"]: (r["label"], r["timestamp"], r["bad"]) for r in units.collect()}
    day = dt.datetime(2021, 3, 1, 10)
    assert got == {
        0: (-1, day, False),
        1: (1, day.replace(day=2), False),
        2: (1, None, True),
        3: (1, None, True),
        4: (1, day.replace(day=3), True),
        5: (None, day.replace(day=3), True),
    }
