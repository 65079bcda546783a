"""The ten-unit hand-checked case and the odd inputs around it."""

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from fabyield.functions.text import parse_time
from fabyield.operators import clean, outcomes, profile, selection, sensor_stats
from fabyield.plans import bronze as bz
from fabyield.plans import feature_reports, gold, landing_reports, matrix_reports, yield_reports
from fabyield.plans import silver as sv
from fabyield.plans.bronze import shared_bronze
from fabyield.sources.landing import Landing
from landing_builder import FX4_LABELS, FX4_MATRIX, fx4, write_landing


def _silver(spark, root):
    return sv.silver_from_bronze(bz.parse_bronze(Landing.read(spark, root)))


def test_profile_and_cleaning(spark, scratch):
    b = bz.parse_bronze(Landing.read(spark, fx4(scratch)))
    counts = profile.null_ratios(profile.null_counts(b.sensors))
    got = {r["column"]: r["n_missing"] for r in counts.collect()}
    assert got == {"c0": 0, "c1": 2, "c2": 1, "c3": 0, "c4": 10}
    d = profile.describe_missing(counts).collect()[0]
    assert (d["count"], d["mean"], d["min"], d["p25"], d["p50"], d["p75"], d["max"]) == (5, 2.6, 0, 0, 1, 2, 10)
    assert d["std"] == pytest.approx(4.219005, abs=1e-6)
    sweep = {r["threshold_pct"]: r["n_dropped"] for r in profile.threshold_sweep(counts).collect()}
    assert sweep == {10: 2, 20: 1, 30: 1, 40: 1, 50: 1}
    fit = clean.fit_cleaning(b.sensors, b.width, all_medians=True)
    assert fit.kept == (0, 2, 3)
    assert [fit.medians[j] for j in fit.kept] == [5.5, 60.0, 7.0]
    audit = clean.cleaning_audit(fit, spark).collect()[0]
    assert tuple(audit) == (5, 3, 1, 0)


def test_reports(spark, scratch):
    s = _silver(spark, fx4(scratch))
    monthly = {r["month"]: r["yield_rate_pct"] for r in outcomes.yield_by_month(s.rows).collect()}
    assert monthly == {"2020-01": 100.0, "2020-02": 75.0, "2020-04": 50.0}
    ranked = sensor_stats.rank_sensors(sensor_stats.class_means(s.rows)).orderBy("rank").collect()
    assert [r["sensor"] for r in ranked] == ["sensor_1", "sensor_0", "sensor_2"]
    assert [round(r["mean_difference"], 6) for r in ranked] == [336.190476, 2.619048, 0.0]
    summary = outcomes.yield_summary(s.rows, s.n_sensors).collect()[0]
    assert tuple(summary) == (
        10, 7, 3, 70.0, dt.datetime(2020, 1, 30, 8, 0), dt.datetime(2020, 4, 12, 9, 0), 3
    )


def test_odd_separators_give_the_same_table(spark, scratch):
    odd = ["  " + ln.replace(" ", "\t") + "\r" for ln in FX4_MATRIX]
    odd[3] = odd[3].replace("\t", "  ")
    odd.insert(5, "   \t\r")
    odd.append("")
    b_odd = bz.parse_bronze(Landing.read(spark, fx4(scratch, matrix_lines=odd)))
    got = sorted((r["unit_pos"], tuple(r["readings"])) for r in b_odd.sensors.collect())
    assert len(got) == 10
    assert got[5] == (5, (6.0, 5.0, 60.0, 7.0, None))
    assert got[0] == (0, (1.0, 5.0, 10.0, 7.0, None))


def test_short_row_is_padded_and_long_row_rejects(spark, scratch):
    short = list(FX4_MATRIX)
    short[2] = "3 5"
    b = bz.parse_bronze(Landing.read(spark, fx4(scratch, matrix_lines=short)))
    row = [r for r in b.sensors.collect() if r["unit_pos"] == 2][0]
    assert list(row["readings"]) == [3.0, 5.0, None, None, None]
    long = list(FX4_MATRIX)
    long[4] = "5 1 50 7 NaN 9"
    b = bz.parse_bronze(Landing.read(spark, fx4(scratch + "l", matrix_lines=long)))
    v = b.verdicts.collect()[0]
    assert not v["accepted"] and "too_many_tokens" in v["reasons"]
    q = bz.quarantined_lines(b).collect()
    assert [(r["line_no"], r["reason"]) for r in q] == [(4, "too_many_tokens")]
    assert b.sensors.count() == 0


def test_bad_reading_and_width_mismatch(spark, scratch):
    files = [
        {"file_id": 1, "export_id": 10, "kind": "matrix"},
        {"file_id": 2, "export_id": 10, "kind": "labels"},
        {"file_id": 3, "export_id": 20, "kind": "matrix"},
        {"file_id": 4, "export_id": 20, "kind": "labels"},
        {"file_id": 5, "export_id": 30, "kind": "matrix"},
        {"file_id": 6, "export_id": 30, "kind": "labels"},
    ]
    lab = ['-1 "01/01/2021 00:00:00"']
    root = write_landing(
        scratch, files, {1: ["1 2 3"], 3: ["1 x 3"], 5: ["1 2"]}, {2: lab, 4: lab, 6: lab}
    )
    b = bz.parse_bronze(Landing.read(spark, root))
    v = {r["export_id"]: list(r["reasons"]) for r in b.verdicts.collect()}
    assert v == {10: [], 20: ["bad_reading"], 30: ["width_mismatch"]}


def test_missing_spellings_are_null_not_nan(spark, scratch):
    lines = ["1 NaN nan", "NA N/A NULL", "null None 2"]
    files = [{"file_id": 1, "export_id": 1, "kind": "matrix"}, {"file_id": 2, "export_id": 1, "kind": "labels"}]
    root = write_landing(scratch, files, {1: lines}, {2: ['-1 "01/01/2021 00:00:00"'] * 3})
    b = bz.parse_bronze(Landing.read(spark, root))
    cells = [v for r in b.sensors.collect() for v in r["readings"]]
    assert cells.count(None) == 7 and all(v is None or v == v for v in cells)


def test_integer_column_median_is_interpolated(spark):
    df = spark.createDataFrame([([1.0],), ([2.0],), ([3.0],), ([10.0],), ([None],)], "readings array<double>")
    assert clean.column_medians(df, [0]) == {0: 2.5}


def test_yield_counts_unknown_and_missing_labels_as_not_passed(spark):
    rows = spark.createDataFrame(
        [(-1, dt.datetime(2021, 1, 1)), (1, dt.datetime(2021, 1, 2)), (None, dt.datetime(2021, 1, 3)), (-1, dt.datetime(2021, 1, 4))],
        "label bigint, timestamp timestamp_ntz",
    )
    assert outcomes.yield_by_month(rows).collect()[0]["yield_rate_pct"] == 50.0


def test_empty_summary(spark):
    rows = spark.createDataFrame([], "label bigint, timestamp timestamp_ntz")
    s = outcomes.yield_summary(rows, 0).collect()[0]
    assert tuple(s) == (0, 0, 0, None, None, None, 0)


def test_no_failed_units_gives_null_gaps_in_position_order(spark):
    rows = spark.createDataFrame(
        [([float(i), 1.0, 2.0] + [0.0] * 9, -1) for i in range(3)], "sensors array<double>, label bigint"
    )
    ranked = sensor_stats.rank_sensors(sensor_stats.class_means(rows))
    top = sensor_stats.top_sensors(ranked, 20).orderBy("rank").collect()
    assert [r["sensor"] for r in top][:3] == ["sensor_0", "sensor_1", "sensor_2"]
    assert [r["sensor"] for r in top][10:] == ["sensor_10", "sensor_11"]
    assert all(r["mean_difference"] is None for r in top)


def test_impossible_time_fails_the_job(spark, scratch):
    labels = list(FX4_LABELS)
    labels[0] = '-1 "31/13/2020 11:30:00"'
    root = fx4(scratch, label_lines=labels)
    b = bz.parse_bronze(Landing.read(spark, root))
    assert [r["reason"] for r in bz.quarantined_lines(b).collect()] == ["bad_label"]
    assert b.verdicts.collect()[0]["accepted"] and b.sensors.count() == 10
    with pytest.raises(Exception, match="unreadable test time"):
        sv.silver_from_bronze(b)


def test_unequal_inputs_pad_instead_of_dropping(spark, scratch):
    labels = [ln + "\r" for ln in FX4_LABELS[:9]]
    s = _silver(spark, fx4(scratch, label_lines=labels))
    rows = {r["unit_pos"]: r for r in s.rows.collect()}
    assert len(rows) == 10 and rows[9]["label"] is None and rows[9]["sensors"] is not None
    more = [ln + "\r" for ln in FX4_LABELS] + ['-1 "13/04/2020 09:00:00"\r']
    s = _silver(spark, fx4(scratch + "m", label_lines=more))
    rows = {r["unit_pos"]: r for r in s.rows.collect()}
    assert len(rows) == 11 and rows[10]["sensors"] is None and rows[10]["label"] == -1


def test_second_run_on_changed_input_changes_every_report(spark, scratch):
    from fabyield.plans.refresh import run_pipeline
    from fabyield.sources.storage import read_table

    wh = scratch + "/warehouse"
    first = run_pipeline(spark, Landing.read(spark, fx4(scratch + "/a")), wh)
    changed = [ln.replace("1000", "5") for ln in FX4_MATRIX]
    labels = [ln.replace('1 "05/04', '-1 "05/04') + "\r" for ln in FX4_LABELS]
    second = run_pipeline(spark, Landing.read(spark, fx4(scratch + "/b", changed, labels)), wh)
    for name in ("gold_yield_by_month", "gold_sensor_correlation", "gold_summary"):
        a = sorted(map(tuple, read_table(spark, wh, "gold", name, first).collect()))
        b = sorted(map(tuple, read_table(spark, wh, "gold", name, second).collect()))
        assert a != b, name
    latest = read_table(spark, wh, "gold", "gold_summary").collect()[0]
    assert latest["total_pass"] == 8


def test_second_sixty_is_no_time(spark):
    texts = ["05/07/2021 04:58:59", "05/07/2021 04:58:60", "29/02/2021 00:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_time(F.col("t"))).collect()
    assert [r[0] for r in rows] == [dt.datetime(2021, 7, 5, 4, 58, 59), None, None]


def test_label_reports_never_read_the_matrix(spark, scratch):
    root = fx4(scratch)
    bronze = shared_bronze(spark, root)
    for report in (yield_reports.parse_label_times, yield_reports.daily_unit_volume, landing_reports.late_file_report,
                   landing_reports.out_of_order_units, yield_reports.approx_distinct_times):
        report(spark, root).collect()
    assert shared_bronze(spark, root) is bronze and "matrix_units" not in vars(bronze)
    yield_reports.yield_summary(spark, root).collect()
    assert not bronze.fits  # no medians were fitted


def test_constant_sensors_stay_constant_over_uneven_partitions(spark):
    rows = [([0.1, 5.0 + i % 3, 1e-3], -1 if i % 7 else 1) for i in range(196)]
    table = spark.createDataFrame(rows, "sensors array<double>, label bigint").repartition(13)
    ranked = {r["sensor"]: r for r in sensor_stats.rank_sensors(sensor_stats.class_means(table)).collect()}
    assert ranked["sensor_0"]["mean_difference"] == ranked["sensor_2"]["mean_difference"] == 0
    assert [ranked[f"sensor_{k}"]["rank"] for k in (1, 0, 2)] == [1, 2, 3]
    assert {r["sensor"]: r["std"] for r in sensor_stats.sensor_moments(table).collect()}["sensor_0"] == 0


def test_scores_that_differ_by_rounding_tie(spark):
    rows = spark.createDataFrame([(1, 0.1 + 0.2), (0, 0.3), (2, None), (3, 0.4)], "position long, gap double")
    ranks = {r["position"]: r["rank"] for r in sensor_stats.rank_by(rows, F.col("gap")).collect()}
    assert ranks == {3: 1, 0: 2, 1: 3, 2: 4}


def test_declared_lines_of_an_empty_file_are_a_mismatch(spark, scratch):
    files = [
        {"file_id": 1, "export_id": 1, "kind": "matrix"},
        {"file_id": 2, "export_id": 1, "kind": "labels", "declared_lines": 4},
    ]
    root = write_landing(scratch, files, {1: ["1 2"]}, {2: []})
    row = landing_reports.export_validation(spark, root).collect()[0]
    assert row["declared_mismatch"] and row["label_units"] == 0


def test_forward_selection_stops_at_the_rank():
    # Twelve rows leave eleven directions, however many sensors there are.
    rng = np.random.default_rng(1)
    x = rng.normal(size=(12, 50))
    y = np.where(rng.random(12) < 0.4, 1.0, -1.0)
    table = np.column_stack([x, y])
    table -= table.mean(axis=0)
    chosen = selection.forward_selection(table.T @ table, list(range(50)), 40, 12)
    assert len(chosen) <= 11 and all(0 <= score <= 1 for _, score in chosen)


def test_a_run_that_stops_between_gold_tables_is_not_read(spark, scratch, monkeypatch):
    from fabyield.plans.refresh import run_pipeline
    from fabyield.sources.storage import read_table

    wh = scratch + "/warehouse"
    run_pipeline(spark, Landing.read(spark, fx4(scratch + "/a")), wh)
    before = read_table(spark, wh, "gold", "gold_yield_by_month").collect()

    def stop(*args):
        raise RuntimeError("stopped")

    monkeypatch.setattr(gold.outcomes, "yield_summary", lambda rows, n: stop)
    labels = [ln.replace('1 "05/04', '-1 "05/04') + "\r" for ln in FX4_LABELS]
    with pytest.raises(Exception):
        run_pipeline(spark, Landing.read(spark, fx4(scratch + "/b", label_lines=labels)), wh)
    assert read_table(spark, wh, "gold", "gold_yield_by_month").collect() == before


def test_columns_are_renamed_by_position(spark):
    raw = spark.createDataFrame([(1, 0, -1, "t")], "export_id long, unit_pos long, c0 long, c1 string")
    assert clean.rename_columns(raw, ["label", "time"]).columns == ["export_id", "unit_pos", "label", "time"]
    with pytest.raises(ValueError):
        clean.rename_columns(raw, ["label"])


def test_missing_profile_side_tables(spark, scratch):
    tables = matrix_reports.missing_profile_tables(bz.parse_bronze(Landing.read(spark, fx4(scratch))))
    assert tuple(tables["shape"].collect()[0]) == (10, 5)
    assert tables["total"].collect()[0]["n_missing"] == 13
    assert tables["preview"].count() == 5
    assert tables["describe"].collect()[0]["mean"] == 2.6
    assert {r["threshold_pct"]: r["n_dropped"] for r in tables["sweep"].collect()} == {10: 2, 20: 1, 30: 1, 40: 1, 50: 1}


def test_models_keep_their_laws(spark, data_root):
    folds = feature_reports.fail_classifier_cv(spark, f"{data_root}/sf0.01").collect()
    assert len(folds) == 10 and np.mean([r["ber"] for r in folds]) < 0.45
    scores = feature_reports.unit_fail_scores(spark, f"{data_root}/sf0.01")
    assert "explode" not in scores._jdf.queryExecution().optimizedPlan().toString()
    assert scores.where("p_fail NOT BETWEEN 0 AND 1").count() == 0
    labels = yield_reports.silver_of(spark, f"{data_root}/sf0.01").rows.select("export_id", "unit_pos", "label")
    rows = scores.join(labels, ["export_id", "unit_pos"]).where("label IN (-1, 1)").collect()
    fails, passes = ([r["p_fail"] for r in rows if r["label"] == k] for k in (1, -1))
    assert np.mean([f > p for f in fails for p in passes]) > 0.6


def test_the_fill_reads_each_unit_s_array_once(spark):
    """The plan builds no array inside the fill's lambda, even where the readings are an expression themselves."""
    units = spark.range(3).select(*[(F.col("id") + j).cast("double").alias(f"c{j}") for j in range(4)])
    rows = units.select(F.lit(1).alias("export_id"), F.array("c0", "c1", "c2", "c3").alias("readings"))
    fit = clean.CleaningFit(4, (0, 2, 3), {}, {2: 5.0}, {})
    filled = clean.apply_cleaning(rows, fit, ["export_id"])
    assert [r["sensors"] for r in filled.collect()] == [[i, i + 2, i + 3] for i in range(3)]
    plan = filled._jdf.queryExecution().optimizedPlan().toString()
    assert "transform" in plan and plan.count("(id#") == 4  # each of the four columns is computed in one place


def test_units_keep_their_matrix_line_when_no_column_is_kept(spark, scratch):
    root = fx4(scratch, matrix_lines=["NaN NaN"] * 3)
    rows = {r["unit_pos"]: r["sensors"] for r in yield_reports.silver_transform(spark, root).collect()}
    assert rows == {i: [] if i < 3 else None for i in range(10)}


def test_no_labelled_unit_gives_no_excursions(spark, scratch):
    root = fx4(scratch, label_lines=['0 "01/01/2021 00:00:00"'] * 10)
    assert feature_reports.excursion_investigation(spark, root).count() == 0


def test_label_names_must_fit_the_log(spark, scratch):
    root = fx4(scratch)
    runs = landing_reports.longest_fail_runs(spark, root, ("result", "when")).collect()
    assert [tuple(r) for r in runs] == [(1, 10, 2, 8)]
    with pytest.raises(ValueError):
        landing_reports.longest_fail_runs(spark, root, ("result",))


def test_a_changed_landing_folder_replaces_what_was_stored(spark, scratch):
    first = shared_bronze(spark, fx4(scratch))
    path = first.matrix_units._work_path
    second = shared_bronze(spark, fx4(scratch, matrix_lines=FX4_MATRIX[:4]))
    assert second.sensors.count() == 4 and not os.path.exists(path.removeprefix("file:"))
