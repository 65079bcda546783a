"""The history of the gold reports equals rebuilding everything from the files known at each close."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from fabyield.operators.quantiles import shared_medians
from fabyield.plans import gold_history, silver
from fabyield.plans.bronze import Bronze
from fabyield.plans.gold import gold_reports
from fabyield.sources.landing import Landing
from landing_builder import write_landing


def _rebuilt(landing, close):
    """The three reports from bronze, silver and gold, as if only files received by ``close`` existed."""
    known = landing.only(landing.files.where(F.col("received_at") <= F.lit(close.isoformat()).cast("timestamp_ntz")))
    s = silver.silver_from_bronze(Bronze(known))
    reports = gold_reports(s.rows, s.n_sensors)
    raw = {s.fit.sensor_name(k): f"c{j}" for k, j in enumerate(s.fit.kept)}
    top = [(r["sensor"], raw[r["sensor"]], r["mean_difference"]) for r in reports.sensor_correlation.collect()]
    return top, {r["month"]: r["yield_rate_pct"] for r in reports.yield_by_month.collect()}, reports.summary.collect()[0].asDict()


def _check(landing, months):
    history = gold_history.build_history(landing)
    top = history.sensor_correlation.orderBy("month", "rank").collect()
    monthly, summaries = history.yield_by_month.collect(), {r["month"]: r.asDict() for r in history.summary.collect()}
    for month in months:
        year, number = map(int, month.split("-"))
        close = gold_history.month_closes(dt.datetime(year, number, 1), dt.datetime(year, number, 1))[month]
        want, want_monthly, want_summary = _rebuilt(landing, close)
        found = [r for r in top if r["month"] == month]
        assert [r["rank"] for r in found] == list(range(1, len(want) + 1))
        assert [(r["sensor"], r["column"]) for r in found] == [(s, c) for s, c, _ in want]
        assert [r["mean_difference"] for r in found] == pytest.approx([gap for *_, gap in want], abs=1e-9)
        assert {r["tested_month"]: r["yield_rate_pct"] for r in monthly if r["month"] == month} == pytest.approx(want_monthly)
        assert summaries[month] == {"month": month} | want_summary
    return summaries


def test_a_month_closes_a_week_after_its_end():
    closes = gold_history.month_closes(dt.datetime(2020, 11, 30), dt.datetime(2021, 1, 1))
    assert closes == {"2020-11": dt.datetime(2020, 12, 8), "2020-12": dt.datetime(2021, 1, 8), "2021-01": dt.datetime(2021, 2, 8)}


def test_redeliveries_late_and_faulty_files(spark, scratch):
    """Made-up exports: 1 is sent again with other readings, 2 has a bad token until May, 3 has no labels at first, 4 is wider."""
    at = lambda month, day: dt.datetime(2020, month, day)
    pick = random.Random(4)
    line = lambda gaps=0.1, width=6: " ".join("NaN" if pick.random() < gaps else str(round(pick.uniform(-9, 9), 1)) for _ in range(width))
    labels = lambda month, n: [f'{pick.choice([-1, -1, 1])} "{d + 1:02}/{month:02}/2020 10:00:00"' for d in range(n)]
    received = {
        11: (1, "matrix", at(2, 8)), 12: (1, "labels", at(2, 8)), 13: (1, "matrix", at(4, 1)), 14: (1, "labels", at(6, 8)),
        21: (2, "matrix", at(3, 1)), 22: (2, "labels", at(3, 1)), 23: (2, "matrix", at(5, 9)),
        31: (3, "matrix", at(3, 2)), 32: (3, "labels", at(4, 9)),
        41: (4, "matrix", at(4, 2)), 42: (4, "labels", at(4, 2)),
    }
    files = [{"file_id": f, "export_id": e, "kind": k, "received_at": r} for f, (e, k, r) in received.items()]
    matrix = {
        11: [line(0.15) for _ in range(9)], 13: [line(0.3) for _ in range(9)], 21: [line(0) for _ in range(7)] + ["1 2 x 4 5 6"],
        23: [line(0) for _ in range(7)] + ["1 2 3"], 31: [line() for _ in range(12)], 41: [line(0, 7) for _ in range(3)],
    }
    label = {12: labels(1, 9), 14: labels(1, 10), 22: labels(2, 8), 32: labels(6, 11), 42: labels(3, 3)}
    landing = Landing.read(spark, write_landing(scratch, files, matrix, label))
    summaries = _check(landing, ["2020-01", "2020-02", "2020-03", "2020-04", "2020-05", "2020-06"])
    assert summaries["2020-01"]["total_units"] == 9 and len(summaries) == 6


def test_empty_landing_has_no_history(spark, scratch):
    history = gold_history.build_history(Landing.read(spark, write_landing(scratch, [], {}, {})))
    assert history.sensor_correlation.collect() == history.yield_by_month.collect() == history.summary.collect() == []


def test_landed_data(spark, data_root):
    _check(Landing.read(spark, f"{data_root}/sf0.001"), ["2021-06", "2022-12"])


def test_medians_of_values_shared_by_groups(spark):
    pick = random.Random(6)
    rows = [(pick.sample(range(5), pick.randint(1, 5)), k, pick.choice([None, 1e9, pick.gauss(0, 1), round(pick.gauss(0, 3))])) for k in (0, 7) for _ in range(300)]
    rows += [([3], 9, 2.5), ([1, 3], 9, 4.5), ([4], 9, None)]
    values = spark.createDataFrame([(g, k, None if v is None else float(v)) for g, k, v in rows], "groups array<int>, key bigint, value double")
    want = {}
    for groups, k, v in rows:
        for g in groups if v is not None else []:
            want.setdefault((g, k), []).append(v)
    assert shared_medians(values, buckets=8) == {found: statistics.median(v) for found, v in want.items()}
