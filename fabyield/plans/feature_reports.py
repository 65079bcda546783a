"""Feature reports on cleaned silver rows: moments, standardization, rankings,
per-month drivers, control-limit quantiles, redundant pairs, forward selection
and failure prediction.

Each function takes a Spark session and the folder holding the landing
tables, builds silver rows (drop, exact-median fill, positional pairing) and
computes from them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fabyield.functions.text import month_label
from fabyield.operators import classify, gram, kernel_ridge, relief, selection, sensor_stats
from fabyield.operators.clean import SENSOR_PREFIX
from fabyield.operators.outcomes import is_fail
from fabyield.operators.quantiles import approx_quantiles
from fabyield.plans.silver import KEYS, Silver
from fabyield.plans.yield_reports import silver_of, warehouse_root
from fabyield.session import READINGS_FORMAT, checkpoint
from fabyield.sources.storage import new_run_id, write_table

TOP_K = 20
TOP_FEATURES = 40
MIN_ABS_R = 0.9
CONTROL_LIMIT = 3
SELECTION_STEPS = 40
QUANTILES = (0.01, 0.5, 0.99)
QUANTILE_ACCURACY = 10_000
# Units tested at or after this time are scored by a model trained on earlier units.
SCORING_CUTOFF = "2022-07-01 00:00:00"

BENCHMARK_METHODS = ("s2n", "t", "f", "pearson", "relief", "gram_schmidt")
RANKING_METHODS = {"mean_gap": None, "s2n": "s2n", "t": "t", "f": "f", "pearson": "pearson"}


def _name(k: int) -> str:
    return f"{SENSOR_PREFIX}{k}"


def sensor_moments(spark: SparkSession, root: str) -> DataFrame:
    """sensor, n, mean, std, min, max per kept sensor over silver rows with sensors."""
    return sensor_stats.sensor_moments(silver_of(spark, root).rows).select(
        "sensor", "n", "mean", "std", "min", "max"
    )


def _moments_list(s: Silver):
    m = sensor_stats.sensor_moments(s.rows).collect()
    return {int(r["position"]): r for r in m}


def standardized_units(spark: SparkSession, root: str) -> DataFrame:
    """export_id, unit_pos, z, label, timestamp: sensors with std 0 or NULL left out."""
    s = silver_of(spark, root)
    m = _moments_list(s)
    keep = [k for k in sorted(m) if m[k]["std"] is not None and m[k]["std"] > 0]
    pos = F.array(*[F.lit(k) for k in keep])
    mean = F.array(*[F.lit(float(m[k]["mean"])) for k in keep])
    std = F.array(*[F.lit(float(m[k]["std"])) for k in keep])
    z = F.transform(pos, lambda p, i: (F.get(F.col("sensors"), p) - F.get(mean, i)) / F.get(std, i))
    rows = s.rows.where(F.col("sensors").isNotNull())
    return rows.select(*KEYS, (z if keep else F.array()).cast("array<double>").alias("z"), "label", "timestamp")


def _ranking(s: Silver, method: str) -> DataFrame:
    stats = sensor_stats.class_statistics(s.rows)
    return sensor_stats.score_ranking(stats, method)


def signal_to_noise_ranking(spark: SparkSession, root: str) -> DataFrame:
    """sensor, score, rank by |signal-to-noise| between passed and failed units."""
    return _ranking(silver_of(spark, root), "s2n").select("sensor", "score", "rank")


def welch_t_ranking(spark: SparkSession, root: str) -> DataFrame:
    """sensor, t, rank by |two-sample t|."""
    return _ranking(silver_of(spark, root), "t").select("sensor", "t", "rank")


def f_score_ranking(spark: SparkSession, root: str) -> DataFrame:
    """sensor, f, rank by the one-way ANOVA F statistic."""
    return _ranking(silver_of(spark, root), "f").select("sensor", "f", "rank")


def pearson_label_ranking(spark: SparkSession, root: str) -> DataFrame:
    """sensor, r, rank by |Pearson correlation with the label|."""
    return _ranking(silver_of(spark, root), "pearson").select("sensor", "r", "rank")


def _constant_kept_positions(s: Silver) -> list[int]:
    """Kept sensor positions whose raw column has at most one distinct reading."""
    from fabyield.operators.profile import to_long

    long = to_long(s.sensors, [], "readings").where(F.col("pos").isin(list(s.fit.kept)))
    v = F.col("value")
    stats = long.groupBy("pos").agg(F.min(v).alias("lo"), F.max(v).alias("hi")).collect()
    constant_raw = {int(r["pos"]) for r in stats if r["hi"] is None or r["lo"] == r["hi"]}
    return [k for k, j in enumerate(s.fit.kept) if j in constant_raw]


def top40_feature_union(spark: SparkSession, root: str, k: int = TOP_FEATURES) -> DataFrame:
    """method, rank, sensor: the k best sensors of each ranking after removing constant sensors."""
    s = silver_of(spark, root)
    constant = _constant_kept_positions(s)
    stats = sensor_stats.class_statistics(s.rows).where(~F.col("pos").isin(constant))
    out = None
    for method, score in RANKING_METHODS.items():
        if score is None:
            means = sensor_stats.class_means(s.rows).where(~F.col("position").isin(constant))
            ranked = sensor_stats.rank_sensors(means)
        else:
            ranked = sensor_stats.score_ranking(stats, score)
        part = ranked.where(F.col("rank") <= k).select(F.lit(method).alias("method"), "rank", "sensor")
        out = part if out is None else out.unionByName(part)
    return out


def top_sensors_by_month(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """month, rank, sensor, mean_difference: the k largest class-mean gaps within each month."""
    s = silver_of(spark, root)
    rows = s.rows.where(F.col("timestamp").isNotNull()).withColumn("month", month_label(F.col("timestamp")))
    long = sensor_stats.sensor_long(rows.where(F.col("label").isin(-1, 1)), [], ["label", "month"])
    v, lab = F.col("value"), F.col("label")
    gaps = long.groupBy("month", "pos").agg(
        sensor_stats.exact_mean(F.when(lab == -1, v)).alias("mp"),
        sensor_stats.exact_mean(F.when(lab == 1, v)).alias("mf"),
    ).select(
        "month", F.col("pos").alias("position"), F.abs(F.col("mp") - F.col("mf")).alias("mean_difference")
    )
    ranked = sensor_stats.rank_by(gaps, F.col("mean_difference"), ["month"])
    return ranked.where(F.col("rank") <= k).select(
        "month", "rank", sensor_stats.sensor_name(F.col("position")).alias("sensor"), "mean_difference"
    )


def monthly_sensor_means(spark: SparkSession, root: str) -> DataFrame:
    """sensor, month, units, mean of every kept sensor by month."""
    s = silver_of(spark, root)
    rows = s.rows.where(F.col("timestamp").isNotNull()).withColumn("month", month_label(F.col("timestamp")))
    long = sensor_stats.sensor_long(rows, [], ["month"])
    return long.groupBy("pos", "month").agg(F.count("*").alias("units"), F.avg("value").alias("mean")).select(
        sensor_stats.sensor_name(F.col("pos")).alias("sensor"), "month", "units", "mean"
    )


def sensor_drift_alerts(spark: SparkSession, root: str) -> DataFrame:
    """sensor, month, units, mean, lower, upper, deviations: months whose mean leaves the sensor's control limits.

    The limits lie ``CONTROL_LIMIT`` standard deviations of a mean of so many
    units around the overall mean. Sensors that never vary have no alerts.
    """
    s = silver_of(spark, root)
    overall = sensor_stats.sensor_moments(s.rows).where("min < max").select("sensor", F.col("mean").alias("center"), "std")
    monthly = monthly_sensor_means(spark, root).join(overall, "sensor")
    spread = F.col("std") / F.sqrt("units")
    found = monthly.select(
        "sensor", "month", "units", "mean",
        (F.col("center") - CONTROL_LIMIT * spread).alias("lower"),
        (F.col("center") + CONTROL_LIMIT * spread).alias("upper"),
        ((F.col("mean") - F.col("center")) / spread).alias("deviations"),
    )
    return found.where((F.col("mean") < F.col("lower")) | (F.col("mean") > F.col("upper")))


def excursion_investigation(spark: SparkSession, root: str, k: int = TOP_K) -> DataFrame:
    """export_id, rank, sensor, shift, units, fail_pct: the sensors that strayed furthest in exports with many fails.

    An export is an excursion when its fail share lies more than three standard
    deviations of such a share above the overall one. A sensor's shift is the
    distance of its mean from that of the other exports, in their standard deviations.
    """
    rows = silver_of(spark, root).rows
    known = rows.where(F.col("label").isin(-1, 1))
    share = F.try_divide(F.count_if(is_fail(F.col("label"))), F.count("*"))
    overall = known.agg(share.alias("p")).first()["p"] or 0.0
    exports = known.groupBy("export_id").agg(F.count("*").alias("units"), share.alias("q"))
    limit = F.lit(overall) + 3 * F.sqrt(F.lit(overall * (1 - overall)) / F.col("units"))
    exports = checkpoint(exports.where(F.col("q") > limit), "excursions")
    usual = sensor_stats.sensor_moments(rows.join(exports, "export_id", "left_anti")).where("min < max")
    means = sensor_stats.sensor_long(rows.join(exports, "export_id", "left_semi"), ["export_id"]).groupBy(
        "export_id", F.col("pos").alias("position")
    ).agg(sensor_stats.exact_mean(F.col("value")).alias("here"))
    shifts = means.join(usual, "position").withColumn("shift", (F.col("here") - F.col("mean")) / F.col("std"))
    ranked = sensor_stats.rank_by(shifts, F.abs("shift"), ["export_id"]).where(F.col("rank") <= k)
    return ranked.join(exports, "export_id").select(
        "export_id", "rank", "sensor", "shift", "units", (100 * F.col("q")).alias("fail_pct")
    )


def approx_sensor_quantiles(spark: SparkSession, root: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """sensor, n, p01, p50, p99: approximate percentiles of each kept sensor (control limits)."""
    s = silver_of(spark, root)
    long = sensor_stats.sensor_long(s.rows, [])
    q = approx_quantiles(long, "pos", "value", list(QUANTILES), accuracy)
    counts = long.groupBy("pos").agg(F.count("*").alias("rows"))
    return counts.join(q, "pos", "left").select(
        sensor_stats.sensor_name(F.col("pos")).alias("sensor"),
        F.col("rows").alias("n"),
        F.col("q")[0].alias("p01"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p99"),
    )


def sensor_correlation_pairs(spark: SparkSession, root: str, min_abs_r: float = MIN_ABS_R) -> DataFrame:
    """sensor_a, sensor_b, r for pairs of kept sensors with |Pearson r| >= min_abs_r."""
    s = silver_of(spark, root)
    rows = s.rows.where(F.col("sensors").isNotNull()).select("sensors")
    m = _moments_list(Silver(rows.withColumn("label", F.lit(None)), s.fit, s.bronze, s.sensors))
    k = s.n_sensors
    centers = [float(m[i]["mean"]) if i in m and m[i]["mean"] is not None else 0.0 for i in range(k)]
    varies = [i in m and m[i]["min"] is not None and m[i]["min"] < m[i]["max"] for i in range(k)]
    g = gram.cross_products(rows, centers) if k else np.zeros((0, 0))
    pairs = selection.correlated_pairs(g, varies, min_abs_r)
    return spark.createDataFrame(
        [(_name(a), _name(b), r) for a, b, r in pairs], "sensor_a string, sensor_b string, r double"
    )


def gram_schmidt_selection(spark: SparkSession, root: str, steps: int = SELECTION_STEPS) -> DataFrame:
    """step, sensor, score: orthogonal forward selection of sensors against the outcome."""
    s = silver_of(spark, root)
    rows = checkpoint(sensor_stats.labelled(s.rows).select("sensors", "label"), "labelled-sensors")
    k = s.n_sensors
    stats = rows.select(
        F.avg(F.col("label").cast("double")).alias("y"), F.count("*").alias("n")
    ).collect()[0]
    long = sensor_stats.sensor_long(rows, [])
    mom = {
        int(r["pos"]): r
        for r in long.groupBy("pos").agg(F.avg("value").alias("mean"), F.min("value").alias("lo"), F.max("value").alias("hi")).collect()
    }
    centers = [float(mom[i]["mean"]) if i in mom else 0.0 for i in range(k)]
    varies = [i for i in range(k) if i in mom and mom[i]["lo"] < mom[i]["hi"]]
    y_mean = stats["y"] if stats["y"] is not None else 0.0
    g = gram.cross_products(rows, centers + [float(y_mean)], with_label=True)
    chosen = selection.forward_selection(g, varies, steps, stats["n"])
    return spark.createDataFrame(
        [(i + 1, _name(p), float(sc)) for i, (p, sc) in enumerate(chosen)], "step bigint, sensor string, score double"
    )


def _labelled_rows(s: Silver) -> DataFrame:
    return sensor_stats.labelled(s.rows).select(*KEYS, "sensors", "label", "timestamp")


def _centers(rows: DataFrame, k: int) -> list[float]:
    long = sensor_stats.sensor_long(rows, [])
    m = {int(r["pos"]): r["mean"] for r in long.groupBy("pos").agg(F.avg("value").alias("mean")).collect()}
    return [float(m.get(i) or 0.0) for i in range(k)]


def fail_classifier_cv(
    spark: SparkSession, root: str, n_folds: int = classify.N_FOLDS, n_features: int = TOP_FEATURES
) -> DataFrame:
    """fold, n_test, n_fail, tpr, tnr, ber of a ten-fold cross-validated fail classifier."""
    s = silver_of(spark, root)
    rows = checkpoint(classify.assign_folds(_labelled_rows(s), n_folds), "folded", READINGS_FORMAT)
    k = s.n_sensors
    centers = _centers(rows, k)
    stats = classify.class_sums(rows, centers, "fold")
    models = {f: classify.fit_diagonal(stats, centers, n_features, exclude=f) for f in range(n_folds)}
    # Equal priors: a balanced decision, which is what the balanced error rate rewards.
    pred = rows.withColumn("pred_fail", F.coalesce(classify.fail_score(models) > 0, F.lit(False)))
    folds = spark.range(n_folds).select(F.col("id").alias("fold"))
    per = pred.groupBy("fold").agg(
        F.count("*").alias("n_test"),
        F.count_if(F.col("label") == 1).alias("n_fail"),
        F.count_if((F.col("label") == 1) & F.col("pred_fail")).alias("_tp"),
        F.count_if(F.col("label") == -1).alias("_np"),
        F.count_if((F.col("label") == -1) & ~F.col("pred_fail")).alias("_tn"),
    )
    tpr = F.try_divide(F.col("_tp").cast("double"), F.col("n_fail").cast("double"))
    tnr = F.try_divide(F.col("_tn").cast("double"), F.col("_np").cast("double"))
    return folds.join(per, "fold", "left").select(
        "fold",
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_fail", F.lit(0)).cast("bigint").alias("n_fail"),
        tpr.alias("tpr"),
        tnr.alias("tnr"),
        (F.lit(1.0) - (tpr + tnr) / 2).alias("ber"),
    )


def kernel_ridge_scores(
    spark: SparkSession, root: str, n_folds: int = classify.N_FOLDS, n_features: int = TOP_FEATURES,
    landmarks: int = kernel_ridge.LANDMARKS,
) -> DataFrame:
    """export_id, unit_pos, fold, score: fail scores with curved limits, above 0 meaning fail.

    Each unit is scored by a kernel ridge model of the other nine folds. The
    balanced error rate of each fold is stored beside that of the linear
    classifier, to see whether curved limits are worth their cost.
    """
    s = silver_of(spark, root)
    rows = checkpoint(classify.assign_folds(_labelled_rows(s), n_folds), "folded", READINGS_FORMAT)
    counts = {(r["fold"], r["label"]): r["count"] for r in rows.groupBy("fold", "label").count().collect()}
    centers = _centers(rows, s.n_sensors)
    stats = classify.class_sums(rows, centers, "fold")
    fits = {f: kernel_ridge.fit_scale(stats, centers, counts, f, n_features) for f in range(n_folds)}
    scales = {f: scale for f, scale in fits.items() if scale is not None}
    models = kernel_ridge.fit(rows, scales, kernel_ridge.choose_landmarks(rows, KEYS, counts, landmarks)) if scales else {}
    scored = checkpoint(kernel_ridge.score(rows, KEYS, scales, models), "kernel-scores")
    right = lambda y: F.avg(F.when(F.col("label") == y, ((F.col("score") > 0) == F.lit(y == 1)).cast("double")))
    errors = scored.groupBy("fold").agg((1 - (right(1) + right(-1)) / 2).alias("ber"))
    linear = fail_classifier_cv(spark, root, n_folds, n_features).select("fold", F.col("ber").alias("linear_ber"))
    write_table(linear.join(errors, "fold", "left"), warehouse_root(spark), "models", "kernel_ridge_errors", new_run_id())
    return scored.select(*KEYS, "fold", "score")


def _fold_choices(rows: DataFrame, stats: classify.ClassSums, centers: list[float], n_folds: int, n_features: int) -> dict[str, dict[int, list[int]]]:
    """By method and fold, the positions of the sensors that the method finds best on the other folds."""
    products = gram.fold_products(rows, centers)
    ranges = np.array([(hi.max(0) - lo.min(0)) for _, _, _, lo, hi in map(stats.without, range(n_folds))])
    weights = relief.fold_weights(rows, np.where(np.isfinite(ranges), ranges, 0.0))
    chosen: dict[str, dict[int, list[int]]] = {method: {} for method in BENCHMARK_METHODS}
    for f in range(n_folds):
        varies = ranges[f] > 0
        scores = classify.ranking_scores(stats, f) | {"relief": weights[f]}
        for method, score in scores.items():
            known = varies & np.isfinite(score)
            order = np.argsort(-np.where(known, score, -np.inf), kind="stable")
            chosen[method][f] = [int(p) for p in order[:n_features] if known[p]]
        train = sum((g for fold, g in products.items() if fold != f), np.zeros((len(centers) + 2,) * 2))
        steps = selection.forward_selection(gram.centred(train), np.flatnonzero(varies).tolist(), n_features, int(train[-1, -1]))
        chosen["gram_schmidt"][f] = [p for p, _ in steps]
    return chosen


def feature_method_benchmark(
    spark: SparkSession, root: str, n_folds: int = classify.N_FOLDS, n_features: int = TOP_FEATURES
) -> DataFrame:
    """method, and mean and sample standard deviation over the folds of ber, tpr and tnr in percent.

    Six ways of ranking sensors, each judged by how well a classifier on its 40
    best predicts failure. All share the folds. Sensors are standardized, chosen
    and weighted on the other nine folds only, from statistics that are kept by
    fold: one pass over the units for each kind of statistic, not for each fold.
    """
    s = silver_of(spark, root)
    rows = checkpoint(classify.assign_folds(_labelled_rows(s), n_folds), "folded", READINGS_FORMAT)
    centers = _centers(rows, s.n_sensors)
    stats = classify.class_sums(rows, centers, "fold")
    chosen = _fold_choices(rows, stats, centers, n_folds, n_features)
    models = {
        method: {f: classify.fit_diagonal(stats, centers, exclude=f, chosen=picks) for f, picks in by_fold.items()}
        for method, by_fold in chosen.items()
    }
    right = [
        F.count_if(F.coalesce(classify.fail_score(by_fold) > 0, F.lit(False)) == (F.col("label") == 1)).alias(method)
        for method, by_fold in models.items()
    ]
    counted = rows.groupBy("fold", "label").agg(F.count("*").alias("n"), *right)
    methods = F.array(*(F.struct(F.lit(m).alias("method"), F.col(m).alias("right")) for m in BENCHMARK_METHODS))
    rate = F.try_divide(100.0 * F.col("right"), F.col("n"))
    folds = counted.select("fold", "label", "n", F.inline(methods)).groupBy("method", "fold").agg(
        F.max(F.when(F.col("label") == 1, rate)).alias("tpr"), F.max(F.when(F.col("label") == -1, rate)).alias("tnr")
    )
    folds = folds.withColumn("ber", 100 - (F.col("tpr") + F.col("tnr")) / 2)
    measures = [f(m).alias(f"{m}_{name}") for m in ("ber", "tpr", "tnr") for name, f in (("mean", F.avg), ("std", F.stddev_samp))]
    every = spark.createDataFrame([(m,) for m in BENCHMARK_METHODS], "method string")
    return every.join(folds.groupBy("method").agg(*measures), "method", "left")


def unit_fail_scores(
    spark: SparkSession, root: str, cutoff: str = SCORING_CUTOFF, n_features: int = TOP_FEATURES
) -> DataFrame:
    """export_id, unit_pos, p_fail for silver rows tested at or after ``cutoff``.

    The model is trained only on labelled rows before the cutoff and stored
    with its feature list in a fresh warehouse folder.
    """
    s = silver_of(spark, root)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    train = checkpoint(
        _labelled_rows(s).where(F.col("timestamp") < cut).withColumn("fold", F.lit(0).cast("bigint")), "train"
    )
    k = s.n_sensors
    centers = _centers(train, k)
    stats = classify.class_sums(train, centers, "fold")
    model = classify.fit_diagonal(stats, centers, n_features)
    wh, run_id = warehouse_root(spark), new_run_id()
    if model is not None:
        write_table(model.table(spark, [_name(i) for i in range(k)]), wh, "models", "fail_model", run_id)
    scored = s.rows.where(F.col("sensors").isNotNull() & (F.col("timestamp") >= cut)).withColumn(
        "fold", F.lit(0).cast("bigint")
    )
    if model is None:
        return scored.select(*KEYS, F.lit(0.5).alias("p_fail"))
    odds = classify.fail_score({0: model}) + F.lit(model.intercept)
    return scored.select(*KEYS, (F.lit(1.0) / (F.lit(1.0) + F.exp(-odds))).alias("p_fail"))


def relief_ranking(spark: SparkSession, root: str) -> DataFrame:
    """sensor, weight, rank: Relief weights of the kept sensors that vary, largest first."""
    s = silver_of(spark, root)
    rows = checkpoint(_labelled_rows(s).select(*KEYS, "sensors", "label"), "relief-rows")
    k = s.n_sensors
    long = sensor_stats.sensor_long(rows, [])
    rng = {int(r["pos"]): (r["lo"], r["hi"]) for r in long.groupBy("pos").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")).collect()}
    ranges = [float(rng[i][1] - rng[i][0]) if i in rng else 0.0 for i in range(k)]
    w = relief.relief_weights(rows, ranges) if k else np.zeros(0)
    varying = [i for i in range(k) if ranges[i] > 0]
    scored = sorted(((float(w[i]), i) for i in varying), key=lambda t: (-t[0], t[1]))
    return spark.createDataFrame(
        [(_name(i), wt, r + 1) for r, (wt, i) in enumerate(scored)], "sensor string, weight double, rank bigint"
    )
