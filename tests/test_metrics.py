"""Evaluation: the hand-worked example, DuckDB oracles, Spark's evaluators, laws."""

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.plans import evaluation_jobs as E
from tests.oracle import assert_matches_sql

EXACT = ["roc_auc", "hard_prediction_auc", "confusion_counts", "classification_metrics",
         "model_metrics_report", "roc_curve", "f_measure_by_threshold", "best_threshold",
         "thresholded_predictions", "metrics_by_census_group"]

LABELS = [1, 1, 0, 1, 0, 1, 0, 0, 0, 0]
SCORES = [0.9, 0.8, 0.8, 0.6, 0.55, 0.4, 0.3, 0.3, 0.2, 0.1]


@pytest.fixture(scope="module")
def example(spark):
    rows = [("m", i, float(l), s, float(s >= 0.5)) for i, (l, s) in enumerate(zip(LABELS, SCORES))]
    return spark.createDataFrame(rows, "model string, record_id long, label double, score double, prediction double")


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(E, name)(spark, sf001), sf001, getattr(E, name.upper() + "_SQL"))


def test_example_figures(example):
    r = E.model_metrics(example, ["model"]).first()
    assert r.rows == 10
    assert round(r.auc, 6) == 0.854167 and round(r.hard_auc, 6) == 0.708333
    assert round(r.accuracy, 6) == 0.7 and round(r.weighted_f1, 6) == 0.70303
    assert round(r.weighted_precision, 6) == 0.72 and round(r.weighted_tpr, 6) == 0.7
    assert round(r.weighted_fpr, 6) == 0.283333


def test_auc_of_constant_score_is_half(spark):
    df = spark.createDataFrame([("m", 1.0, 0.3), ("m", 0.0, 0.3), ("m", 0.0, 0.3)], "model string, label double, score double")
    assert M.roc_auc(df, ["model"]).first().auc == 0.5


def test_ungrouped_auc(spark, example):
    assert round(M.roc_auc(example, []).first().auc, 6) == 0.854167


def test_auc_null_without_a_class(spark):
    df = spark.createDataFrame([("m", 1.0, 0.3), ("m", 1.0, 0.4)], "model string, label double, score double")
    assert M.roc_auc(df, ["model"]).first().auc is None


def test_bucketed_ladder_equals_single_task(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    one = sorted(tuple(r) for r in M.score_ladder(scores, ["model"], ranges=1).collect())
    many = sorted(tuple(r) for r in M.score_ladder(scores, ["model"], ranges=37).collect())
    assert one == many


def test_matches_spark_evaluators(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    ours = {r.model: r for r in E.model_metrics(scores, ["model"]).collect()}
    for model in ours:
        part = scores.where(F.col("model") == model).withColumn("raw", F.array(1 - F.col("score"), F.col("score")))
        from pyspark.ml.functions import array_to_vector
        part = part.withColumn("raw", array_to_vector("raw"))
        auc = BinaryClassificationEvaluator(rawPredictionCol="raw", numBins=0).evaluate(part)
        assert math.isclose(auc, ours[model].auc, rel_tol=1e-9)
        for metric, col in [("accuracy", "accuracy"), ("f1", "weighted_f1"),
                            ("weightedPrecision", "weighted_precision"),
                            ("weightedTruePositiveRate", "weighted_tpr"),
                            ("weightedFalsePositiveRate", "weighted_fpr")]:
            v = MulticlassClassificationEvaluator(metricName=metric).evaluate(part)
            assert math.isclose(v, ours[model][col], rel_tol=1e-9), (model, metric)


def test_curve_laws(spark, sf001):
    curve = E.roc_curve(spark, sf001)
    aucs = {r.model: r.auc for r in E.roc_auc(spark, sf001).collect()}
    area = {r.model: r.area for r in M.trapezoid_area(curve, ["model"]).collect()}
    for model, pts in _by_model(curve).items():
        assert [p.point for p in pts] == list(range(len(pts)))
        assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))
        assert (pts[-2].fpr, pts[-2].tpr) == (1.0, 1.0)
        assert math.isclose(area[model], aucs[model], rel_tol=1e-9)


def _by_model(curve):
    out = {}
    for r in sorted(curve.collect(), key=lambda r: (r.model, r.point)):
        out.setdefault(r.model, []).append(r)
    return out


def test_downsampled_curve_lies_on_exact_curve(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    exact = {(r.model, r.threshold): (r.fpr, r.tpr) for r in M.roc_curve(scores, ["model"]).collect()
             if r.threshold is not None}
    distinct = {r.model: r.n for r in scores.groupBy("model").agg(F.countDistinct("score").alias("n")).collect()}
    for max_points in (1000, 50):
        thin = _by_model(M.roc_curve_downsampled(scores, ["model"], max_points))
        for model, pts in thin.items():
            inner = pts[1:-1]
            assert 1 <= len(inner) <= max_points
            assert inner[-1].threshold == min(t for (m, t) in exact if m == model)
            for p in inner:
                assert exact[(model, p.threshold)] == (p.fpr, p.tpr)
            gap = math.ceil(distinct[model] / max_points)
            ranks = sorted((t for (m, t) in exact if m == model), reverse=True)
            idx = [ranks.index(p.threshold) for p in inner]
            assert all(b - a <= gap for a, b in zip(idx, idx[1:]))


def test_binned_auc_within_one_percent(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    exact = {r.model: r.auc for r in M.roc_auc(scores, ["model"]).collect()}
    for bins in (1000, 20):
        for r in M.roc_auc_binned(scores, ["model"], bins).collect():
            assert abs(r.auc - exact[r.model]) <= 0.01 * exact[r.model]


def test_best_threshold_ties_take_largest(spark):
    # 2 tp / (tp + fp + P) is 2 / (1 + 1 + 4) at 0.9 and 8 / (4 + 16 + 4) at 0.1, both a third.
    rows = [(1.0, 0.9, 1), (0.0, 0.9, 1), (1.0, 0.1, 3), (0.0, 0.1, 15)]
    df = spark.createDataFrame([("m", label, score) for label, score, n in rows for _ in range(n)],
                               "model string, label double, score double")
    best = M.best_threshold(M.score_ladder(df, ["model"]), ["model"]).first()
    assert best.threshold == 0.9 and abs(best.f_measure - 1 / 3) < 1e-12


def test_area_of_billions_of_rows(spark):
    n = 4_000_000_000
    df = spark.createDataFrame([("m", 1.0, 0.9, n), ("m", 0.0, 0.1, n), ("m", 0.0, 0.9, n)],
                               "model string, label double, score double, n long")
    assert M.roc_auc(df, ["model"], weight="n").first().auc == 0.75


def test_report_is_replaced(spark, sf001, tmp_path):
    path = str(tmp_path / "report")
    first = E.model_metrics_report(spark, sf001, path).collect()
    second = E.model_metrics_report(spark, sf001, path).collect()
    assert sorted(first) == sorted(second) and len(second) == 3


def test_hard_auc_law(spark, sf001):
    scores = spark.read.parquet(f"{sf001}/model_scores.parquet")
    hard = {r.model: r.hard_auc for r in E.hard_prediction_auc(spark, sf001).collect()}
    counts = {}
    for r in M.confusion_counts(scores, ["model"]).collect():
        counts[(r.model, r.label, r.prediction)] = r["count"]
    for model in hard:
        P = sum(v for (m, l, _), v in counts.items() if m == model and l == 1.0)
        Q = sum(v for (m, l, _), v in counts.items() if m == model and l == 0.0)
        tp = counts.get((model, 1.0, 1.0), 0)
        tn = counts.get((model, 0.0, 0.0), 0)
        assert math.isclose(hard[model], (tp / P + tn / Q) / 2, rel_tol=1e-12)


def test_weighted_tpr_equals_accuracy(spark, sf001):
    for r in E.classification_metrics(spark, sf001).collect():
        assert math.isclose(r.weighted_tpr, r.accuracy, rel_tol=1e-12)
        for v in (r.accuracy, r.weighted_f1, r.weighted_precision, r.weighted_fpr):
            assert 0.0 <= v <= 1.0


def test_single_class_edge_cases(spark):
    df = spark.createDataFrame([("m", 1.0, 0.3), ("m", 1.0, 0.7)], "model string, label double, score double")
    assert M.roc_auc_binned(df, ["model"]).first().auc is None
    pts = sorted(M.roc_curve(df, ["model"]).collect(), key=lambda r: r.point)
    assert [(p.point, p.threshold, p.fpr, p.tpr) for p in pts] == [
        (0, None, 0.0, 0.0), (1, 0.7, 0.0, 0.5), (2, 0.3, 0.0, 1.0), (3, None, 1.0, 1.0)]


def test_binned_area_with_most_rows_on_two_scores(spark):
    rare = spark.range(5000).selectExpr("'m' AS model", "id / 5000D AS score", "CAST(id % 2 AS DOUBLE) AS label")
    heavy = spark.range(200_000).selectExpr("'m' AS model", "IF(id % 10 < 5, 0.50001D, 0.50002D) AS score",
                                            "CAST(IF(id % 10 IN (0, 5, 6, 7, 8), 1, 0) AS DOUBLE) AS label")
    scored = rare.union(heavy)
    exact, binned = (f(scored, ["model"]).first()["auc"] for f in (M.roc_auc, M.roc_auc_binned))
    assert exact > 0.7 and abs(binned - exact) <= 0.01 * exact
    ladder = M.binned_ladder(M.score_ladder(scored, ["model"]), ["model"])
    assert ladder.count() <= 1000
