"""Models: quality bounds, laws of the tuning table, importances."""

import math

from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.operators import models as ML
from tallyml.plans import model_jobs as J


def _auc(df):
    return M.roc_auc(df.withColumn("_g", F.lit(1)), ["_g"]).first().auc


def _check_scores(df):
    rows = df.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert all(r.prediction == (1.0 if r.score > 0.5 else 0.0) for r in rows)


def test_forest_predictions_quality(spark, sf001):
    pred = J.forest_predictions(spark, sf001)
    _check_scores(pred)
    test_rows = J._split(spark, sf001, "test").count()
    assert pred.count() == test_rows
    assert _auc(pred) >= 0.85


def test_gbt_predictions_quality(spark, sf001):
    pred = J.gbt_predictions(spark, sf001)
    _check_scores(pred)
    assert all(0.0 < r.score < 1.0 for r in pred.collect())
    assert _auc(pred) >= 0.85


def test_forest_tuning_table(spark, sf001):
    table = J.forest_tuning(spark, sf001).collect()
    assert len(table) == 27
    best = [r for r in table if r.is_best]
    assert len(best) == 1
    top = max(r.mean_auc for r in table)
    assert best[0].mean_auc == top and top >= 0.85
    first = next(r for r in table if r.mean_auc == top)
    assert first == best[0]
    params = {r.param: r.value for r in J.forest_best_params(spark, sf001).collect()}
    assert params == {"numTrees": str(best[0].num_trees), "subsamplingRate": str(best[0].subsampling_rate),
                      "featureSubsetStrategy": best[0].feature_subset_strategy}


def test_forest_importances(spark, sf001):
    imp = J.forest_feature_importances(spark, sf001).collect()
    assert len(imp) == 14 and sorted(r["rank"] for r in imp) == list(range(1, 15))
    assert math.isclose(sum(r.importance for r in imp), 1.0, abs_tol=1e-9)
    top = min(imp, key=lambda r: r["rank"])
    assert top.feature in {"relationship", "marital_status", "capital_gain", "education_num", "education"}


def test_equivalent_grid_points_share_one_fit(spark, sf001):
    train = J._split(spark, sf001, "train")
    grid = {"numTrees": [10], "subsamplingRate": [1.0], "featureSubsetStrategy": ["auto", "sqrt", "log2"]}
    result = ML.grid_search(train, J.FEATURES, ML.forest, grid, defaults=ML.FOREST_DEFAULTS)
    assert result.fits == 3 + 1
    assert len(set(result.metrics)) == 1 and result.best_index == 0


def test_gbt_small_grid_is_a_boosted_model(spark, sf001):
    from pyspark.ml.classification import GBTClassificationModel
    train = J._split(spark, sf001, "train")
    grid = {"maxIter": [5], "maxDepth": [2], "featureSubsetStrategy": ["auto", "sqrt"]}
    result = ML.grid_search(train, J.FEATURES, ML.gbt, grid, n_trees_param=None, defaults=ML.GBT_DEFAULTS)
    assert isinstance(result.best_model.stages[-1], GBTClassificationModel)
    assert result.fits == 2 * 3 + 1


def test_folds_are_stable_and_balanced(spark, sf001):
    train = J._split(spark, sf001, "train")
    a = ML.with_folds(train, "line_id").groupBy("fold").count().collect()
    b = ML.with_folds(train.repartition(5), "line_id").groupBy("fold").count().collect()
    assert sorted(a) == sorted(b)
    sizes = [r["count"] for r in a]
    assert len(sizes) == 3 and max(sizes) - min(sizes) < 0.1 * sum(sizes)


def test_training_threshold_job(spark, sf001):
    r = J.training_threshold_job(spark, sf001).first()
    assert r.auc >= 0.85 and 0 <= r.max_f_measure <= 1
    applied = J.training_threshold_job(spark, sf001, apply=True)
    assert applied.where(F.col("prediction") != (F.col("score") >= F.col("threshold")).cast("double")).count() == 0


def test_training_roc_report_matches_its_curve(spark, sf001):
    out = J.training_roc(spark, sf001)
    curve = out["curve"].withColumn("_g", F.lit(1))
    area = M.trapezoid_area(curve, ["_g"]).first().area
    assert math.isclose(area, out["auc"], rel_tol=1e-9) and out["auc"] >= 0.85
    assert 0 <= out["max_f_measure"] <= 1
    pts = sorted(out["curve"].collect(), key=lambda r: r.point)
    assert pts[0].threshold is None and pts[-1].threshold is None
    assert all(a.fpr <= b.fpr and a.tpr <= b.tpr for a, b in zip(pts, pts[1:]))


def test_tuned_scoring_writes_predictions_and_summary(spark, sf001):
    out = J.tuned_scoring(spark, sf001, "forest")
    summary = {r.name: r.value for r in spark.read.parquet(out["out_dir"] + "/summary").collect()}
    assert float(summary["test_auc"]) == out["test_auc"] >= 0.85
    assert set(summary) == {"test_auc", "numTrees", "subsamplingRate", "featureSubsetStrategy"}
    _check_scores(out["predictions"])


def test_boosted_grid_points_share_the_rounds_of_one_fit(spark, sf001):
    train = J._split(spark, sf001, "train")
    grid = {"maxIter": [2, 4], "maxDepth": [3], "featureSubsetStrategy": ["sqrt"]}
    result = ML.grid_search(train, J.FEATURES, ML.gbt, grid, n_trees_param=None, defaults=ML.GBT_DEFAULTS)
    assert result.fits == 3 + 1
    folded = ML.with_folds(train, "line_id").cache()
    for point, metric in zip(result.points, result.metrics):
        pipeline = ML.training_pipeline(J.FEATURES, ML.gbt(**point))
        areas = [_auc(ML.score(pipeline.fit(folded.where(F.col("fold") != i)), folded.where(F.col("fold") == i), ["line_id"]))
                 for i in range(3)]
        assert math.isclose(metric, sum(areas) / 3, abs_tol=1e-9)
    by_f1 = ML.grid_search(train, J.FEATURES, ML.gbt, grid, "f1", n_trees_param=None, defaults=ML.GBT_DEFAULTS)
    assert by_f1.fits == 3 + 1 and all(0.5 < m <= 1 for m in by_f1.metrics)


def test_forests_cache_node_ids_and_grow_the_same_trees(spark, sf001):
    assert ML.forest().getCacheNodeIds()
    train = J._split(spark, sf001, "train").cache()
    trees = [ML.training_pipeline(J.FEATURES, ML.forest(numTrees=5, **own)).fit(train).stages[-1].toDebugString.split("\n", 1)[1]
             for own in ({}, {"cacheNodeIds": False})]
    assert trees[0] == trees[1]
