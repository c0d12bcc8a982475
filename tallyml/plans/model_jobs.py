"""Model jobs on the census records: train, tune, explain, score, compare.

All jobs start from ``census_preparation`` (codes fitted on train only),
written once per process and data folder and read back from its files. A
tuning run is likewise done once per process, data folder, model family and
metric, and shared by the jobs that need its result (grid table, best
parameters, importances, scoring, comparison).
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.operators import models as ML
from tallyml.plans.census_jobs import prepare_census
from tallyml.plans.evaluation_jobs import model_metrics
from tallyml.session import run_folder
from tallyml.sources.records import CENSUS_CATEGORICAL, CENSUS_NUMERIC
from tallyml.sources.tables import read_latest, table_path, write_table, write_version

FEATURES = CENSUS_NUMERIC + CENSUS_CATEGORICAL

FOREST_COLUMNS = {"numTrees": ("num_trees", "int"), "subsamplingRate": ("subsampling_rate", "double"),
                  "featureSubsetStrategy": ("feature_subset_strategy", "string")}
GBT_COLUMNS = {"maxIter": ("max_iter", "int"), "maxDepth": ("max_depth", "int"),
               "featureSubsetStrategy": ("feature_subset_strategy", "string")}

log = logging.getLogger("tallyml")

_lock = threading.RLock()
_prepared: dict = {}
_tuned: dict = {}


def _key(spark: SparkSession, data_dir: str) -> tuple:
    """The session, and the state of the census files: changed input is prepared and fitted anew."""
    path_of, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()
    found = []
    for name in ("census_train", "census_test"):
        for file in sorted(spark.read.parquet(table_path(data_dir, name)).inputFiles()):
            status = path_of(file).getFileSystem(conf).getFileStatus(path_of(file))
            found.append((file, status.getLen(), status.getModificationTime()))
    return id(spark.sparkContext), data_dir, tuple(found)


def prepared(spark: SparkSession, data_dir: str) -> dict:
    """The prepared census tables of ``data_dir`` (see ``prepare_census``), made once per process."""
    key = _key(spark, data_dir)
    with _lock:
        if key not in _prepared:
            _prepared[key] = prepare_census(spark, data_dir)
        return _prepared[key]


def _split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    return prepared(spark, data_dir)["prepared"].where(F.col("split") == split).drop("split")


def tuned(spark: SparkSession, data_dir: str, family: str, metric: str = "areaUnderROC") -> ML.TuningResult:
    """The grid search of ``family`` ('forest' or 'gbt') by ``metric``, run once per process."""
    key = _key(spark, data_dir) + (family, metric)
    with _lock:
        if key not in _tuned:
            train = _split(spark, data_dir, "train")
            if family == "forest":
                result = ML.grid_search(train, FEATURES, ML.forest, ML.FOREST_GRID, metric,
                                        n_trees_param="numTrees", defaults=ML.FOREST_DEFAULTS)
            else:
                result = ML.grid_search(train, FEATURES, ML.gbt, ML.GBT_GRID, metric,
                                        n_trees_param=None, defaults=ML.GBT_DEFAULTS)
            _tuned[key] = result
        return _tuned[key]


# ---------------------------------------------------------------- untuned models

def _fit_and_score(spark: SparkSession, data_dir: str, classifier) -> DataFrame:
    train = _split(spark, data_dir, "train")
    test = _split(spark, data_dir, "test")
    model = ML.training_pipeline(FEATURES, classifier).fit(train)
    return ML.score(model, test, ["line_id"])


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of a forest (20 trees, depth 5, gini, 100 bins): ``line_id, label, score, prediction``."""
    return _fit_and_score(spark, data_dir, ML.forest())


def gbt_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of boosted trees (20 rounds, step 0.1, depth 5, 100 bins)."""
    return _fit_and_score(spark, data_dir, ML.gbt())


# ---------------------------------------------------------------- tuning

def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold mean ROC area of every forest grid point, with ``is_best``."""
    return tuned(spark, data_dir, "forest").table(spark, FOREST_COLUMNS, "mean_auc")


def gbt_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """3-fold mean ROC area of every boosted-tree grid point, with ``is_best``."""
    return tuned(spark, data_dir, "gbt").table(spark, GBT_COLUMNS, "mean_auc")


def forest_tuning_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forest grid judged by class-weighted F1 of hard predictions."""
    return tuned(spark, data_dir, "forest", "f1").table(spark, FOREST_COLUMNS, "mean_f1")


def gbt_tuning_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosted-tree grid judged by class-weighted F1 of hard predictions."""
    return tuned(spark, data_dir, "gbt", "f1").table(spark, GBT_COLUMNS, "mean_f1")


def forest_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param, value`` of the best forest grid point."""
    return ML.best_params(tuned(spark, data_dir, "forest"), spark, list(ML.FOREST_GRID))


def gbt_best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param, value`` of the best boosted-tree grid point."""
    return ML.best_params(tuned(spark, data_dir, "gbt"), spark, list(ML.GBT_GRID))


def forest_parameter_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """``param, value`` of everything that the best forest was trained with, tuned or not."""
    return ML.parameter_map(tuned(spark, data_dir, "forest").best_model, spark)


def forest_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked impurity importances of the best forest refitted on all training rows."""
    return ML.feature_importances(tuned(spark, data_dir, "forest").best_model, FEATURES, spark)


def gbt_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked impurity importances of the best boosted-tree model refitted on all training rows."""
    return ML.feature_importances(tuned(spark, data_dir, "gbt").best_model, FEATURES, spark)


# ---------------------------------------------------------------- end-to-end jobs

def tuned_scoring(spark: SparkSession, data_dir: str, family: str, out_dir: str | None = None) -> dict:
    """Prepare, tune ``family``, refit the best point and score the test rows.

    Writes the test predictions to ``<out_dir>/predictions`` and a report of
    the test ROC area and the best parameters to ``<out_dir>/summary``
    (``name, value`` rows); returns the predictions (read back), the figures
    and the folder.
    """
    result = tuned(spark, data_dir, family)
    scored = ML.score(result.best_model, _split(spark, data_dir, "test"), ["line_id"])
    out_dir = out_dir or run_folder(spark, f"tuned_{family}_scoring")
    write_table(scored, f"{out_dir}/predictions")
    predictions = spark.read.parquet(f"{out_dir}/predictions")
    auc = M.roc_auc(predictions, []).first()["auc"]
    summary = [("test_auc", str(auc))] + [(k, str(v)) for k, v in result.best_point.items()]
    write_table(spark.createDataFrame(summary, "name string, value string"), f"{out_dir}/summary")
    log.info("tuned %s: test ROC area %s, best parameters %s", family, auc, result.best_point)
    return {"predictions": predictions, "test_auc": auc, "best_params": result.best_point,
            "out_dir": out_dir}


def tuned_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of the tuned forest: ``line_id, label, score, prediction``."""
    return tuned_scoring(spark, data_dir, "forest")["predictions"]


def tuned_gbt_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test scores of the tuned boosted-tree model: ``line_id, label, score, prediction``."""
    return tuned_scoring(spark, data_dir, "gbt")["predictions"]


def _both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    test = _split(spark, data_dir, "test")
    frames = []
    for family in ("forest", "gbt"):
        model = tuned(spark, data_dir, family).best_model
        frames.append(ML.score(model, test, ["line_id"]).withColumn("model", F.lit(family)))
    # Each model scores each record once; the figures start from these rows.
    path = run_folder(spark, "scored_records") + "/scores"
    write_table(frames[0].unionByName(frames[1]), path)
    return spark.read.parquet(path)


def model_comparison_job(spark: SparkSession, data_dir: str, report_path: str | None = None,
                         report_table: str | None = None) -> DataFrame:
    """Tune both families, score the same test rows and write the comparison report.

    ``model, auc, accuracy, weighted_f1, weighted_precision, weighted_tpr,
    weighted_fpr``; the report becomes the newest version of the table at
    ``report_path``, and the content of the catalog table ``report_table``.
    """
    scored = _both_models(spark, data_dir)
    report = model_metrics(scored, ["model"]).select(
        "model", "auc", "accuracy", "weighted_f1", "weighted_precision", "weighted_tpr", "weighted_fpr")
    path = report_path or run_folder(spark, "model_comparison") + "/report"
    write_version(report, path, report_table)
    return read_latest(spark, path)


def test_roc_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact test ROC curves of the tuned forest and boosted-tree model."""
    return M.roc_curve(_both_models(spark, data_dir), ["model"])


def _training_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    train = _split(spark, data_dir, "train")
    model = ML.training_pipeline(FEATURES, ML.forest()).fit(train)
    return ML.score(model, train, ["line_id"]).withColumn("_g", F.lit(1))


def training_roc(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> dict:
    """An untuned forest's ROC curve on its own training rows, with its area and best F-measure.

    Writes the curve to ``<out_dir>/curve`` and a one-row report
    (``auc, max_f_measure``) to ``<out_dir>/summary``.
    """
    ladder = M.score_ladder(_training_scores(spark, data_dir), ["_g"])
    out_dir = out_dir or run_folder(spark, "training_roc")
    write_table(M.roc_points(ladder, ["_g"]).drop("_g"), f"{out_dir}/curve")
    auc = M.auc_from_ladder(ladder, ["_g"])
    best = M.best_threshold(ladder, ["_g"])
    summary = auc.join(best, "_g").select("auc", F.col("f_measure").alias("max_f_measure"))
    write_table(summary, f"{out_dir}/summary")
    figures = spark.read.parquet(f"{out_dir}/summary").first()
    log.info("training ROC area %s, largest F-measure %s", figures["auc"], figures["max_f_measure"])
    return {"curve": spark.read.parquet(f"{out_dir}/curve"), "auc": figures["auc"],
            "max_f_measure": figures["max_f_measure"], "out_dir": out_dir}


def training_roc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point, threshold, fpr, tpr`` of the untuned forest on its training rows."""
    return training_roc(spark, data_dir)["curve"]


def training_threshold_job(spark: SparkSession, data_dir: str, apply: bool = False) -> DataFrame:
    """``auc, max_f_measure, best_threshold`` of the untuned forest on its training rows.

    With ``apply`` the training rows are returned re-predicted with the best
    threshold instead of 0.5.
    """
    scores = _training_scores(spark, data_dir)
    ladder = M.score_ladder(scores, ["_g"])
    best = M.best_threshold(ladder, ["_g"])
    if apply:
        return M.apply_threshold(scores, best.select("_g", "threshold"), ["_g"]).drop("_g")
    auc = M.auc_from_ladder(ladder, ["_g"])
    return auc.join(best, "_g").select("auc", F.col("f_measure").alias("max_f_measure"),
                                       F.col("threshold").alias("best_threshold"))


def forest_learning_curve(spark: SparkSession, data_dir: str, shares: tuple[float, ...] = (0.125, 0.25, 0.5, 1.0)) -> DataFrame:
    """ROC areas of forests trained on growing shares of the training rows: ``share, train_rows, train_auc, test_auc``.

    A row is drawn by a hash of its id, so draws don't depend on values or
    file order, and each share contains the smaller ones. All scores are
    written once and judged together.
    """
    train, test = _split(spark, data_dir, "train"), _split(spark, data_dir, "test")
    drawn = F.pmod(F.xxhash64("line_id", F.lit("learning curve")), F.lit(1 << 30)) / (1 << 30)
    path = run_folder(spark, "learning_curve") + "/scores"
    for share in shares:
        own = train.where(drawn < share)
        model = ML.training_pipeline(FEATURES, ML.forest()).fit(own)
        scored = ML.score(model, own.withColumn("split", F.lit("train")).unionByName(test.withColumn("split", F.lit("test"))), ["split"])
        write_table(scored, f"{path}/share={share}")
    scored = spark.read.parquet(path).withColumn("share", F.col("share").cast("double"))
    areas = M.roc_auc(scored, ["share", "split"])
    rows = scored.where("split = 'train'").groupBy("share").agg(F.count("*").alias("train_rows"))
    wide = areas.groupBy("share").agg(*[F.max(F.when(F.col("split") == s, F.col("auc"))).alias(f"{s}_auc") for s in ("train", "test")])
    return rows.join(wide, "share").select("share", "train_rows", "train_auc", "test_auc")
