"""Tree ensembles: training, scoring, cross-validated grid search, explanation.

Models are stock MLlib estimators inside a ``Pipeline`` with the vector
assembler, so the same fitted object scores batches and streams. Tree
learners aggregate split statistics on the executors; only the trees reach
the driver.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SEED = 42

# Settings of the untuned models. With cached node ids, rows needn't be led
# down each tree anew for every level; the trees are the same.
FOREST_DEFAULTS = {"numTrees": 20, "maxDepth": 5, "impurity": "gini", "maxBins": 100,
                   "subsamplingRate": 1.0, "featureSubsetStrategy": "auto", "bootstrap": True,
                   "cacheNodeIds": True}
GBT_DEFAULTS = {"maxIter": 20, "maxDepth": 5, "stepSize": 0.1, "lossType": "logistic",
                "maxBins": 100, "featureSubsetStrategy": "all"}

# The tuning grids: every combination of the listed values, in this order
# (the first parameter varies slowest).
FOREST_GRID = {"numTrees": [10, 50, 100], "subsamplingRate": [0.5, 0.7, 1.0],
               "featureSubsetStrategy": ["auto", "sqrt", "log2"]}
GBT_GRID = {"maxIter": [5, 10, 15], "maxDepth": [2, 4, 6],
            "featureSubsetStrategy": ["auto", "sqrt", "log2"]}


def forest(seed: int = DEFAULT_SEED, features: str = "features", label: str = "label",
           **params) -> RandomForestClassifier:
    """A random forest with the default settings, overridden by ``params``."""
    conf = {**FOREST_DEFAULTS, **params}
    return RandomForestClassifier(featuresCol=features, labelCol=label, seed=seed, **conf)


def gbt(seed: int = DEFAULT_SEED, features: str = "features", label: str = "label",
        **params) -> GBTClassifier:
    """Gradient-boosted trees (logistic loss) with the default settings, overridden by ``params``."""
    conf = {**GBT_DEFAULTS, **params}
    return GBTClassifier(featuresCol=features, labelCol=label, seed=seed, **conf)


def training_pipeline(inputs: list[str], classifier) -> Pipeline:
    """Assemble ``inputs`` (numeric first, then codes) into ``features`` and fit ``classifier``."""
    return Pipeline(stages=[VectorAssembler(inputCols=inputs, outputCol="features"), classifier])


def score(model: PipelineModel, df: DataFrame, keys: list[str], label: str = "label") -> DataFrame:
    """``keys..., label, score, prediction``: the probability of class 1.0 and
    the hard prediction (1.0 exactly when the score exceeds 0.5)."""
    scored = model.transform(df)
    p1 = F.get(vector_to_array("probability"), 1)
    return scored.select(*keys, label, p1.alias("score"), (p1 > 0.5).cast("double").alias("prediction"))


def with_folds(df: DataFrame, key: str, folds: int = 3, seed: int = DEFAULT_SEED,
               name: str = "fold") -> DataFrame:
    """Add a fold number 0..folds-1 derived from a hash of ``key``.

    The folds are disjoint, about equal in size and independent of the
    label; being a function of the key, they are the same on every run and
    after any recomputation.
    """
    return df.withColumn(name, F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(folds)).cast("int"))


def features_per_split(strategy: str, n_features: int, n_trees: int) -> int:
    """How many features a tree considers per split under ``strategy``."""
    if strategy == "auto":
        strategy = "all" if n_trees == 1 else "sqrt"
    if strategy == "all":
        return n_features
    if strategy == "sqrt":
        return int(math.ceil(math.sqrt(n_features)))
    if strategy == "log2":
        return max(1, int(math.ceil(math.log2(n_features))))
    if strategy == "onethird":
        return int(math.ceil(n_features / 3.0))
    value = float(strategy)
    return int(value) if value >= 1 else int(math.ceil(value * n_features))


def expand_grid(grid: dict[str, list]) -> list[dict]:
    """Every combination of ``grid`` values, the first parameter varying slowest."""
    points = [{}]
    for name, values in grid.items():
        points = [{**p, name: v} for p in points for v in values]
    return points


@dataclass
class TuningResult:
    """Outcome of a grid search: one metric per grid point and the refitted best model."""
    points: list[dict]
    metrics: list[float]
    best_index: int
    best_model: PipelineModel
    metric_name: str
    fits: int = 0
    extra: dict = field(default_factory=dict)

    @property
    def best_point(self) -> dict:
        return self.points[self.best_index]

    def table(self, spark: SparkSession, columns: dict[str, tuple[str, str]], metric_column: str) -> DataFrame:
        """The grid as rows: ``columns`` maps a parameter to (column name, SQL type)."""
        names = [c for c, _ in columns.values()]
        types = [t for _, t in columns.values()]
        schema = ", ".join(f"{n} {t}" for n, t in zip(names, types)) + \
            f", {metric_column} double, is_best boolean"
        rows = []
        for i, (p, m) in enumerate(zip(self.points, self.metrics)):
            rows.append(tuple(_typed(p[k], t) for k, (_, t) in columns.items()) + (float(m), i == self.best_index))
        return spark.createDataFrame(rows, schema)


def _typed(v, t):
    return int(v) if t == "int" else float(v) if t == "double" else v


def _score_by_rounds(model: PipelineModel, df: DataFrame, rounds: list[int]) -> list[DataFrame]:
    """``label, probability, prediction`` of boosted trees as they were after each number of ``rounds``."""
    assembler, boosted = model.stages
    df, votes = assembler.transform(df), []
    for i, (tree, weight) in enumerate(zip(boosted.trees, boosted.treeWeights)):
        df = tree.setPredictionCol(f"tree_{i}").transform(df)
        votes.append(F.col(f"tree_{i}") * weight)
    margins = [sum(votes[1:n], votes[0]) for n in rounds]
    chances = [1 / (1 + F.exp(-2 * m)) for m in margins]
    return [df.select("label", array_to_vector(F.array(1 - p, p)).alias("probability"), (m > 0).cast("double").alias("prediction"))
            for m, p in zip(margins, chances)]


def _boosted_metrics(train: DataFrame, inputs: list[str], classifier: GBTClassifier, points: list[dict],
                     evaluator, folds: int, parallelism: int) -> tuple[list[float], int]:
    """The mean metric of each of ``points`` over the folds, and the number of fits.

    Points that differ in ``maxIter`` alone share a fit per fold: each round
    adds a tree to the rounds before it, so the start of the longest fit is
    the shorter fit.
    """
    alike = {}
    for i, p in enumerate(points):
        alike.setdefault(tuple((k, v) for k, v in p.items() if k != "maxIter"), []).append(i)
    train = train.cache()

    def judge(fit: tuple[int, list[int]]) -> list[tuple[int, float]]:
        fold, places = fit
        rounds = [points[i].get("maxIter", classifier.getMaxIter()) for i in places]
        params = {**points[places[0]], "maxIter": max(rounds)}
        model = training_pipeline(inputs, classifier).fit(
            train.where(F.col("fold") != fold), {classifier.getParam(k): v for k, v in params.items()})
        scored = _score_by_rounds(model, train.where(F.col("fold") == fold), rounds)
        return [(i, evaluator.evaluate(df)) for i, df in zip(places, scored)]

    fits = [(fold, places) for fold in range(folds) for places in alike.values()]
    sums = [0.0] * len(points)
    try:
        with ThreadPoolExecutor(parallelism) as pool:
            for judged in pool.map(inheritable_thread_target(train.sparkSession)(judge), fits):
                for i, value in judged:
                    sums[i] += value
    finally:
        train.unpersist()
    return [s / folds for s in sums], len(fits)


def grid_search(train: DataFrame, inputs: list[str], make_classifier, grid: dict[str, list],
                metric: str = "areaUnderROC", folds: int = 3, fold_key: str = "line_id",
                seed: int = DEFAULT_SEED, parallelism: int = 4, n_trees_param: str | None = "numTrees",
                defaults: dict | None = None) -> TuningResult:
    """K-fold cross-validation over ``grid``, then a refit of the best point on all rows.

    ``metric`` is ``areaUnderROC`` (exact, from the probability of class 1.0)
    or ``f1`` (class-weighted F1 of the hard predictions). Grid points that
    resolve to the same model - e.g. ``sqrt`` and ``log2`` both meaning four
    of 14 features per split - are fitted once and share their metric, and so
    do boosted models that differ only in their number of rounds share a fit.
    The best point is the first in grid order with the largest mean metric.
    """
    defaults = defaults or {}
    classifier = make_classifier(seed=seed)
    points = expand_grid(grid)
    n_features = len(inputs)

    def effective(p):
        conf = {**defaults, **p}
        n_trees = conf.get(n_trees_param, 1) if n_trees_param else 1
        key = dict(conf)
        if "featureSubsetStrategy" in key:
            key["featureSubsetStrategy"] = features_per_split(key["featureSubsetStrategy"], n_features, n_trees)
        return tuple(sorted(key.items()))

    distinct, index_of = [], []
    seen = {}
    for p in points:
        k = effective(p)
        if k not in seen:
            seen[k] = len(distinct)
            distinct.append(p)
        index_of.append(seen[k])

    param_maps = [{classifier.getParam(name): value for name, value in p.items()} for p in distinct]
    if metric == "areaUnderROC":
        evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability",
                                                  metricName="areaUnderROC", numBins=0)
    elif metric == "f1":
        evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                      metricName="f1")
    else:
        raise ValueError(f"unsupported metric {metric}")
    folded = with_folds(train, fold_key, folds, seed)
    if isinstance(classifier, GBTClassifier):
        per_distinct, fits = _boosted_metrics(folded, inputs, classifier, distinct, evaluator, folds, parallelism)
        first = max(range(len(distinct)), key=lambda i: (per_distinct[i], -i))
        best_model = training_pipeline(inputs, classifier).fit(folded, param_maps[first])
    else:
        cv = CrossValidator(estimator=training_pipeline(inputs, classifier), estimatorParamMaps=param_maps,
                            evaluator=evaluator, numFolds=folds, foldCol="fold", parallelism=parallelism,
                            seed=seed)
        model = cv.fit(folded)
        per_distinct, fits, best_model = list(model.avgMetrics), len(distinct) * folds, model.bestModel
    metrics = [per_distinct[i] for i in index_of]
    best = max(range(len(points)), key=lambda i: (metrics[i], -i))
    return TuningResult(points=points, metrics=metrics, best_index=best, best_model=best_model,
                        metric_name=metric, fits=fits + 1)


def feature_importances(model: PipelineModel, names: list[str], spark: SparkSession) -> DataFrame:
    """``feature, slot, importance, rank`` of the fitted ensemble's impurity importances.

    Importances sum to 1; rank 1 is the largest, ties by slot ascending. The
    vector has one entry per feature, so it is small enough to return from the
    model as a table.
    """
    vec = model.stages[-1].featureImportances.toArray()
    order = sorted(range(len(names)), key=lambda i: (-vec[i], i))
    rank = {slot: r + 1 for r, slot in enumerate(order)}
    rows = [(names[i], i, float(vec[i]), rank[i]) for i in range(len(names))]
    return spark.createDataFrame(rows, "feature string, slot int, importance double, rank int")


def best_params(result: TuningResult, spark: SparkSession, names: list[str] | None = None) -> DataFrame:
    """The best grid point's tuned values as ``param, value`` text rows."""
    point = result.best_point
    names = names or list(point)
    return spark.createDataFrame([(n, str(point[n])) for n in names], "param string, value string")


def parameter_map(model: PipelineModel, spark: SparkSession) -> DataFrame:
    """Every parameter that the fitted ensemble was trained with, as ``param, value`` text rows.

    The values are read from the model itself. Booleans are ``true`` or
    ``false``, and an unset column name is empty.
    """
    def text(value) -> str:
        return str(value).lower() if isinstance(value, bool) else str(value)

    found = {p.name: v for p, v in model.stages[-1].extractParamMap().items()}
    return spark.createDataFrame([(n, text(v)) for n, v in sorted(found.items())], "param string, value string")
