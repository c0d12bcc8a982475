"""Evaluation jobs over scored records (``model_scores``).

``model_scores`` holds ``model, record_id, label, score, prediction``: a
model's probability of class 1.0 and its hard prediction for each test
record. Every row counts, repeated rows included, unless a job says
otherwise. The ``*_SQL`` constants state each exact result in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.functions.records import field, is_record_line, null_if_missing, split_fields, strip_trailing
from tallyml.operators import metrics as M
from tallyml.session import run_folder
from tallyml.sources.records import CENSUS_CATEGORICAL, CENSUS_FIELDS
from tallyml.sources.tables import read_latest, read_table, write_version

BY_MODEL = ["model"]


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


# Per model and distinct score: label counts, then pairwise sums over distinct scores.
_SCORE_CTE = r"""
s_ AS (SELECT model, score, sum(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS pos,
              sum(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS neg
       FROM model_scores GROUP BY model, score),
tot_ AS (SELECT model, sum(pos) AS P, sum(neg) AS Q, count(*) AS D FROM s_ GROUP BY model),
lad_ AS (SELECT s_.*, sum(pos) OVER w AS pos_ge, sum(neg) OVER w AS neg_ge,
                row_number() OVER w AS point
         FROM s_ WINDOW w AS (PARTITION BY model ORDER BY score DESC
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
fm_ AS (SELECT l.model, l.score AS threshold,
               coalesce(pos_ge / nullif(pos_ge + neg_ge, 0), 0) AS precision,
               coalesce(pos_ge / nullif(t.P, 0), 0) AS recall
        FROM lad_ l JOIN tot_ t USING (model)),
fmf_ AS (SELECT *, coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f_measure FROM fm_),
best_ AS (SELECT model, arg_max(threshold, (f_measure, threshold)) AS threshold, max(f_measure) AS f_measure
          FROM fmf_ GROUP BY model)
"""


def _pairwise_auc_sql(score: str, name: str) -> str:
    """CTEs ending in ``<name>_``: the pairwise ROC area of ``score`` per model."""
    p, q, pq = f"{name}_p_", f"{name}_q_", f"{name}_pq_"
    return f"""
{p} AS (SELECT model, {score} AS s, count(*) AS n FROM model_scores WHERE label = 1 GROUP BY 1, 2),
{q} AS (SELECT model, {score} AS s, count(*) AS n FROM model_scores WHERE label = 0 GROUP BY 1, 2),
{pq} AS (SELECT {p}.model,
                sum({p}.n * {q}.n * CASE WHEN {p}.s > {q}.s THEN 1.0 WHEN {p}.s = {q}.s THEN 0.5 ELSE 0 END)
                / (sum({p}.n * {q}.n)) AS {name}
         FROM {p} JOIN {q} USING (model) GROUP BY {p}.model),
{name}_ AS (SELECT m.model, {pq}.{name} FROM (SELECT DISTINCT model FROM model_scores) m
            LEFT JOIN {pq} USING (model))
"""


# ---------------------------------------------------------------- ROC area

def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC area of each model's scores, ties counting half: ``model, auc``."""
    return M.roc_auc(_scores(spark, data_dir), BY_MODEL)


ROC_AUC_SQL = "WITH " + _pairwise_auc_sql("score", "auc") + "SELECT model, auc FROM auc_"


def hard_prediction_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each model's 0/1 predictions: ``model, hard_auc``."""
    return M.roc_auc(_scores(spark, data_dir), BY_MODEL, score="prediction", name="hard_auc")


HARD_PREDICTION_AUC_SQL = "WITH " + _pairwise_auc_sql("prediction", "hard_auc") + \
    "SELECT model, hard_auc FROM hard_auc_"


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area of each model from at most 1,000 score bins: ``model, auc``."""
    return M.roc_auc_binned(_scores(spark, data_dir), BY_MODEL, 1000)


# ---------------------------------------------------------------- hard metrics

def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per model, label and prediction: ``model, label, prediction, count``."""
    return M.confusion_counts(_scores(spark, data_dir), BY_MODEL)


CONFUSION_COUNTS_SQL = """
SELECT model, label, prediction, CAST(count(*) AS BIGINT) AS count FROM model_scores GROUP BY 1, 2, 3"""


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and class-weighted F1, precision, TPR, FPR per model."""
    return M.classification_metrics(_scores(spark, data_dir), BY_MODEL)


_CLASS_CTE = r"""
n_ AS (SELECT model, count(*) AS N FROM model_scores GROUP BY model),
k_ AS (SELECT model, label AS k, count(*) AS n_k, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS tp_k
       FROM model_scores GROUP BY model, label),
pk_ AS (SELECT model, prediction AS k, count(*) AS p_k FROM model_scores GROUP BY model, prediction),
cls_ AS (SELECT k_.model, k_.k, n_k, tp_k, coalesce(p_k, 0) AS p_k, N
         FROM k_ JOIN n_ USING (model) LEFT JOIN pk_ ON pk_.model = k_.model AND pk_.k = k_.k),
cm_ AS (SELECT model, sum(tp_k) / max(N) AS accuracy,
               sum(n_k / N * coalesce(2 * tp_k / nullif(n_k + p_k, 0), 0)) AS weighted_f1,
               sum(n_k / N * coalesce(tp_k / nullif(p_k, 0), 0)) AS weighted_precision,
               sum(n_k / N * coalesce(tp_k / nullif(n_k, 0), 0)) AS weighted_tpr,
               sum(n_k / N * coalesce((p_k - tp_k) / nullif(N - n_k, 0), 0)) AS weighted_fpr
        FROM cls_ GROUP BY model)
"""

CLASSIFICATION_METRICS_SQL = "WITH " + _CLASS_CTE + "SELECT * FROM cm_"


def model_metrics(scored: DataFrame, by: list[str]) -> DataFrame:
    """Every evaluation figure per group under its own name.

    ``rows, auc, hard_auc, accuracy, weighted_f1, weighted_precision,
    weighted_tpr, weighted_fpr``: the areas come from the score ladder and the
    rest (row counts included) from one set of confusion counts, all small
    per-group aggregates joined on the group key.
    """
    confusion = M.confusion_counts(scored, by)
    rows = confusion.groupBy(*by).agg(F.sum("count").alias("rows"))
    cm = M.class_weighted_metrics(confusion, by)
    auc = M.roc_auc(scored, by)
    hard = M.roc_auc(confusion, by, score="prediction", name="hard_auc", weight="count")
    out = M.join_on(M.join_on(M.join_on(rows, auc, by), hard, by), cm, by)
    return out.select(*by, "rows", "auc", "hard_auc", "accuracy", "weighted_f1", "weighted_precision",
                      "weighted_tpr", "weighted_fpr")


def model_metrics_report(spark: SparkSession, data_dir: str, report_path: str | None = None,
                         report_table: str | None = None) -> DataFrame:
    """The per-model report, written as a typed table and read back.

    The report becomes the newest version of the table at ``report_path``
    (by default a new folder under the checkpoint folder). A catalog table
    ``report_table`` then has this report alone, for any reader.
    """
    report = model_metrics(_scores(spark, data_dir), BY_MODEL)
    path = report_path or run_folder(spark, "model_metrics_report") + "/report"
    write_version(report, path, report_table)
    return read_latest(spark, path)


MODEL_METRICS_REPORT_SQL = "WITH " + _pairwise_auc_sql("score", "auc") + "," + \
    _pairwise_auc_sql("prediction", "hard_auc") + "," + _CLASS_CTE + """
SELECT model, CAST(N AS BIGINT) AS rows, auc, hard_auc, accuracy, weighted_f1, weighted_precision,
       weighted_tpr, weighted_fpr
FROM n_ JOIN auc_ USING (model) JOIN hard_auc_ USING (model) JOIN cm_ USING (model)"""


# ---------------------------------------------------------------- curves and thresholds

def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC curve of each model: ``model, point, threshold, fpr, tpr``."""
    return M.roc_curve(_scores(spark, data_dir), BY_MODEL)


ROC_CURVE_SQL = "WITH " + _SCORE_CTE + r"""
SELECT model, 0 AS point, CAST(NULL AS DOUBLE) AS threshold, 0.0 AS fpr, 0.0 AS tpr FROM tot_
UNION ALL
SELECT l.model, CAST(point AS INTEGER), score, coalesce(neg_ge / nullif(Q, 0), 0), coalesce(pos_ge / nullif(P, 0), 0)
FROM lad_ l JOIN tot_ USING (model)
UNION ALL
SELECT model, CAST(D + 1 AS INTEGER), CAST(NULL AS DOUBLE), 1.0, 1.0 FROM tot_"""


def roc_curve_downsampled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's ROC curve thinned to at most 1,000 exact points plus both end points."""
    return M.roc_curve_downsampled(_scores(spark, data_dir), BY_MODEL, 1000)


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, threshold, precision, recall, f_measure`` at every distinct score."""
    return M.f_measure_by_threshold(M.score_ladder(_scores(spark, data_dir), BY_MODEL), BY_MODEL)


F_MEASURE_BY_THRESHOLD_SQL = "WITH " + _SCORE_CTE + "SELECT * FROM fmf_"


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """``model, threshold, f_measure``: the F-measure-maximising threshold (ties: largest)."""
    return M.best_threshold(M.score_ladder(_scores(spark, data_dir), BY_MODEL), BY_MODEL)


BEST_THRESHOLD_SQL = "WITH " + _SCORE_CTE + "SELECT model, threshold, f_measure FROM best_"


def thresholded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (model, record) re-predicted with the model's best threshold.

    The threshold uses all rows; copies of a (model, record) pair are then
    folded to one row before the re-prediction.
    """
    scores = _scores(spark, data_dir)
    best = M.best_threshold(M.score_ladder(scores, BY_MODEL), BY_MODEL).select("model", "threshold")
    unique = scores.dropDuplicates(["model", "record_id"]).select("model", "record_id", "label", "score")
    return M.apply_threshold(unique, best, BY_MODEL)


THRESHOLDED_PREDICTIONS_SQL = "WITH " + _SCORE_CTE + r"""
SELECT DISTINCT m.model, m.record_id, m.label, m.score, b.threshold,
       CAST(m.score >= b.threshold AS DOUBLE) AS prediction
FROM model_scores m JOIN best_ b USING (model)"""


def metrics_by_census_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and accuracy of each model within each sex group of the scored records.

    Scores are matched to the census test lines by ``record_id = line_id``;
    the group is the record's cleaned ``sex`` field, NULL forming its own
    group. Copies of a score row are folded into one weighted row before the
    join, so a record repeated any number of times is one row per model on
    the join's shuffle.
    """
    lines = read_table(spark, data_dir, "census_test").select("line_id", strip_trailing("value").alias("_t"))
    sex_index = CENSUS_FIELDS.index("sex")
    groups = lines.where(is_record_line("_t")).select(
        "line_id", null_if_missing(field(split_fields("_t"), sex_index)).alias("sex"))
    folded = (_scores(spark, data_dir).groupBy("model", "record_id", "label", "score", "prediction")
              .agg(F.count(F.lit(1)).alias("_w")))
    matched = folded.join(groups, folded["record_id"] == groups["line_id"], "inner").drop("line_id")
    by = ["model", "sex"]
    correct = F.when(F.col("prediction") == F.col("label"), F.col("_w")).otherwise(0)
    rows = matched.groupBy(*by).agg(F.sum("_w").alias("rows"), F.sum(correct).alias("_c"))
    rows = rows.select(*by, "rows", (F.col("_c") / F.col("rows")).alias("accuracy"))
    auc = M.roc_auc(matched, by, weight="_w")
    return M.join_on(rows, auc, by, "left").select("model", "sex", "rows", "auc", "accuracy")


METRICS_BY_CENSUS_GROUP_SQL = r"""
WITH g AS (SELECT line_id, NULLIF(string_split(rtrim(value, ' ' || chr(9) || chr(13)), ', ')[10], '?') AS sex
           FROM census_test
           WHERE length(rtrim(value, ' ' || chr(9) || chr(13))) > 0
             AND NOT starts_with(rtrim(value, ' ' || chr(9) || chr(13)), '|')),
m AS (SELECT s.*, g.sex FROM model_scores s JOIN g ON s.record_id = g.line_id),
p_ AS (SELECT model, sex, score AS s, count(*) AS n FROM m WHERE label = 1 GROUP BY 1, 2, 3),
q_ AS (SELECT model, sex, score AS s, count(*) AS n FROM m WHERE label = 0 GROUP BY 1, 2, 3),
pq_ AS (SELECT p_.model, p_.sex,
               sum(p_.n * q_.n * CASE WHEN p_.s > q_.s THEN 1.0 WHEN p_.s = q_.s THEN 0.5 ELSE 0 END)
               / sum(p_.n * q_.n) AS auc
        FROM p_ JOIN q_ ON p_.model = q_.model AND p_.sex IS NOT DISTINCT FROM q_.sex
        GROUP BY p_.model, p_.sex),
r AS (SELECT model, sex, count(*) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM m GROUP BY model, sex)
SELECT r.model, r.sex, CAST(r.rows AS BIGINT) AS rows, pq_.auc, r.accuracy
FROM r LEFT JOIN pq_ ON r.model = pq_.model AND r.sex IS NOT DISTINCT FROM pq_.sex"""


def census_scoring_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC area and accuracy of each model for every value of the categorical census fields.

    Returns ``model, field, value, rows, auc, accuracy``; NULL is a value of
    its own. Score rows are joined to their record once. What they have in
    common per field, value and score is then counted, and one score ladder
    gives the areas of all segments.
    """
    lines = read_table(spark, data_dir, "census_test").select("line_id", strip_trailing("value").alias("_t"))
    pieces = lines.where(is_record_line("_t")).select("line_id", split_fields("_t").alias("_p"))
    values = F.array(*[F.struct(F.lit(f).alias("field"), null_if_missing(field("_p", CENSUS_FIELDS.index(f))).alias("value"))
                       for f in CENSUS_CATEGORICAL])
    records = pieces.select("line_id", values.alias("segments"))
    folded = (_scores(spark, data_dir).groupBy("model", "record_id", "label", "score", "prediction")
              .agg(F.count(F.lit(1)).alias("_w")))
    by = ["model", "field", "value"]
    matched = (folded.join(records, folded["record_id"] == records["line_id"])
               .select("model", "label", "score", "prediction", "_w", F.explode("segments").alias("_s"))
               .select("model", "_s.field", "_s.value", "label", "score", "prediction", "_w")
               .groupBy(*by, "label", "score", "prediction").agg(F.sum("_w").alias("_w")))
    right = F.when(F.col("prediction") == F.col("label"), F.col("_w")).otherwise(0)
    rows = matched.groupBy(*by).agg(F.sum("_w").alias("rows"), (F.sum(right) / F.sum("_w")).alias("accuracy"))
    return M.join_on(rows, M.roc_auc(matched, by, weight="_w"), by, "left").select(*by, "rows", "auc", "accuracy")


_TRIMMED = "rtrim(value, ' ' || chr(9) || chr(13))"
CENSUS_SCORING_BY_SEGMENT_SQL = f"""
WITH g AS (SELECT line_id, string_split({_TRIMMED}, ', ') AS p FROM census_test
           WHERE length({_TRIMMED}) > 0 AND NOT starts_with({_TRIMMED}, '|')),
f AS ({" UNION ALL ".join(f"SELECT line_id, '{f}' AS field, NULLIF(p[{CENSUS_FIELDS.index(f) + 1}], '?') AS value FROM g" for f in CENSUS_CATEGORICAL)}),
m AS (SELECT s.model, f.field, f.value, s.label, s.score, s.prediction FROM model_scores s JOIN f ON s.record_id = f.line_id),
p_ AS (SELECT model, field, value, score AS s, count(*) AS n FROM m WHERE label = 1 GROUP BY ALL),
q_ AS (SELECT model, field, value, score AS s, count(*) AS n FROM m WHERE label = 0 GROUP BY ALL),
a AS (SELECT p_.model, p_.field, p_.value,
             sum(p_.n * q_.n * CASE WHEN p_.s > q_.s THEN 1.0 WHEN p_.s = q_.s THEN 0.5 ELSE 0 END) / sum(p_.n * q_.n) AS auc
      FROM p_ JOIN q_ ON p_.model = q_.model AND p_.field = q_.field AND p_.value IS NOT DISTINCT FROM q_.value GROUP BY ALL),
r AS (SELECT model, field, value, CAST(count(*) AS BIGINT) AS rows, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
      FROM m GROUP BY ALL)
SELECT r.model, r.field, r.value, r.rows, a.auc, r.accuracy
FROM r LEFT JOIN a ON r.model = a.model AND r.field = a.field AND r.value IS NOT DISTINCT FROM a.value"""


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often only one of two models is right on the same records, and whether that exceeds chance."""
    return M.paired_comparison(_scores(spark, data_dir))


PAIRED_MODEL_COMPARISON_SQL = """
WITH s AS (SELECT DISTINCT model, record_id, prediction = label AS r FROM model_scores),
c AS (SELECT a.model AS model_a, b.model AS model_b, count(*) AS records,
             count(*) FILTER (WHERE a.r AND b.r) AS both_right, count(*) FILTER (WHERE a.r AND NOT b.r) AS only_a_right,
             count(*) FILTER (WHERE b.r AND NOT a.r) AS only_b_right, count(*) FILTER (WHERE NOT a.r AND NOT b.r) AS both_wrong
      FROM s a JOIN s b ON a.record_id = b.record_id AND a.model < b.model GROUP BY 1, 2)
SELECT *, (only_a_right - only_b_right) ** 2 / nullif(only_a_right + only_b_right, 0) AS chi_square FROM c"""


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each model's scores mapped to observed shares of high incomes that never fall as scores rise."""
    return M.calibrated_scores(_scores(spark, data_dir), BY_MODEL)


# The value at s is the largest over a <= s of the smallest over b >= s of the mean label from a to b.
SCORE_CALIBRATION_SQL = """
WITH d AS (SELECT model, score, CAST(count(*) AS BIGINT) AS rows, sum(label) AS pos FROM model_scores GROUP BY 1, 2),
c AS (SELECT *, sum(rows) OVER w AS n, sum(pos) OVER w AS p FROM d WINDOW w AS (PARTITION BY model ORDER BY score)),
m AS (SELECT a.model, a.score AS a, b.score AS b, (b.p - a.p + a.pos) / (b.n - a.n + a.rows) AS mean
      FROM c a JOIN c b ON a.model = b.model AND a.score <= b.score),
s AS (SELECT model, b AS score, min(mean) OVER (PARTITION BY model, a ORDER BY b DESC) AS least FROM m)
SELECT model, score, rows, pos / rows AS positive_share, calibrated
FROM d JOIN (SELECT model, score, max(least) AS calibrated FROM s GROUP BY 1, 2) USING (model, score)"""
