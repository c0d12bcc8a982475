"""Evaluation operators for scored rows: ROC, AUC, F-measure, class-weighted metrics.

Everything derives from two small aggregates:

* the **confusion counts** per group, label and prediction, for the hard
  metrics (accuracy, weighted F1/precision/TPR/FPR);
* the **score ladder** per group and distinct score: how many positive and
  negative rows score at or above it, for ROC curves, exact AUC (ties count
  one half) and F-measure by threshold.

The ladder is a running sum over scores in descending order. Each group is cut
into score ranges at approximate quantiles of its distinct scores. Every range
is summed in its own task and shifted by the totals of the ranges above it, so
no group, however large, is sorted in a single task. Cut points, totals and
shifts are tables that are joined to the scores.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score ranges of each group.
RANGES = 128


def _safe_div(num: Column, den: Column) -> Column:
    """``num / den`` with a zero (or NULL) denominator giving 0."""
    return F.coalesce(F.try_divide(num, den), F.lit(0.0))


# ---------------------------------------------------------------- confusion-based

def confusion_counts(scored: DataFrame, by: list[str], label: str = "label",
                     prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """Rows per group, label and prediction: ``by..., label, prediction, count``.

    With ``weight``, each row counts that many times (for pre-folded copies).
    """
    n = F.sum(weight).cast("long") if weight else F.count(F.lit(1))
    return scored.groupBy(*by, label, prediction).agg(n.alias("count"))


def class_weighted_metrics(confusion: DataFrame, by: list[str], label: str = "label",
                           prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted F1, precision, TPR and FPR per group.

    For class k (the distinct labels) of N rows: n_k rows have label k, p_k
    predict k, tp_k both, w_k = n_k / N. accuracy = sum tp_k / N; weighted F1
    = sum w_k 2 tp_k / (n_k + p_k); weighted precision = sum w_k tp_k / p_k;
    weighted TPR = sum w_k tp_k / n_k; weighted FPR = sum w_k (p_k - tp_k) /
    (N - n_k). A zero denominator gives 0. Works on the confusion counts,
    which have at most groups x classes^2 rows.
    """
    by_label = confusion.groupBy(*by, F.col(label).alias("_k")).agg(
        F.sum("count").alias("n_k"),
        F.sum(F.when(F.col(label) == F.col(prediction), F.col("count")).otherwise(0)).alias("tp_k"))
    by_pred = confusion.groupBy(*by, F.col(prediction).alias("_k")).agg(F.sum("count").alias("p_k"))
    cls = join_on(by_label, by_pred, [*by, "_k"], "left").withColumn("p_k", F.coalesce("p_k", F.lit(0)))
    total = F.sum("n_k").over(Window.partitionBy(*by)) if by else F.sum("n_k").over(Window.partitionBy())
    cls = cls.withColumn("_n", total)
    w = F.col("n_k") / F.col("_n")
    return cls.groupBy(*by).agg(
        (F.sum("tp_k") / F.first("_n")).alias("accuracy"),
        F.sum(w * _safe_div(2 * F.col("tp_k"), F.col("n_k") + F.col("p_k"))).alias("weighted_f1"),
        F.sum(w * _safe_div(F.col("tp_k"), F.col("p_k"))).alias("weighted_precision"),
        F.sum(w * _safe_div(F.col("tp_k"), F.col("n_k"))).alias("weighted_tpr"),
        F.sum(w * _safe_div(F.col("p_k") - F.col("tp_k"), F.col("_n") - F.col("n_k"))).alias("weighted_fpr"))


def classification_metrics(scored: DataFrame, by: list[str], label: str = "label",
                           prediction: str = "prediction", weight: str | None = None) -> DataFrame:
    """:func:`class_weighted_metrics` straight from scored rows."""
    return class_weighted_metrics(confusion_counts(scored, by, label, prediction, weight), by, label,
                                  prediction)


def paired_comparison(scored: DataFrame, name: str = "model", record: str = "record_id", label: str = "label",
                      prediction: str = "prediction") -> DataFrame:
    """For each pair of models, on how many shared records both, one or neither is right.

    Each record is gathered once with what every model made of it. Records
    with the same outcome are then counted together, and only these few
    outcomes are spread into pairs. Copies of a row count once.
    ``chi_square`` is McNemar's statistic (above 3.84 a difference is chance in
    fewer than one in twenty cases), NULL if the models never differ. A row without a label or prediction
    counts as wrong.
    """
    right = F.coalesce(F.col(label) == F.col(prediction), F.lit(False))
    outcomes = (scored.groupBy(record).agg(F.sort_array(F.collect_set(F.struct(F.col(name).alias("model"), right.alias("right")))).alias("all"))
                .groupBy("all").agg(F.count(F.lit(1)).alias("n")))
    pairs = outcomes.select("n", "all", F.explode("all").alias("a")).select("n", "a", F.explode("all").alias("b")).where("a.model < b.model")

    def records(condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col("n")).otherwise(0))

    counts = pairs.groupBy(F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")).agg(
        F.sum("n").alias("records"), records("a.right AND b.right").alias("both_right"), records("a.right AND NOT b.right").alias("only_a_right"),
        records("b.right AND NOT a.right").alias("only_b_right"), records("NOT a.right AND NOT b.right").alias("both_wrong"))
    a, b = F.col("only_a_right").cast("double"), F.col("only_b_right").cast("double")
    return counts.withColumn("chi_square", F.try_divide((a - b) * (a - b), a + b))


# ---------------------------------------------------------------- the score ladder

def score_ladder(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
                 positive: float = 1.0, negative: float = 0.0,
                 ranges: int = RANGES, weight: str | None = None) -> DataFrame:
    """Per group and distinct score (descending): counts at or above it.

    Returns ``by..., score, pos, neg, pos_ge, neg_ge, point, P, Q, D`` where
    ``pos``/``neg`` are the positive/negative rows with exactly this score,
    ``pos_ge``/``neg_ge`` those scoring at or above it, ``point`` the score's
    1-based position from the highest, and ``P``, ``Q``, ``D`` the group's
    positives, negatives and distinct scores. With ``weight`` each row counts
    that many times. With no ``by`` the whole input is one group.
    """
    if not by:
        whole = score_ladder(scored.withColumn("_all", F.lit(0)), ["_all"], score, label, positive,
                             negative, ranges, weight)
        return whole.drop("_all")
    lab = F.col(label)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    agg = (scored.where(F.col(score).isNotNull())
           .groupBy(*by, F.col(score).alias("score"))
           .agg(F.sum(F.when(lab == positive, w).otherwise(0)).alias("pos"),
                F.sum(F.when(lab == negative, w).otherwise(0)).alias("neg")))
    # A score is in the range of the cuts below it; the cuts are sorted.
    cuts = agg.groupBy(*by).agg(F.percentile_approx(F.col("score").cast("double"), [i / ranges for i in range(1, ranges)] or [0.5], 10_000).alias("_cuts"))
    below = F.size(F.filter("_cuts", lambda c: c < F.col("score"))) if ranges > 1 else F.lit(0)
    agg = join_on(agg, cuts, by).withColumn("_b", below).drop("_cuts")

    sums = agg.groupBy(*by, "_b").agg(F.sum("pos").alias("_p"), F.sum("neg").alias("_n"), F.count(F.lit(1)).alias("_d"))
    group = Window.partitionBy(*by)
    above = group.orderBy(F.desc("_b")).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(*by, "_b", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c + "_above") for c in ("_p", "_n", "_d")],
                          F.sum("_d").over(group).alias("D"), F.sum("_p").over(group).alias("P"), F.sum("_n").over(group).alias("Q"))
    down = Window.partitionBy(*by, "_b").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = agg.select("*", F.sum("pos").over(down).alias("_pc"), F.sum("neg").over(down).alias("_nc"), F.row_number().over(down).alias("_rc"))
    return join_on(summed, offsets, [*by, "_b"]).select(
        *by, "score", "pos", "neg", (F.col("_pc") + F.col("_p_above")).alias("pos_ge"), (F.col("_nc") + F.col("_n_above")).alias("neg_ge"),
        (F.col("_rc") + F.col("_d_above")).cast("int").alias("point"), "D", "P", "Q")


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the result keeps the left keys once.

    The right side's keys are renamed first, so the join also works when
    both sides derive from the same DataFrame. At least one key is needed.
    """
    if not keys:
        raise ValueError("join_on needs at least one key")
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_r_{k}")) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def auc_from_ladder(ladder: DataFrame, by: list[str], name: str = "auc") -> DataFrame:
    """Exact ROC area per group: the share of positive-negative pairs in which
    the positive scores higher, ties counting one half; NULL if a class is empty."""
    neg_below = F.col("Q") - F.col("neg_ge")
    pairs = F.col("pos") * (neg_below + 0.5 * F.col("neg"))
    agg = ladder.groupBy(*by).agg(F.sum(pairs).alias("_w"), F.first("P").alias("_P"), F.first("Q").alias("_Q"))
    return agg.select(*by, F.when((F.col("_P") > 0) & (F.col("_Q") > 0),
                                  F.col("_w") / (F.col("_P").cast("double") * F.col("_Q"))).alias(name))


def roc_auc(scored: DataFrame, by: list[str], score: str = "score", label: str = "label",
            name: str = "auc", weight: str | None = None) -> DataFrame:
    """Exact ROC area of ``score`` per group (ties count one half)."""
    return auc_from_ladder(score_ladder(scored, by, score, label, weight=weight), by, name)


def roc_points(ladder: DataFrame, by: list[str]) -> DataFrame:
    """The exact ROC curve: ``by..., point, threshold, fpr, tpr`` with both end points.

    Point 0 is (0, 0) with a NULL threshold, then one point per distinct
    score from the highest, then (1, 1) with a NULL threshold.
    """
    inner = ladder.select(*by, F.col("point"), F.col("score").alias("threshold"),
                          _safe_div(F.col("neg_ge"), F.col("Q")).alias("fpr"),
                          _safe_div(F.col("pos_ge"), F.col("P")).alias("tpr"))
    groups = ladder.select(*by, "D").distinct()
    start = groups.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                          F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = groups.select(*by, (F.col("D") + 1).cast("int").alias("point"),
                        F.lit(None).cast("double").alias("threshold"),
                        F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return start.unionByName(inner).unionByName(end)


def roc_curve(scored: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """Exact ROC curve per group (see :func:`roc_points`)."""
    return roc_points(score_ladder(scored, by, score, label), by)


def downsampled_ladder(ladder: DataFrame, max_points: int = 1000) -> DataFrame:
    """Every ``ceil(D / max_points)``-th distinct score counted from the lowest.

    The lowest score is always kept and at most ``max_points`` remain; each
    kept row keeps its exact counts, and ``point`` is renumbered from 1.
    """
    step = F.ceil(F.col("D") / max_points)
    kept = ladder.where(((F.col("D") - F.col("point")) % step) == 0)
    first = F.col("D") - step * F.floor((F.col("D") - 1) / step)
    n_kept = F.floor((F.col("D") - 1) / step) + 1
    return kept.withColumn("point", ((F.col("point") - first) / step + 1).cast("int")) \
        .withColumn("D", n_kept.cast("long"))


def roc_curve_downsampled(scored: DataFrame, by: list[str], max_points: int = 1000,
                          score: str = "score", label: str = "label") -> DataFrame:
    """The ROC curve thinned to at most ``max_points`` exact points plus both end points."""
    return roc_points(downsampled_ladder(score_ladder(scored, by, score, label), max_points), by)


def trapezoid_area(curve: DataFrame, by: list[str]) -> DataFrame:
    """Area under a curve given as ordered ``point, fpr, tpr`` rows per group."""
    w = Window.partitionBy(*by).orderBy("point")
    seg = curve.select(*by, "fpr", "tpr", F.lag("fpr").over(w).alias("_f0"), F.lag("tpr").over(w).alias("_t0"))
    return seg.groupBy(*by).agg(
        F.sum(F.coalesce((F.col("fpr") - F.col("_f0")) * (F.col("tpr") + F.col("_t0")) / 2, F.lit(0.0)))
        .alias("area"))


def binned_ladder(ladder: DataFrame, by: list[str], max_bins: int = 1000) -> DataFrame:
    """The ladder thinned to at most ``max_bins`` exact points, one per bin of consecutive scores.

    Bins hold about equal shares of the rows of both classes, and a score with
    more rows than a bin's share has a bin of its own. A group with at most
    ``max_bins`` distinct scores keeps them all.
    """
    half = max(max_bins // 2, 1)  # one half for even bins, the other for heavy scores

    def share(pos, neg):  # in units of a bin's share
        return (F.coalesce(_safe_div(F.col(pos), F.col("P")), F.lit(0.0)) + F.coalesce(_safe_div(F.col(neg), F.col("Q")), F.lit(0.0))) * half / 2

    few = F.col("D") <= max_bins
    bins = ladder.select("*", F.when(few, F.col("point")).otherwise(F.least(F.ceil(share("pos_ge", "neg_ge")), F.lit(half))).alias("_bin"),
                         (~few & (share("pos", "neg") >= 1)).alias("_heavy"))
    return bins.groupBy(*by, "_bin", "_heavy").agg(
        F.min("score").alias("score"), *[F.max(c).alias(c) for c in ("pos_ge", "neg_ge", "point", "P", "Q", "D")]).drop("_bin", "_heavy")


def roc_auc_binned(scored: DataFrame, by: list[str], max_bins: int = 1000,
                   score: str = "score", label: str = "label", name: str = "auc") -> DataFrame:
    """ROC area from at most ``max_bins`` score bins: the trapezoid area under
    the curve through the bins' ends (see :func:`binned_ladder`). NULL when a class is empty. The thinned curve has at most
    ``max_bins + 2`` points per group, so the area window is bounded."""
    ladder = score_ladder(scored, by, score, label)
    curve = roc_points(binned_ladder(ladder, by, max_bins), by)
    area = trapezoid_area(curve, by)
    valid = ladder.groupBy(*by).agg(((F.first("P") > 0) & (F.first("Q") > 0)).alias("_ok"))
    return join_on(area, valid, by).select(*by, F.when(F.col("_ok"), F.col("area")).alias(name))


def f_measure_by_threshold(ladder: DataFrame, by: list[str], *keep: str) -> DataFrame:
    """Positive-class precision, recall and F-measure when ``score >= threshold`` is positive.

    Columns of ``ladder`` named in ``keep`` stay.
    """
    precision = _safe_div(F.col("pos_ge"), F.col("pos_ge") + F.col("neg_ge"))
    recall = _safe_div(F.col("pos_ge"), F.col("P"))
    out = ladder.select(*by, F.col("score").alias("threshold"), precision.alias("precision"),
                        recall.alias("recall"), *keep)
    f = _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f_measure", f)


def best_threshold(ladder: DataFrame, by: list[str]) -> DataFrame:
    """Per group the threshold with the largest F-measure (ties: the largest threshold).

    Thresholds are compared by ``2 tp / (tp + fp + P)``. That is the F-measure
    in a single division, so equal ones are exactly equal. The maximum of a
    struct is an ordinary partial aggregate, so the search needs no sort.
    """
    fm = f_measure_by_threshold(ladder.withColumn("_exact", 2 * F.col("pos_ge") / (F.col("pos_ge") + F.col("neg_ge") + F.col("P"))),
                                by, "_exact")
    exact = F.when(F.col("f_measure").isNotNull(), F.col("_exact"))
    best = fm.groupBy(*by).agg(F.max(F.struct(exact, "threshold", "f_measure")).alias("_b"))
    return best.select(*by, F.col("_b.threshold").alias("threshold"), F.col("_b.f_measure").alias("f_measure"))


def apply_threshold(scored: DataFrame, thresholds: DataFrame, by: list[str], score: str = "score") -> DataFrame:
    """Re-predict with each group's threshold: 1.0 when ``score >= threshold``.

    ``thresholds`` has one row per group; Spark chooses the join.
    """
    keep = [scored[c] for c in scored.columns if c != "prediction"]
    if not by:
        rows = thresholds.select("threshold").limit(2).collect()
        if len(rows) != 1:
            raise ValueError("expected exactly one threshold")
        t = F.lit(rows[0]["threshold"]).cast("double")
        return scored.select(*keep, t.alias("threshold"), (F.col(score) >= t).cast("double").alias("prediction"))
    side = thresholds.select(*by, F.col("threshold").alias("_threshold"))
    joined = join_on(scored.select(*keep), side, by)
    return joined.select(*[c for c in scored.columns if c != "prediction"],
                         F.col("_threshold").alias("threshold"),
                         (F.col(score) >= F.col("_threshold")).cast("double").alias("prediction"))


def largest_share_gap(ladder: DataFrame, by: list[str], name: str = "distance") -> DataFrame:
    """How far the two classes' score distributions are apart (Kolmogorov-Smirnov); NULL if one is empty.

    It is the largest difference, over all scores, between the shares of the classes at or above it.
    """
    gap = F.abs(F.try_divide("pos_ge", "P") - F.try_divide("neg_ge", "Q"))
    return ladder.groupBy(*by).agg(F.first("P").alias("positives"), F.first("Q").alias("negatives"), F.max(gap).alias(name))


# ---------------------------------------------------------------- calibration

# Distinct scores that are pooled in one task at first.
POOLED_AT_ONCE = 1 << 16


def _pools(sums: list, rows: list) -> list[int]:
    """Where each pool of adjacent entries starts, after all neighbours whose means would fall are merged."""
    starts, total, count = [], [], []
    for i, (s, n) in enumerate(zip(sums, rows)):
        starts.append(i)
        total.append(s)
        count.append(n)
        while len(total) > 1 and total[-2] * count[-1] >= total[-1] * count[-2]:
            starts.pop()
            s, n = total.pop(), count.pop()
            total[-1] += s
            count[-1] += n
    return starts


def calibrated_scores(scored: DataFrame, by: list[str], score: str = "score", label: str = "label") -> DataFrame:
    """The share of positives at each distinct score, and the best fit to it that never falls as scores rise.

    Returns ``by..., score, rows, positive_share, calibrated``. The fit
    (isotonic regression by least squares) merges neighbouring scores into
    pools. Pools of a part of the scores stay together in the whole fit. So
    ranges of scores are pooled in tasks of their own, and only those pools
    are merged per group.
    """
    ladder = score_ladder(scored, by, score, label)
    placed = ladder.select(*by, "score", "pos", (F.col("pos") + F.col("neg")).alias("rows"), F.floor(F.col("point") / POOLED_AT_ONCE).alias("_range"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(*by).schema)

    def pooled(table: pa.Table, order: str, result: str) -> pa.Table:
        table = table.sort_by(order)
        starts = _pools(table.column("pos").to_pylist(), table.column("rows").to_pylist())
        lowest = np.repeat(table.column(order).to_numpy()[starts], np.diff([*starts, table.num_rows]))
        return table.append_column(result, pa.array(lowest, pa.float64()))

    first = placed.groupBy(*by, "_range").applyInArrow(
        lambda t: pooled(t, "score", "_pool"), f"{kinds}, score double, pos long, rows long, _range long, _pool double")
    pools = first.groupBy(*by, "_pool").agg(F.sum("pos").alias("pos"), F.sum("rows").alias("rows"))
    merged = pools.groupBy(*by).applyInArrow(lambda t: pooled(t, "_pool", "_final"), f"{kinds}, _pool double, pos long, rows long, _final double")
    together = Window.partitionBy(*by, "_final")
    values = merged.select(*by, "_pool", (F.sum("pos").over(together) / F.sum("rows").over(together)).alias("calibrated"))
    return join_on(first, values, [*by, "_pool"]).select(*by, "score", "rows", (F.col("pos") / F.col("rows")).alias("positive_share"), "calibrated")
