"""Comparisons of models, segments and months against brute-force versions and SQL."""

import datetime
import random
from collections import Counter
from fractions import Fraction

import pytest

from tallyml.operators import features
from tallyml.operators import metrics as M
from tallyml.operators import text as T
from tallyml.plans import census_jobs, evaluation_jobs, model_jobs, text_jobs
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (evaluation_jobs.paired_model_comparison, evaluation_jobs.PAIRED_MODEL_COMPARISON_SQL),
    (evaluation_jobs.census_scoring_by_segment, evaluation_jobs.CENSUS_SCORING_BY_SEGMENT_SQL),
    (text_jobs.trending_content_words, text_jobs.TRENDING_CONTENT_WORDS_SQL)])
def test_job_matches_sql(spark, sf0001, folder, job, sql):
    data_dir = sf0001.replace("sf0.001", folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


def test_segments_of_one_field_equal_the_group_metrics(spark, sf0001):
    by_sex = evaluation_jobs.census_scoring_by_segment(spark, sf0001).where("field = 'sex'").drop("field")
    assert sorted(map(str, by_sex.toDF("model", "sex", "rows", "auc", "accuracy").collect())) == sorted(
        map(str, evaluation_jobs.metrics_by_census_group(spark, sf0001).collect()))


def test_paired_comparison(spark):
    r = random.Random(5)
    rows = [(m, i, float(r.random() < 0.5), i % 2.0) for m in ("b", "B", "a", "é") for i in range(60) if r.random() < 0.8]
    rows += [("alone", 1000, 1.0, 1.0), ("never", 1, 1.0, 1.0)]
    right = {(m, i): p == y for m, i, p, y in rows}
    expected = []
    for a in {m for m, *_ in rows}:
        for b in {m for m, *_ in rows}:
            both = Counter((right[a, i], right[b, i]) for m, i, *_ in rows if m == a and (b, i) in right)
            if a < b and both:
                x, y = both[True, False], both[False, True]
                expected.append((a, b, sum(both.values()), both[True, True], x, y, both[False, False], (x - y) ** 2 / (x + y) if x + y else None))
    r.shuffle(rows)
    df = spark.createDataFrame(rows + rows[::3], "model string, record_id long, prediction double, label double").repartition(3)
    assert sorted(map(tuple, M.paired_comparison(df).collect())) == sorted(expected)


def test_rising_words(spark):
    r = random.Random(6)
    months = [datetime.date(2019, 11, 1), datetime.date(2019, 12, 1), datetime.date(2020, 1, 1), datetime.date(2020, 3, 1), datetime.date(2020, 4, 1)]
    counts = {(m, w): r.choice([1, 2, 4, 8]) for m in months for w in "abcdefghij" if r.random() < 0.7}
    total = Counter()
    for (m, _), n in counts.items():
        total[m] += n
    expected = []
    for before, m in ((0, 1), (1, 2), (3, 4)):  # no month lies before the first and before March
        before, m = months[before], months[m]
        rise = {w: Fraction(n, total[m]) - Fraction(counts.get((before, w), 0), total[before]) for (x, w), n in counts.items() if x == m}
        best = sorted((-x, w) for w, x in rise.items() if x > 0)[:4]
        expected += [(m, i, w, counts[m, w], pytest.approx(float(-x))) for i, (x, w) in enumerate(best, 1)]
    df = spark.createDataFrame([(*k, n) for k, n in counts.items()], "month date, word string, count long")
    assert sorted(map(tuple, T.rising(df, 4).collect())) == expected


def test_codes_of_many_values(spark):
    train = spark.range(300_000).selectExpr("concat('v', id) AS a", "if(id % 3 = 0, 'x', 'y') AS b")
    codes = features.category_vocabulary(train, ["a", "b"])
    new = spark.createDataFrame([("v7", "x", 1), ("none", "y", 2), (None, None, 3)], "a string, b string, code int")
    found = {r["code"]: (r["a"], r["b"]) for r in features.with_codes(new, codes, ["a", "b"]).collect()}
    assert found[2] == (300_000.0, 0.0) and found[3] == (300_000.0, 2.0) and found[1][0] < 300_000 and found[1][1] == 1.0
    assert features.with_codes(new, codes, ["b"], unknown=False).where("code = 3").first()["b"] is None


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [
    (census_jobs.census_drift, census_jobs.CENSUS_DRIFT_SQL),
    (evaluation_jobs.score_calibration, evaluation_jobs.SCORE_CALIBRATION_SQL),
    (text_jobs.significant_phrases, text_jobs.SIGNIFICANT_PHRASES_SQL),
    (text_jobs.reposted_texts, text_jobs.REPOSTED_TEXTS_SQL)])
def test_further_job_matches_sql(spark, sf0001, folder, job, sql):
    data_dir = sf0001.replace("sf0.001", folder)
    assert_matches_sql(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("at_once", [1 << 16, 4])
def test_calibration_is_the_best_rising_fit(spark, monkeypatch, at_once):
    monkeypatch.setattr(M, "POOLED_AT_ONCE", at_once)
    r = random.Random(at_once)
    rows = [(m, r.randrange(25) / 8, float(r.random() < 0.5)) for m in ("a", None) for _ in range(80)]
    df = spark.createDataFrame(rows, "model string, score double, label double").repartition(3)
    found = {(x["model"], x["score"]): x for x in M.calibrated_scores(df, ["model"]).collect()}
    assert len(found) == len({x[:2] for x in rows})
    for model in ("a", None):
        scores = sorted({s for m, s, _ in rows if m == model})
        def mean(a, b):
            labels = [y for m, s, y in rows if m == model and a <= s <= b]
            return sum(labels) / len(labels)
        for s in scores:
            best = max(min(mean(a, b) for b in scores if b >= s) for a in scores if a <= s)
            assert found[model, s]["calibrated"] == pytest.approx(best)
            assert found[model, s]["positive_share"] == pytest.approx(mean(s, s))


def test_reposts(spark, tmp_path):
    at = datetime.datetime(2020, 1, 1)
    rows = [(5, 1, at, "Hello there\nworld"), (3, 2, at, "  RT @a.b: RT @c: hello THERE world!"), (9, 2, at + datetime.timedelta(1), "RT @x: Hello there world"),
            (9, 2, at + datetime.timedelta(1), "RT @x: Hello there world"), (10, 3, at, "rt @x: hello there world"), (11, 3, at, "RT @x: "), (12, 3, at, None),
            (13, 4, at, "once")]
    spark.createDataFrame(rows, "post_id long, account_id long, created_at timestamp, text string").write.parquet(str(tmp_path / "posts.parquet"))
    assert [tuple(r) for r in text_jobs.reposted_texts(spark, str(tmp_path)).collect()] == [("hello there world", 3, 2, 2, 3, 2)]


def test_learning_curve_grows(spark, sf0001):
    curve = {r["share"]: r for r in model_jobs.forest_learning_curve(spark, sf0001, (0.25, 1.0)).collect()}
    n = curve[1.0]["train_rows"]
    assert set(curve) == {0.25, 1.0} and abs(curve[0.25]["train_rows"] - n / 4) < 5 * (n / 4) ** 0.5
    assert all(0.5 < r[c] <= 1 for r in curve.values() for c in ("train_auc", "test_auc"))
