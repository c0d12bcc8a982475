"""Jobs that start from plain files: line ends, the spread over files, saved scorers and the quarantine."""

import random

import pytest
from pyspark.sql import functions as F

from tallyml.operators import models as ML
from tallyml.operators import text as T
from tallyml.operators.metrics import roc_auc
from tallyml.plans import file_jobs, text_jobs
from tallyml.sources.tables import write_version


def rows(df):
    return sorted(map(tuple, df.collect()))


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_text_report_equals_the_table_jobs(spark, sf0001, tmp_path, end):
    texts = [r.text for r in spark.read.parquet(f"{sf0001}/posts.parquet").select("text").collect() if r.text is not None]
    random.Random(1).shuffle(texts)
    cut = {"\n": 1, "\r\n": 3, "\r": 7}[end]
    for i in range(cut):
        (tmp_path / f"{i}.txt").write_bytes("".join(t + end for t in texts[i::cut]).encode())
    stop = T.StopWords(spark.read.parquet(f"{sf0001}/stop_words.parquet"))
    report = file_jobs.text_report(spark, str(tmp_path), stop)
    assert report.columns == ["report", "rank", "item", "count"]
    for name, job, item in (("letters", text_jobs.letter_counts, "letter"), ("words", text_jobs.word_counts_top30, "word"),
                            ("bigrams", text_jobs.bigram_counts_top30, "bigram"), ("content_words", text_jobs.top_content_words, "word")):
        assert rows(report.where(F.col("report") == name).drop("report")) == rows(job(spark, sf0001).select("rank", item, "count"))


def test_text_report_has_english_stop_words(spark, tmp_path):
    (tmp_path / "a.txt").write_text("The cat and the dog\n\nthe END")
    (tmp_path / "empty.txt").write_text("")
    report = file_jobs.text_report(spark, str(tmp_path)).where("report = 'content_words'")
    assert rows(report.select("rank", "item", "count")) == [(1, "cat", 1), (2, "dog", 1), (3, "end", 1)]


@pytest.fixture(scope="module")
def scorer(spark, sf001, tmp_path_factory):
    folder = tmp_path_factory.mktemp("scorer")
    lines = spark.read.parquet(f"{sf001}/census_train.parquet").select("value").collect()
    (folder / "train.txt").write_text("".join(r.value + "\n" for r in lines), newline="")
    file_jobs.train_census_scorer(spark, str(folder / "train.txt"), str(folder / "saved"))
    return str(folder / "saved")


def test_saved_scorer_ignores_income(spark, sf001, scorer, tmp_path):
    lines = [r.value for r in spark.read.parquet(f"{sf001}/census_test.parquet").select("value").collect()]
    scored = {}
    for name, change in (("given", lambda v: v), ("none", lambda v: v.rpartition(", ")[0] if v.count(", ") == 14 else v)):
        (tmp_path / f"{name}.txt").write_text("".join(change(v) + "\n" for v in lines), newline="")
        scored[name] = file_jobs.score_census_file(spark, str(tmp_path / f"{name}.txt"), scorer, str(tmp_path / name)).collect()
    assert sorted(r.score for r in scored["given"]) == sorted(r.score for r in scored["none"])
    assert all(r.prediction == float(r.score > 0.5) for r in scored["given"])
    assert set(r.value for r in scored["given"]) <= {v.rstrip("\r") for v in lines}
    labelled = spark.createDataFrame([(float("gt50k" in r.value), r.score) for r in scored["given"]], "label double, score double")
    assert roc_auc(labelled, []).first()["auc"] > 0.85


def test_lines_that_cannot_be_scored_are_kept_with_a_reason(spark, scorer, tmp_path):
    # Made-up records: one is fine, the others lack a number in different ways.
    good = "40, state-gov, 1000, bachelor, 13, married, sales, unmarried, group-a, male, 0, 0, 40, Nowhere, unknown"
    bad = {"short": "40, state-gov, 1000", "bad_number": good.replace("1000", "4O"), "missing_value": good.replace("1000", "?")}
    (tmp_path / "new.txt").write_text("\n".join(["|comment", "", good, good, *bad.values()]))
    scored = file_jobs.score_census_file(spark, str(tmp_path / "new.txt"), scorer, str(tmp_path / "out"))
    assert [r.value for r in scored.collect()] == [good, good]
    assert {r.reason: r.value for r in spark.read.parquet(str(tmp_path / "out/quarantine")).collect()} == bad


def test_parameter_map_rebuilds_the_forest(spark):
    data = spark.createDataFrame([(float(i % 2), float(i % 7), float(i % 5)) for i in range(200)], "label double, a double, b double")
    model = ML.training_pipeline(["a", "b"], ML.forest(numTrees=7, subsamplingRate=0.7)).fit(data)
    found = {r.param: r.value for r in ML.parameter_map(model, spark).collect()}
    assert len(found) == 20 and found["numTrees"] == "7" and found["bootstrap"] == "true" and found["leafCol"] == ""
    forest = ML.forest()
    values = {n: type(forest.getOrDefault(n))(v == "true" if v in ("true", "false") else v) for n, v in found.items()}
    again = ML.training_pipeline(["a", "b"], forest.copy({forest.getParam(n): v for n, v in values.items()})).fit(data)
    assert again.stages[-1].toDebugString.split("\n", 1)[1] == model.stages[-1].toDebugString.split("\n", 1)[1]


def test_catalog_table_has_the_newest_report_alone(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS newest_report")
    for n in (3, 5):
        write_version(spark.range(n), str(tmp_path), "newest_report")
        assert spark.table("newest_report").count() == n
    assert spark.read.parquet(str(tmp_path)).count() == 8
    with pytest.raises(ValueError):
        write_version(spark.range(2).withColumnRenamed("id", "other"), str(tmp_path), "newest_report")
    spark.sql("DROP TABLE newest_report")
