"""Streaming jobs on small landed files: final results equal the batch jobs,
also across a stop and a restart from the same checkpoint."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyml.operators import metrics as M
from tallyml.operators import text as T
from tallyml.streaming import jobs as S

POSTS_SCHEMA = "post_id long, account_id long, created_at timestamp, ingested_at timestamp, source string, text string"


def _posts(spark):
    # Made-up posts for the test: repeats, a late row, nulls and line breaks.
    base = dt.datetime(2020, 1, 1, 12, 0, 0)
    texts = ["The fox and the hound", "RT @x: the fox\r\nruns", None, "", "dont stop\nthe fox",
             "the the the", "fox\tbox fox", "Café Über fox", "and the end"]
    rows = []
    for i, t in enumerate(texts):
        created = base + dt.timedelta(hours=i)
        rows.append((i, i % 3, created, created + dt.timedelta(minutes=5), "web", t))
    rows.append((3, 0, base + dt.timedelta(hours=3), base + dt.timedelta(days=2), "web", ""))
    rows.append((0, 0, base - dt.timedelta(days=3), base + dt.timedelta(days=3), "web", "The fox and the hound"))
    return spark.createDataFrame(rows, POSTS_SCHEMA)


def _land(df, order, pieces=4):
    ordered = sorted(df.collect(), key=lambda r: r[order])
    size = (len(ordered) + pieces - 1) // pieces
    chunks = [ordered[i:i + size] for i in range(0, len(ordered), size)]
    return [df.sparkSession.createDataFrame(c, df.schema) for c in chunks]


def _run_twice(spark, df, order, tmp_path, start):
    landing = str(tmp_path / "landing")
    chunks = _land(df, order)
    half = len(chunks) // 2
    for c in chunks[:half]:
        c.coalesce(1).write.mode("append").parquet(landing)
    for stage in (1, 2):
        stream = spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(landing)
        start(stream).awaitTermination()
        if stage == 1:
            for c in chunks[half:]:
                c.coalesce(1).write.mode("append").parquet(landing)


def test_word_counts_resume(spark, tmp_path):
    posts = _posts(spark)
    table, ck = str(tmp_path / "counts"), str(tmp_path / "ck")
    _run_twice(spark, posts, "ingested_at", tmp_path, lambda s: S.start_word_counts(s, table, ck))
    assert sorted(S.current_word_counts(spark, table).collect()) == sorted(T.word_counts(posts).collect())


def test_replayed_batch_is_not_written_twice(spark, tmp_path):
    from tallyml.streaming.sinks import read_versions, write_batch
    df = spark.createDataFrame([("a", 1)], "word string, count long")
    table = str(tmp_path / "t")
    write_batch(df, table, 0)
    write_batch(df, table, 0)
    assert read_versions(spark, table).count() == 1


def test_newest_counts_are_found_without_sorting_all_versions(spark, tmp_path):
    from tallyml.streaming.sinks import latest_by_key, write_batch
    table, schema = str(tmp_path / "t"), "word string, count long, note string"
    write_batch(spark.createDataFrame([("a", 1, "x"), ("b", 2, "y"), (None, 3, "z")], schema), table, 0)
    write_batch(spark.createDataFrame([("a", 5, None), (None, 4, "w")], schema), table, 1)
    newest = latest_by_key(spark, table, ["word"])
    assert newest.columns == ["word", "count", "note"]
    assert {tuple(r) for r in newest.collect()} == {("a", 5, None), ("b", 2, "y"), (None, 4, "w")}
    plan = newest.select("word", "count")._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate(keys=[word" in plan and "SortAggregate(key=[word" not in plan


def test_stream_survives_a_stop_after_the_write(spark, tmp_path):
    """A stream that dies between writing a batch and committing it resumes with right counts."""
    from tallyml.streaming import jobs, sinks

    posts, table, checkpoint = (str(tmp_path / x) for x in ("posts", "table", "checkpoint"))
    spark.createDataFrame([("a b a",), ("b",)], "text string").coalesce(1).write.parquet(posts)
    stream = spark.readStream.schema("text string").parquet(posts)
    real = jobs.versioned_sink

    def broken(path):
        def sink(df, batch_id):
            real(path)(df, batch_id)
            raise RuntimeError("stopped after the write")
        return sink

    jobs.versioned_sink = broken
    try:
        with pytest.raises(Exception, match="stopped after the write"):
            jobs.start_word_counts(stream, table, checkpoint).awaitTermination()
    finally:
        jobs.versioned_sink = real
    jobs.start_word_counts(stream, table, checkpoint).awaitTermination()
    assert {tuple(r) for r in jobs.current_word_counts(spark, table).collect()} == {("a", 2), ("b", 2)}
    assert sinks.read_versions(spark, table).count() == 2


def test_top_words_republished(spark, tmp_path):
    posts = _posts(spark)
    stop = T.StopWords(spark.createDataFrame([("the",), ("and",)], "word string"))
    table, ck = str(tmp_path / "top"), str(tmp_path / "ck")
    _run_twice(spark, posts, "ingested_at", tmp_path,
               lambda s: S.start_top_content_words(s, stop, table, ck, k=3))
    expected = T.top_k(T.word_counts(posts, stop_words=stop), "word", 3).select("rank", "word", "count")
    assert sorted(S.current_top_words(spark, table).collect()) == sorted(expected.collect())


def test_top_words_update_the_counts_once_per_batch(spark, tmp_path):
    landing, table = str(tmp_path / "landing"), str(tmp_path / "top")
    stop = T.StopWords(spark.createDataFrame([("the",)], "word string"))
    updated = []
    for texts in (["a b b c c c", "the d"], ["a a a a b", "e the"], ["c d e f"]):
        spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).write.mode("append").parquet(landing)
        query = S.start_top_content_words(spark.readStream.schema("text string").parquet(landing), stop, table, str(tmp_path / "ck"), k=2)
        query.awaitTermination()
        updated += [p.stateOperators[0].numRowsUpdated for p in query.recentProgress if p.numInputRows]
    assert updated == [4, 3, 4]
    assert sorted(map(tuple, S.current_top_words(spark, table).select("rank", "word", "count").collect())) == [(1, "a", 5), (2, "c", 4)]


def test_model_metrics_stream(spark, tmp_path):
    rows = [("a", i, float(i % 2), (i % 7) / 7.0, float((i % 7) / 7.0 > 0.5)) for i in range(40)]
    rows += [("b", i, float(i % 3 == 0), (i % 5) / 5.0, float(i % 2)) for i in range(30)]
    scores = spark.createDataFrame(rows, "model string, record_id long, label double, score double, prediction double")
    table, ck = str(tmp_path / "conf"), str(tmp_path / "ck")
    _run_twice(spark, scores, "record_id", tmp_path, lambda s: S.start_model_metrics(s, table, ck))
    got = {r.model: r for r in S.current_model_metrics(spark, table).collect()}
    want = {r.model: r for r in M.classification_metrics(scores, ["model"]).collect()}
    for m in want:
        assert got[m].rows == scores.where(F.col("model") == m).count()
        for c in ["accuracy", "weighted_f1", "weighted_precision", "weighted_tpr", "weighted_fpr"]:
            assert got[m][c] == pytest.approx(want[m][c], rel=1e-12)


def test_late_rows_are_dropped_after_watermark(spark, tmp_path):
    posts = _posts(spark)
    path, ck = str(tmp_path / "hourly"), str(tmp_path / "ck")
    _run_twice(spark, posts, "ingested_at", tmp_path,
               lambda s: S.start_late_word_counts(s, path, ck, delay="1 hour"))
    out = spark.read.parquet(path)
    assert set(out.columns) == {"window_start", "window_end", "word", "count"}
    # The copy written three days earlier arrives last, far behind the watermark.
    assert out.where(F.col("window_start") < F.lit(dt.datetime(2020, 1, 1))).count() == 0


def _census_like(spark, n, offset):
    # Made-up record lines for the test: three numeric fields, two categories, a label.
    rows = []
    for i in range(n):
        a = 20 + (i * 7) % 50
        b = "?" if i % 11 == 0 else ["x", "y", "z"][i % 3]
        c = "n/a" if i % 13 == 0 else str((i * 31) % 1000)
        label = "hi" if (a > 45) != (i % 17 == 0) else "lo"
        if offset:
            label += "."
        rows.append((offset + i, f"{a}, {b}, {c}, {'p' if i % 2 else 'q'}, {label}"))
    rows.append((offset + n, "| comment"))
    rows.append((offset + n + 1, "1, x"))
    return spark.createDataFrame(rows, "line_id long, value string")


def test_census_preparation_stream_equals_batch(spark, tmp_path):
    from tallyml.operators.preparation import RecordPreparation
    fields, numeric, categorical = ["a", "b", "c", "d", "y"], ["a", "c"], ["b", "d"]
    train = _census_like(spark, 200, 0)
    test = _census_like(spark, 120, 10_000)
    prep = RecordPreparation(train, fields, numeric, categorical, "y", keys=["line_id"])
    prepared, quarantine, ck = str(tmp_path / "prepared"), str(tmp_path / "quarantine"), str(tmp_path / "ck")
    _run_twice(spark, test, "line_id", tmp_path,
               lambda s: S.start_census_preparation(s, prep, prepared, quarantine, ck))
    assert sorted(S.prepared_rows(spark, prepared).collect()) == sorted(prep.prepare(test).collect())
    rejected = S.prepared_rows(spark, quarantine)
    assert sorted(rejected.collect()) == sorted(prep.rejected(test).collect())
    assert rejected.count() > 0


def test_census_scoring_stream(spark, tmp_path):
    from tallyml.operators import models as ML
    from tallyml.operators.preparation import RecordPreparation
    fields, numeric, categorical = ["a", "b", "c", "d", "y"], ["a", "c"], ["b", "d"]
    train = _census_like(spark, 300, 0)
    test = _census_like(spark, 100, 10_000)
    prep = RecordPreparation(train, fields, numeric, categorical, "y", keys=["line_id"])
    model = ML.training_pipeline(prep.feature_columns(), ML.forest(numTrees=5, maxBins=8)).fit(prep.prepare(train))
    path, ck = str(tmp_path / "scores"), str(tmp_path / "ck")
    _run_twice(spark, test, "line_id", tmp_path,
               lambda s: S.start_census_scoring(s, prep, model, path, ck))
    got = sorted(spark.read.parquet(path).collect())
    want = sorted(ML.score(model, prep.prepare(test), ["line_id"]).collect())
    assert got == want and len(got) == prep.prepare(test).count()
