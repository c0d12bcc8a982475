"""The streaming jobs.

All stateful jobs keep their state in Spark's checkpointed state store and
emit, per micro-batch, only the keys that changed (``update`` mode).
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyml.functions.time import utc_date
from tallyml.operators import metrics as M
from tallyml.operators import models as ML
from tallyml.operators import text as T
from tallyml.operators.preparation import RecordPreparation
from tallyml.streaming.sinks import (all_batches, latest_batch, latest_by_key, multi_sink,
                                     versioned_sink, write_batch)


def _start(df: DataFrame, mode: str, checkpoint: str, sink, trigger: dict | None, name: str) -> StreamingQuery:
    writer = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
              .queryName(name).foreachBatch(sink))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start()


# ---------------------------------------------------------------- word counts

def start_word_counts(posts: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                      text: str = "text") -> StreamingQuery:
    """Exact running word counts; each batch writes the words whose count changed."""
    counts = T.word_counts(posts, text)
    return _start(counts, "update", checkpoint, versioned_sink(table), trigger, "word_counts")


def current_word_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """``word, count``: the current total of every word seen so far."""
    return latest_by_key(spark, table, ["word"])


def start_daily_word_counts(posts: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                            text: str = "text", event_time: str = "created_at") -> StreamingQuery:
    """Word counts per UTC day of event time; late posts update their own day.

    No watermark is set, so no late row is ever dropped and every day's
    state is kept.
    """
    days = posts.select(utc_date(event_time).alias("day"), text)
    counts = T.word_counts(days, text, by=["day"])
    return _start(counts, "update", checkpoint, versioned_sink(table), trigger, "daily_word_counts")


def current_daily_word_counts(spark: SparkSession, table: str) -> DataFrame | None:
    """``day, word, count``: the current count of every day and word."""
    return latest_by_key(spark, table, ["day", "word"])


def start_late_word_counts(posts: DataFrame, path: str, checkpoint: str, delay: str = "1 hour",
                           window: str = "1 hour", trigger: dict | None = None, text: str = "text",
                           event_time: str = "created_at") -> StreamingQuery:
    """Hourly word counts that drop posts arriving after the event-time watermark.

    The watermark trails the largest event time seen by ``delay``; a window
    is written once the watermark passes its end and its state is then
    released. Output goes to a parquet file sink (exactly once by the sink's
    own log): ``window_start, window_end, word, count``.
    """
    marked = posts.withWatermark(event_time, delay)
    toks = marked.select(F.window(event_time, window).alias("w"), F.explode(
        T.text_words(text)).alias("word"))
    counts = toks.groupBy("w", "word").agg(F.count(F.lit(1)).alias("count"))
    out = counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                        "word", "count")
    writer = (out.writeStream.outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).queryName("late_word_counts")
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


# ---------------------------------------------------------------- top words

def start_top_content_words(posts: DataFrame, stop_words: T.StopWords, table: str, checkpoint: str,
                            k: int = 20, trigger: dict | None = None, text: str = "text") -> StreamingQuery:
    """Republish the top ``k`` non-stop words after every batch.

    Counts only grow on an append-only stream, so the new top ``k`` is always
    among the previous top ``k`` and the top ``k`` of the words this batch
    changed. A previous count that has grown since is always outranked.
    """
    counts = T.word_counts(posts, text, stop_words=stop_words)

    def publish(updated: DataFrame, batch_id: int) -> None:
        # Each use of ``updated`` would update the running counts again, so it is used once.
        best = T.top_k(updated, "word", k).select("word", "count")
        previous = latest_batch(updated.sparkSession, table, before=batch_id)
        if previous is not None:
            both = previous.select("word", "count").unionByName(best).coalesce(1)  # at most 2k rows
            best = both.groupBy("word").agg(F.max("count").alias("count"))
        write_batch(T.top_k(best, "word", k).select("rank", "word", "count"), table, batch_id)

    return _start(counts, "update", checkpoint, publish, trigger, "top_content_words")


def current_top_words(spark: SparkSession, table: str) -> DataFrame | None:
    """``rank, word, count``: the most recently published top words."""
    return latest_batch(spark, table)


# ---------------------------------------------------------------- census

def start_census_preparation(lines: DataFrame, preparation: RecordPreparation, prepared_table: str,
                             quarantine_table: str, checkpoint: str,
                             trigger: dict | None = None) -> StreamingQuery:
    """Prepare arriving record lines with codes fitted once; quarantine the rest.

    ``lines`` must carry the preparation's key columns and raw ``value``.
    The codes are fixed when the preparation is fitted and never change
    while the stream runs; each batch appends its prepared rows and its
    rejected lines (with a reason) under its batch id.
    """
    sink = multi_sink({"prepared": (prepared_table, preparation.prepare),
                       "quarantine": (quarantine_table, preparation.rejected)})
    return _start(lines, "append", checkpoint, sink, trigger, "census_preparation")


def prepared_rows(spark: SparkSession, table: str) -> DataFrame | None:
    """Every prepared row written so far."""
    return all_batches(spark, table)


def start_census_scoring(lines: DataFrame, preparation: RecordPreparation, model: PipelineModel,
                         path: str, checkpoint: str, keys: list[str] | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Score arriving record lines with a fitted preparation and model.

    Appends ``keys..., label, score, prediction`` to a parquet file sink,
    whose own commit log makes every line appear exactly once.
    """
    keys = keys or ["line_id"]
    scored = ML.score(model, preparation.prepare(lines), keys)
    writer = (scored.writeStream.outputMode("append").format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).queryName("census_scoring")
              .trigger(**(trigger or {"availableNow": True})))
    return writer.start()


# ---------------------------------------------------------------- evaluation

def start_model_metrics(scores: DataFrame, table: str, checkpoint: str, trigger: dict | None = None,
                        by: list[str] | None = None) -> StreamingQuery:
    """Running confusion counts per model, label and prediction (the metrics' state)."""
    by = by or ["model"]
    counts = M.confusion_counts(scores, by)
    return _start(counts, "update", checkpoint, versioned_sink(table), trigger, "model_metrics")


def current_model_metrics(spark: SparkSession, table: str, by: list[str] | None = None) -> DataFrame | None:
    """``model, rows, accuracy, weighted_*`` from the current confusion counts."""
    by = by or ["model"]
    confusion = latest_by_key(spark, table, by + ["label", "prediction"])
    if confusion is None:
        return None
    rows = confusion.groupBy(*by).agg(F.sum("count").alias("rows"))
    metrics = M.class_weighted_metrics(confusion, by)
    return rows.join(metrics, by).select(*by, "rows", "accuracy", "weighted_f1", "weighted_precision",
                                         "weighted_tpr", "weighted_fpr")
