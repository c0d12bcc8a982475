"""Jobs that start from plain files: text reports, and scoring of census record files.

A path may name a file, a folder or a pattern. Lines end at CRLF, LF or a
lone CR, and results don't depend on how the lines are spread over files.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.operators import models as ML
from tallyml.operators import text as T
from tallyml.operators.preparation import RecordPreparation
from tallyml.session import run_folder
from tallyml.sources.lines import read_lines
from tallyml.sources.records import CENSUS_CATEGORICAL, CENSUS_FIELDS, CENSUS_LABEL, CENSUS_NUMERIC
from tallyml.sources.tables import write_table


def text_report(spark: SparkSession, path: str, stop_words: T.StopWords | None = None, top: int = 30,
                top_content: int = 20) -> DataFrame:
    """Four ranked frequency reports of the text files at ``path``: ``report, rank, item, count``.

    ``letters`` has all letters, ``words`` and ``bigrams`` the ``top`` most
    frequent ones, and ``content_words`` the ``top_content`` words that aren't
    stop words (by default Spark's English list). The word counts are written
    once and serve both word reports. Empty files give no rows.
    """
    lines, stop_words = read_lines(spark, path), stop_words or T.StopWords.english(spark)
    counts_path = run_folder(spark, "text_report") + "/word_counts"
    write_table(T.word_counts(lines, "value"), counts_path)
    counts = spark.read.parquet(counts_path)
    reports = {
        "letters": T.rank_all(T.letter_counts(lines, "value"), "letter"),
        "words": T.top_k(counts, "word", top),
        "bigrams": T.top_k(T.ngram_counts(lines, "value", 2, name="bigram"), "bigram", top),
        "content_words": T.top_k(stop_words.drop_from(counts), "word", top_content),
    }
    parts = [df.select(F.lit(name).alias("report"), "rank", F.col([c for c in df.columns if c not in ("rank", "count")][0]).alias("item"), "count")
             for name, df in reports.items()]
    return parts[0].unionAll(parts[1]).unionAll(parts[2]).unionAll(parts[3])


def train_census_scorer(spark: SparkSession, path: str, out_dir: str) -> None:
    """Fit the category codes and a forest on the record files at ``path``, and save both to the new folder ``out_dir``."""
    lines = read_lines(spark, path)
    preparation = RecordPreparation(lines, CENSUS_FIELDS, CENSUS_NUMERIC, CENSUS_CATEGORICAL, CENSUS_LABEL)
    prepared_path = run_folder(spark, "census_scorer") + "/prepared"
    write_table(preparation.prepare(lines), prepared_path)
    forest = ML.training_pipeline(preparation.feature_columns(), ML.forest()).fit(spark.read.parquet(prepared_path))
    preparation.save(spark, f"{out_dir}/preparation")
    forest.save(f"{out_dir}/forest")


def score_census_file(spark: SparkSession, path: str, scorer_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score the record files at ``path`` with the saved scorer: ``value, score, prediction``.

    ``value`` is the record's line. Incomes are ignored and may be missing or
    wrong. Record lines without all six numbers can't be scored; they go to
    ``<out_dir>/quarantine`` as ``reason, value``. Blank lines and comments
    are no records. Both outputs come from one pass over the files.
    """
    preparation = RecordPreparation.load(spark, f"{scorer_dir}/preparation")
    forest = PipelineModel.load(f"{scorer_dir}/forest")
    out_dir = out_dir or run_folder(spark, "census_file_scoring")
    records = preparation.encode_all(read_lines(spark, path), labelled=False)
    write_table(records, f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    write_table(records.where("reason is not null").select("reason", "value"), f"{out_dir}/quarantine")
    score = F.get(vector_to_array("probability"), 1)
    return forest.transform(records.where("reason is null")).select(
        "value", score.alias("score"), (score > 0.5).cast("double").alias("prediction"))
