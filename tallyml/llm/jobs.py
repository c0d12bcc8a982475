"""Named corpus jobs over a folder of tables; each returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.llm import decontamination, language, lines, near_duplicates, packing, passages, quality, scoring, sharding, similar_sets, token_counts
from tallyml.llm.shared import documents
from tallyml.llm.tokenizing import tokenizer_path
from tallyml.session import run_folder
from tallyml.sources.tables import table_path


def _fold(count: int) -> Column:
    """A stable fold of a document, from its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % count


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of eight shards by its id."""
    return sharding.shard_rows(documents(spark, data_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash over four-word shingles differs in at most four bits."""
    return near_duplicates.groups(documents(spark, data_dir), shingle=4, max_bits=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a quarter of the documents is held out from learning."""
    docs, held_out = documents(spark, data_dir), _fold(4) == 2
    prototypes = language.learn(docs.where(~held_out))
    return language.identify(docs, prototypes, "doc_id", held_out.alias("held_out"))


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          cache: str | None = None, limit: int = 512) -> DataFrame:
    """Tokens of every document. Without ``cache``, the counts go to a new folder."""
    counts = token_counts.count(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
                                cache or f"{run_folder(spark, 'token-counts')}/cache")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without strings of 50 bytes that an earlier one has, as a digest."""
    return passages.remove_repeats(documents(spark, data_dir), least=50).drop("kept")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model learned from nine tenths of them."""
    return scoring.score(documents(spark, data_dir), _fold(10) != 0)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, exactly or with small edits."""
    return lines.remove_repeats(documents(spark, data_dir), report=True)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, one row per document and item."""
    return decontamination.leaks(documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "benchmark")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure every document and say which ones the quality rules keep."""
    docs = documents(spark, data_dir)
    return docs.select("doc_id", quality.measures(quality.references(docs)).alias("m")).select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words", "m.base_failed",
        "m.kept", "m.class_distance", "m.common_distance")


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into windows of 2,048 tokens; one row per piece, with a checksum of its ids."""
    pieces = packing.pack(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json", tokenizer_dir))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents of which 85% of the distinct four-word shingles are the same."""
    return similar_sets.groups(documents(spark, data_dir), shingle=4, percent=85)
