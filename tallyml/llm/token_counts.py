"""Count tokens once per distinct text, with a cache of counts keyed by digests."""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.llm.shared import hinted, written
from tallyml.llm.tokenizing import STEP_CHARS, count_tokens, steps

CACHE = "digest binary, version string, n_tokens long"


def tokenizer_version(path: str) -> str:
    """A digest of the tokenizer file; counts of another version are never used."""
    with open(path, "rb") as file:
        return hashlib.file_digest(file, "sha256").hexdigest()


def _cached(spark: SparkSession, cache: str, version: str) -> DataFrame:
    try:
        stored = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], CACHE)
    return stored.where(F.col("version") == version).select("digest", "n_tokens").dropDuplicates(["digest"])


def count(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """The number of tokens of every text, encoding only what ``cache`` lacks.

    ``cache`` is the folder of a parquet table that grows with every call; it
    may not exist yet. A text is looked up by its SHA-256 digest and the
    digest of the file ``tokenizer``. Of the texts that are missing, one copy
    each is encoded and appended.

    Returns ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per input row. A
    null text counts as empty, and has no tokens.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumns(
        {"digest": F.unhex(F.sha2("text", 256)), "copy": F.xxhash64("doc_id")})
    thin = written(texts.select("doc_id", "digest", "copy", F.octet_length("text").cast("long").alias("n_bytes")), "digests")
    known = _cached(spark, cache, version)
    missing = written(thin.join(known, "digest", "left_anti").groupBy("digest").agg(F.min("copy").alias("copy")), "missing")

    def encode(batches):
        for batch in batches:
            digests, bodies = batch.column(0), batch.column(1).to_pylist()
            for part in steps(bodies, STEP_CHARS):
                yield pa.RecordBatch.from_arrays(
                    [digests[part], pa.array(count_tokens(bodies[part], tokenizer), pa.int64())], ["digest", "n_tokens"])

    distinct = texts.join(hinted(missing), ["digest", "copy"], "left_semi").select("digest", "text")
    new = distinct.mapInArrow(encode, "digest binary, n_tokens long").dropDuplicates(["digest"])
    new.select("digest", F.lit(version).alias("version"), "n_tokens").write.mode("append").parquet(cache)
    return thin.join(_cached(spark, cache, version), "digest").select("doc_id", "n_bytes", "n_tokens")
