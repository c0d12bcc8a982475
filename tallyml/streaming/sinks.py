"""Idempotent micro-batch sinks and readers for their versioned tables."""

from __future__ import annotations

import time
import uuid
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def batch_path(table: str, batch_id: int) -> str:
    return f"{table.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one attempt at a micro-batch to a folder of its own.

    After a failure, Structured Streaming replays the last batch with the same
    id. It is then written again, as its state is only committed if its rows
    are consumed. Readers take the newest attempt of each batch, so what a
    broken or repeated attempt left behind never counts.
    """
    attempt = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    df.write.parquet(f"{batch_path(table, batch_id)}/attempt={attempt}")


def versioned_sink(table: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function appending each batch's rows under its batch id."""
    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, table, batch_id)
    return sink


def multi_sink(outputs: dict[str, tuple[str, Callable[[DataFrame], DataFrame]]]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing several derived tables per batch.

    ``outputs`` maps a name to (table folder, function of the batch). The
    batch is persisted while the outputs are derived from it, then released.
    """
    def sink(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for table, derive in outputs.values():
                write_batch(derive(df), table, batch_id)
        finally:
            df.unpersist()
    return sink


def read_versions(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest attempt of all batches of a table, with their ``batch_id``; None before the first batch."""
    if not _fs_exists(spark, table):
        return None
    attempts = spark.read.parquet(table)
    newest = attempts.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return attempts.join(newest, ["batch_id", "attempt"], "left_semi").drop("attempt")


def latest_by_key(spark: SparkSession, table: str, keys: list[str]) -> DataFrame | None:
    """The newest row of every key of a versioned table (``batch_id`` dropped).

    Running aggregates emitted in update mode carry the key's current total,
    so the newest row per key is the current value. One aggregation by key
    with ``max_by`` - no window over all versions of a key. Each value has a
    ``max_by`` of its own: Spark hashes numbers, but would sort all versions
    by key to aggregate structs.
    """
    versions = read_versions(spark, table)
    if versions is None:
        return None
    values = [c for c in versions.columns if c not in keys and c != "batch_id"]
    newest = versions.groupBy(*keys).agg(F.max("batch_id"), *[F.max_by(c, "batch_id").alias(c) for c in values])
    return newest.select(*keys, *values)


def latest_batch(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The rows of the newest batch of a versioned table, or of the newest one ``before`` a batch id."""
    if not _fs_exists(spark, table):
        return None
    attempts = spark.read.parquet(table)
    if before is not None:
        attempts = attempts.where(F.col("batch_id") < before)
    newest = attempts.agg(F.max(F.struct("batch_id", "attempt")).alias("newest")).first()["newest"]
    found = F.lit(False) if newest is None else (F.col("batch_id") == newest["batch_id"]) & (F.col("attempt") == newest["attempt"])
    return attempts.where(found).drop("batch_id", "attempt")


def all_batches(spark: SparkSession, table: str) -> DataFrame | None:
    """Every row of every batch of an append-only versioned table (``batch_id`` dropped)."""
    versions = read_versions(spark, table)
    return None if versions is None else versions.drop("batch_id")
