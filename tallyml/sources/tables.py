"""Parquet tables addressed as ``<folder>/<name>.parquet``, and table writers."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


# Largest table (in bytes of its files) that is spread over the cores before
# parsing when its files give fewer splits than there are cores.
SPREAD_MAX_BYTES = 1 << 30


def _total_bytes(spark: SparkSession, paths: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for p in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        total += hpath.getFileSystem(conf).getFileStatus(hpath).getLen()
    return total


def read_table(spark: SparkSession, data_dir: str, name: str, spread: bool = True) -> DataFrame:
    """Read the parquet table ``name`` from ``data_dir``.

    Only the columns a job selects are read (Catalyst prunes the scan below
    any repartition) and filters on plain columns are pushed into the
    parquet reader. With ``spread``, a small table (at most
    ``SPREAD_MAX_BYTES``) whose files give fewer input splits than the
    session's default parallelism - one stored as a single row group, say -
    is spread round-robin over that many partitions, so the parsing that
    follows the scan uses every core. Larger tables are read as they are:
    their splits already spread the work and a shuffle of the raw input
    would cost more than it saves.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if spread:
        cores = spark.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() < cores:
            files = df.inputFiles()
            if len(files) <= cores and _total_bytes(spark, files) <= SPREAD_MAX_BYTES:
                df = df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, fmt: str = "parquet",
                mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a typed table at a new ``path`` (an existing one is an error)."""
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_version(df: DataFrame, table: str, name: str | None = None) -> str:
    """Add ``df`` as the newest version of ``table`` and return the version.

    Each version goes to its own ``version=<time>-<id>`` folder, and nothing
    already written is deleted. :func:`read_latest` reads the newest. With
    ``name``, the catalog table of that name is switched to the new version
    after it is complete, so any reader of it sees exactly one report.
    """
    spark, version = df.sparkSession, f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{table.rstrip('/')}/version={version}"
    df.write.parquet(path)
    if name:
        if spark.catalog.tableExists(name):
            if spark.table(name).schema.simpleString() != spark.read.parquet(path).schema.simpleString():
                raise ValueError(f"{name} has other columns than the new report")
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.catalog.refreshTable(name)
        else:
            spark.catalog.createTable(name, path, "parquet")
    return version


def read_latest(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of a table written with :func:`write_version`."""
    versions = spark.read.parquet(table)
    newest = versions.agg(F.max("version")).first()[0]
    return versions.where(F.col("version") == newest).drop("version")
