"""Helpers that several corpus operators share: written steps and components."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.session import run_folder
from tallyml.sources.tables import table_path

#: ASCII white space, the separators of words: space and the codes 9 to 13.
SPACES = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new table in the shared folder and read back.

    Later steps start from these files, so a lost executor costs a re-read
    and not a recomputation, and values such as row numbers stay fixed.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def components(links: DataFrame) -> DataFrame:
    """Connected components of the links ``(a, b)``, both of type long.

    Returns one row ``(node, root)`` per linked node; the root is the
    smallest node of its component. Nodes are repeatedly hung on the smallest
    node around them (large-star and small-star steps), which needs a number
    of rounds logarithmic in the number of nodes. Each round is two
    aggregated joins and its result is written, so nothing is collected and
    the lineage stays short. An empty input gives an empty result; links of a
    node with itself and repeated links don't matter.
    """
    a, b = F.col("a"), F.col("b")
    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    seen = None
    while True:
        pairs = written(pairs, "components")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                pairs.select("v", "v").distinct())
        seen = state
        around = pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = around.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = small.union(lowest).distinct()


def hinted(table: DataFrame, most: int = 500_000) -> DataFrame:
    """A written ``table`` marked for broadcast if it has at most ``most`` (short) rows; else as it is, for a shuffled join."""
    return F.broadcast(table) if table.count() <= most else table
