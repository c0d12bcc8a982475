"""Assign rows to shards by jump consistent hashing, and number them there."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyml.llm.shared import written


def _next_jump(key: Column, at: Column) -> Column:
    """The next larger shard count at which ``key`` leaves shard ``at``."""
    draw = F.shiftrightunsigned(F.xxhash64(key, at), 33) + 1  # 1 to 2^31
    return F.floor((at + 1) * F.lit(float(1 << 31)) / draw)


def _walk(key: Column, start: Column, steps: int, shards: int) -> Column:
    def jump(at, _):
        target = _next_jump(key, at)
        return F.when(target < shards, target).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, jump)


def shard_of(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of a stable key, without a ring table.

    Only the key and the shard count decide. With one more shard, a key
    either keeps its shard or moves to the new one. A null key has a shard
    like any other value. A key jumps about ln(shards) times; the few that
    jump more often than 64 times take a longer walk.
    """
    first = F.lit(0).cast("long")
    if shards == 1:
        return first.cast("int")
    if shards <= 65:
        return _walk(key, first, shards - 1, shards).cast("int")
    near = _walk(key, first, 64, shards)
    return F.when(_next_jump(key, near) >= shards, near).otherwise(_walk(key, near, shards - 1, shards)).cast("int")


def grown_shard_of(key: Column, shard: Column, shards: int) -> Column:
    """The shard of ``key`` once there is one shard more than ``shards``."""
    return F.when(_next_jump(key, shard.cast("long")) == shards, F.lit(shards)).otherwise(shard).cast("int")


def number_in_shards(rows: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add a gapless number from 0 within each shard, in the order of the input.

    Rows are numbered within each input partition and shard, and shifted by
    the rows of the partitions before, so a shard that holds most rows is
    still numbered by many tasks. The rows are written once to fix their
    order; pass only the columns that are needed.
    """
    fixed = written(rows.withColumn("_order", F.monotonically_increasing_id()), "shards")
    part = F.shiftright("_order", 33)
    before = Window.partitionBy(shard).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (fixed.groupBy(shard, part.alias("_part")).agg(F.count("*").alias("_n"))
              .select(shard, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_shift")))
    within = Window.partitionBy(shard, "_part").orderBy("_order")
    return (fixed.withColumn("_part", part).withColumn(slot, F.row_number().over(within) - 1)
            .join(shifts, [shard, "_part"]).withColumn(slot, F.col(slot) + F.col("_shift"))
            .drop("_order", "_part", "_shift"))


def shard_rows(docs: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every row of ``docs`` in one of ``shards`` shards by its key.

    Returns the key, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``grown_shard`` (its place with one shard more) and ``slot``
    (its gapless number within the shard). A null text counts as empty. Rows
    with the same key share a shard. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    placed = docs.select(F.col(key), (F.octet_length(body) + 1).cast("long").alias("size"),
                         F.crc32(body.cast("binary")).alias("text_crc32"),
                         shard_of(F.col(key), shards).alias("shard"))
    grown = placed.withColumn("grown_shard", grown_shard_of(F.col(key), F.col("shard"), shards))
    return number_in_shards(grown)
