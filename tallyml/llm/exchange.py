"""Look up keys of a text in counts or texts that other parts of the corpus hold.

Texts are written once, dealt into *parts* of bounded size. Each part sends
the distinct keys it has to *ranges* of the key space, where everything that
the corpus has about a key meets, and gets an answer for each key back. Keys
travel as packed arrays, so a key that most documents have takes one entry per
part, and no row per occurrence is shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.session import run_folder

#: Bytes of text that a part holds, on average.
PART_BYTES = 8 << 20
#: Spark's own limit of buckets; with more parts, a bucket has several.
MOST_BUCKETS = 100_000
MESSAGE = "to int, part int, keys binary, values binary"


def in_parts(docs: DataFrame, *columns: Column | str) -> tuple[DataFrame, int]:
    """``doc_id``, ``text`` (as bytes) and ``columns`` of ``docs``, with their ``part``; and the number of parts.

    The table is written bucketed by part, straight from the partitions of
    ``docs``, so neither writing it nor grouping it by part needs a shuffle.
    """
    spark, name = docs.sparkSession, f"parts_{uuid.uuid4().hex}"
    sizes = docs.groupBy(F.spark_partition_id()).agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 100).alias("n"))
    largest, partitions = sizes.agg(F.max("n"), F.count("*")).first()
    each = (largest or 0) // PART_BYTES + 1
    parts = max(partitions, 1) * each
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"), *columns,
                       F.monotonically_increasing_id().alias("row"))
    part = F.shiftright("row", 33) * each + F.col("row").bitwiseAND((1 << 33) - 1) % each
    (rows.withColumn("part", part.cast("int")).drop("row").write.bucketBy(min(parts, MOST_BUCKETS), "part")
     .option("path", f"{run_folder(spark, 'parts')}/table").saveAsTable(name))
    return spark.table(name), parts


def packed(values: np.ndarray) -> bytes:
    """Numbers with their bytes of equal weight side by side, which compresses well if most are small."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    rows = np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T
    return np.ascontiguousarray(rows).view(kind).reshape(-1)


def unpacked_keys(messages: pa.Table) -> list[np.ndarray]:
    """The keys of each message."""
    return [np.cumsum(unpacked(x, "<u8"), dtype=np.uint64) for x in messages.column("keys").to_pylist()]


def sent(part: int, parts: int, keys: np.ndarray, values: np.ndarray | None = None) -> Iterator[tuple]:
    """Messages with the sorted 64-bit ``keys`` and a value for each; key ranges are as many as parts."""
    ends = np.searchsorted(keys, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
    for to, (a, b) in enumerate(zip([0, *ends.tolist()], [*ends.tolist(), len(keys)])):
        if a < b:
            yield to, part, packed(np.diff(keys[a:b], prepend=np.uint64(0))), None if values is None else packed(values[a:b])


def table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows) if rows else [[] for _ in schema]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


MESSAGES = pa.schema([("to", pa.int32()), ("part", pa.int32()), ("keys", pa.binary()), ("values", pa.binary())])


def received(messages: pa.Table, kind: str, by: str = "to") -> np.ndarray:
    """The ``values`` of all ``messages`` in one array, in the order of the keys they answer."""
    order = np.argsort(messages.column(by).to_numpy())
    values = messages.column("values").to_pylist()
    return np.concatenate([unpacked(values[i], kind) for i in order] or [np.zeros(0, kind)])


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two 64-bit numbers each."""
    h = (a ^ (b >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


def eights(data: bytes) -> np.ndarray:
    """The eight bytes from each position of ``data`` on, as a number."""
    return np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
