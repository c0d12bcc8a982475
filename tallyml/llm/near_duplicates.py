"""Groups of near-duplicate documents by SimHash, found around anchor points.

Two 64-bit fingerprints are linked if they differ in few bits. To find the
links without comparing all pairs, the bits are cut into three segments. In at
least one of them, linked fingerprints differ in at most a third of the
allowed bits. The code words of a covering code serve as anchors in each
segment's space: every point is within the covering radius of its home anchor.
So a fingerprint is compared at its home anchor with all fingerprints that lie
within the covering radius plus the segment's share of bits of that anchor.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyml.llm.shared import components, written

#: (first bit, bits) of each segment. The first 15 bits are covered by the
#: Hamming code with radius 1, the others by themselves.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
RADIUS = 1
#: Fingerprints at one anchor that a task compares at once; more are dealt to several tasks.
BLOCK = 20_000
#: Pairs that are compared in one step.
PAIRS = 1 << 21


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """SimHash of the word shingles of ``text``, whose letters A-Z are lowered; 0 without words.

    A bit is 1 if it is set in more than half of the shingles' XXH64 values.
    A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words))) + np.arange(len(words))
    starts = np.append(0, ends[:-1] + 1)
    size, ones, total = min(shingle, len(words)), np.zeros(64, np.int64), len(words) - min(shingle, len(words)) + 1
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, 50_000):
        spans = zip(starts[at:min(at + 50_000, total)].tolist(), ends[at + size - 1:at + size - 1 + 50_000].tolist())
        hashes = np.array([digest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int.from_bytes(np.packbits(ones * 2 > total, bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """The columns of ``docs`` with ``fp`` (the 64 bits as a long) in place of ``text``; a null text has no words."""
    rest = docs.drop("text")

    def run(batches):
        for batch in batches:
            texts = batch.column(batch.num_columns - 1).cast(pa.binary()).to_pylist()
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([fingerprint(t or b"", shingle) for t in texts], pa.int64())], names)

    names = [*rest.columns, "fp"]
    return docs.select(*rest.columns, "text").mapInArrow(run, StructType([*rest.schema, StructField("fp", LongType())]))


def _syndromes() -> np.ndarray:
    """For each 15-bit value the number (1 to 15) of the bit whose flip gives a code word; 0: it is one."""
    values, out = np.arange(1 << 15), np.zeros(1 << 15, np.int64)
    for bit in range(15):
        out ^= ((values >> bit) & 1) * (bit + 1)
    return out


def _flips(bits: int, reach: int) -> list[np.ndarray]:
    """By syndrome, the flips of at most ``reach`` of ``bits`` bits that lead to an anchor."""
    found: list[list[int]] = [[] for _ in range(16)]
    for n in range(reach + 1):
        for chosen in combinations(range(bits), n):
            syndrome = 0
            for bit in chosen:
                syndrome ^= bit + 1 if bit < 15 else 0
            found[syndrome].append(sum(1 << bit for bit in chosen))
    return [np.array(x, np.int64) for x in found]


def anchored(fps: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and anchor within reach: ``anchor``, ``fp``, and whether it is ``home`` there."""
    reach = RADIUS + max_bits // len(SEGMENTS)

    def run(batches):
        syndromes, flips = _syndromes(), {bits: _flips(bits, reach) for _, bits in SEGMENTS}
        for batch in batches:
            for some in range(0, batch.num_rows, 5_000):
                fp = batch.column(0)[some:some + 5_000].to_numpy(zero_copy_only=False)
                for number, (first, bits) in enumerate(SEGMENTS):
                    point = (fp >> first) & ((1 << bits) - 1)
                    syndrome = syndromes[point & 0x7FFF]
                    home = point ^ np.where(syndrome > 0, 1 << np.maximum(syndrome - 1, 0), 0)
                    for s in range(16):
                        own = syndrome == s
                        anchors = (point[own][:, None] ^ flips[bits][s]).ravel()
                        same = np.repeat(home[own], len(flips[bits][s])) == anchors
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(anchors | (number << 32)), pa.array(np.repeat(fp[own], len(flips[bits][s]))), pa.array(same)],
                            ["anchor", "fp", "home"])

    return fps.select("fp").mapInArrow(run, "anchor long, fp long, home boolean")


def _blocks(sizes: np.ndarray, visits: np.ndarray):
    """Ranges of groups with about ``PAIRS`` pairs of a home and a visitor."""
    total, start = 0, 0
    for i, n in enumerate((sizes * visits).tolist()):
        if total and total + n > PAIRS:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(sizes):
        yield start, len(sizes)


def _linked(key: np.ndarray, fp: np.ndarray, home: np.ndarray, max_bits: int) -> set[tuple[int, int]]:
    """Links that connect what is within ``max_bits`` bits in each group of equal ``key`` (sorted, homes first)."""
    fp = fp.view(np.uint64)
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    stops = np.append(starts[1:], len(key))
    homes = np.add.reduceat(home.astype(np.int64), starts)
    use = (homes > 0) & (stops - starts > 1)
    starts, visits, homes = starts[use], (stops - starts)[use], homes[use]
    links: set[tuple[int, int]] = set()
    for a, b in _blocks(homes, visits):
        for lo in range(0, int(homes[a]) if b == a + 1 else 1, step := max(1, PAIRS // int(visits[a])) if b == a + 1 else 1):
            if b == a + 1:  # one group, which may be large: some homes at a time
                x = np.arange(starts[a] + lo, starts[a] + min(lo + step, int(homes[a])))
                left, right = np.repeat(x, visits[a]), np.tile(np.arange(starts[a], starts[a] + visits[a]), len(x))
            else:
                pairs = homes[a:b] * visits[a:b]
                within = np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
                left = np.repeat(starts[a:b], pairs) + within // np.repeat(visits[a:b], pairs)
                right = np.repeat(starts[a:b], pairs) + within % np.repeat(visits[a:b], pairs)
            near = (np.bitwise_count(fp[left] ^ fp[right]) <= max_bits) & (left != right)
            left, right = left[near], right[near]
            # Each visitor is tied to the first home it is near; that home to the visitor's other ones.
            order = np.lexsort((left, right))
            left, right = left[order], right[order]
            first = left[np.maximum.accumulate(np.where(np.append(True, right[1:] != right[:-1]), np.arange(len(left)), 0))] if len(left) else left
            ties = np.unique(np.concatenate([np.stack([first, right], 1), np.stack([first, left], 1)]), axis=0)
            ties = fp.view(np.int64)[ties]
            links.update(map(tuple, ties[ties[:, 0] != ties[:, 1]].tolist()))
    return links


def links(fps: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints that join all within ``max_bits`` bits of each other.

    Every pair of fingerprints that near is connected by links, directly or
    over others; of a dense cluster, only so many links are returned as
    connect it. Anchors with many fingerprints are compared in blocks by
    several tasks.
    """
    rows = written(anchored(fps, max_bits), "anchors")
    full = rows.groupBy("anchor").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    parts = F.coalesce(F.ceil(F.col("n") / BLOCK), F.lit(1)).cast("int")
    dealt = (rows.join(full.select("anchor", parts.alias("parts")), "anchor", "left")
             .withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("fp"), "parts").cast("int")))
    each = F.sequence(F.lit(0), F.col("parts") - 1)
    visitors = dealt.select("anchor", "fp", F.lit(False).alias("home"), F.explode(each).alias("i"), F.col("own").alias("j"))
    homes = dealt.where("home").select("anchor", "fp", "home", F.col("own").alias("i"), F.explode(each).alias("j"))
    cells = homes.union(visitors).select(F.xxhash64("anchor", "i", "j").alias("cell"), "fp", "home")

    def run(batches):
        held: list[np.ndarray] | None = None
        for batch in batches:
            new = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
            cut = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if cut:
                yield from _edges(_linked(*(x[:cut] for x in held), max_bits))
                held = [x[cut:] for x in held]
        if held is not None and len(held[0]):
            yield from _edges(_linked(*held, max_bits))

    together = cells.repartition("cell").sortWithinPartitions("cell", F.desc("home"))
    return together.mapInArrow(run, "a long, b long").distinct()


def _edges(found: set[tuple[int, int]]):
    if found:
        a, b = zip(*found)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def _rooted(distinct: DataFrame, max_bits: int) -> DataFrame:
    """``distinct`` fingerprints ``fp`` with the ``root`` of their group."""
    reached = components(links(distinct, max_bits)).withColumnRenamed("node", "fp")
    return distinct.join(reached, "fp", "left").withColumn("root", F.coalesce("root", "fp"))


def groups(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """The near-duplicate group of every document.

    Returns ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id of the documents that a chain of links
    reaches. Texts without words (null ones too) have fingerprint zero and
    are linked like others. Rows with the same id are separate rows of one
    document. A group whose ids are all null has a null ``component_id``.
    """
    marked = written(fingerprints(docs.select("doc_id", "text"), shingle), "fingerprints")
    rooted = _rooted(marked.groupBy("fp").agg(F.min("doc_id").alias("lowest")), max_bits)
    lowest = rooted.groupBy("root").agg(F.min("lowest").alias("component_id"))
    named = written(rooted.join(lowest, "root").select("fp", "component_id"), "groups")
    return marked.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, shingle: int = 5, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, the one with the smallest id.

    Rows are told apart by their place in the table, so different texts that
    share an id, or have none, all stay. A row without an id is kept only if
    its group has no row with one. Texts without words, null ones too, are
    one group, and an empty table gives an empty one. All columns are kept as
    they are, whatever their names.
    """
    # The caller's columns travel in one struct, so their names can't clash.
    whole = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("whole")
    rows = written(docs.select(whole, F.monotonically_increasing_id().alias("row")), "numbered-documents")
    texts = rows.select(F.col("whole.doc_id").alias("doc_id"), "row", F.col("whole.text").alias("text"))
    marked = written(fingerprints(texts, shingle), "fingerprints")
    rooted = _rooted(marked.select("fp").distinct(), max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = marked.join(rooted, "fp").groupBy("root").agg(first).select("first.row")
    return rows.join(kept, "row", "left_semi").select("whole.*")
