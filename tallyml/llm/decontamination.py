"""Find benchmark items in documents with SimHash windows of the items' size."""

from __future__ import annotations

import string
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

SHINGLE = 5
SIMILARITY = 0.8
#: Sizes of windows in words, each about 1.3 times the one before. An item is
#: searched by windows of the largest size that fits, which together cover it.
#: So edits that gather in some places of a long item leave other windows whole.
SIZES = (5, 7, 9, 12, 16, 21, 27, 35, 46)
#: Fingerprints have four blocks of 16 bits. If two differ in at most 11 bits,
#: one of their blocks differs in at most 2; blocks are looked up with those flips.
BLOCKS, FLIPS, RADIUS = 4, 2, 11
#: Benchmark items that are searched in one pass over the documents.
ITEMS_PER_PASS = 20_000
#: Words that are fingerprinted at once.
WORDS_AT_ONCE = 1 << 16

LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())
PUNCTUATION = string.punctuation.encode()
LANES, TOP = np.uint64(0x0101010101010101), np.uint64(0x8080808080808080)


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of a text's words, in lower case and without ASCII punctuation."""
    words = (text or "").encode("utf-8", "replace").translate(LOWER, PUNCTUATION).split()
    return np.fromiter(map(crc32, words), np.uint64, len(words))


def _mixed(words: np.ndarray, count: int) -> np.ndarray:
    """A 64-bit hash of every ``count`` adjacent words."""
    n = max(len(words) - count + 1, 0)
    out = np.zeros(n, np.uint64)
    for k in range(count):
        out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


class _Counters:
    """Running counts of each bit over the word pairs of a text; eight counters share a number."""

    def __init__(self, words: np.ndarray):
        pairs = _mixed(words, 2)
        self.sums = [np.append(np.uint64(0), np.cumsum((pairs >> np.uint64(k)) & LANES)) for k in range(8)]

    def fingerprints(self, size: int) -> np.ndarray:
        """SimHash of every window of ``size`` words: the bits set in more than half of its word pairs."""
        pairs = size - 1
        lift = LANES * np.uint64(127 - pairs // 2)  # takes a counter over half to its top bit
        out = np.zeros(max(len(self.sums[0]) - pairs, 0), np.uint64)
        for k, total in enumerate(self.sums):
            out |= (((total[pairs:] - total[:len(out)] + lift) & TOP) >> np.uint64(7)) << np.uint64(k)
        return out


@dataclass
class _Size:
    """The items searched with windows of one size: fingerprint, item and place in the item."""

    fps: list[int] = field(default_factory=list)
    items: list[int] = field(default_factory=list)
    places: list[int] = field(default_factory=list)

    def index(self) -> None:
        """For each block and each of its values, the fingerprints that have it within ``FLIPS`` bits."""
        flips = np.array([sum(1 << b for b in x) for n in range(FLIPS + 1) for x in combinations(range(16), n)])
        self.fp_array, self.lists = np.array(self.fps, np.uint64), []
        for block in range(BLOCKS):
            values = ((self.fp_array >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)[:, None] ^ flips
            order = np.argsort(values.ravel(), kind="stable")
            starts = np.searchsorted(values.ravel()[order], np.arange((1 << 16) + 1))
            self.lists.append((starts[:-1], np.diff(starts), order // len(flips)))

    def near(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a window and a fingerprint here that differ in at most ``RADIUS`` bits."""
        found = []
        for block, (starts, counts, entries) in enumerate(self.lists):
            value = ((windows >> np.uint64(16 * block)) & np.uint64(0xFFFF)).astype(np.int64)
            count = counts[value]
            at = np.flatnonzero(count)
            count = count[at]
            first = np.repeat(np.cumsum(count) - count, count)
            entry = entries[np.repeat(starts[value[at]], count) + np.arange(len(first)) - first]
            at = np.repeat(at, count)
            near = np.bitwise_count(windows[at] ^ self.fp_array[entry]) <= RADIUS
            found.append((at[near], entry[near]))
        return np.concatenate([x[0] for x in found]), np.concatenate([x[1] for x in found])


class Items:
    """Benchmark items, ready to be searched for."""

    def __init__(self, texts: list[str]):
        self.sizes: dict[int, _Size] = {}
        self.shingles: list[Counter] = []
        self.words: list[int] = []
        #: By number of words, the items too short for a shingle, each with the hash of all its words.
        self.short: dict[int, dict[int, list[int]]] = {}
        for number, text in enumerate(texts):
            words = word_hashes(text)
            self.words.append(len(words))
            if 0 < len(words) < SHINGLE:
                self.short.setdefault(len(words), {}).setdefault(int(_mixed(words, len(words))[0]), []).append(number)
            self.shingles.append(Counter(_mixed(words, SHINGLE).tolist()))
            size = max((s for s in SIZES if s <= len(words)), default=None)
            if size:
                fps, own = _Counters(words).fingerprints(size), self.sizes.setdefault(size, _Size())
                for place in np.unique(np.linspace(0, len(words) - size, -(-len(words) // size)).astype(int)).tolist():
                    own.fps.append(int(fps[place]))
                    own.items.append(number)
                    own.places.append(place)
        for size in self.sizes.values():
            size.index()

    def search(self, docs: list[np.ndarray]) -> list[tuple[int, int, int, float]]:
        """``(document, item, first word, similarity)`` of each item found; the best place in each document."""
        words = np.concatenate([*docs, np.zeros(0, np.uint64)])
        ends = np.cumsum([len(d) for d in docs])
        counters, starts = _Counters(words), Counter()
        for size, own in self.sizes.items():
            at, entry = own.near(counters.fingerprints(size))
            of = np.searchsorted(ends, at, "right")
            starts.update((doc, own.items[e], a - own.places[e]) for doc, a, e in zip(of.tolist(), at.tolist(), entry.tolist()))
        best: dict[tuple[int, int], tuple[int, float]] = {}
        for size, own in self.short.items():
            grams = _mixed(words, size)
            at = np.flatnonzero(np.isin(grams, np.fromiter(own, np.uint64, len(own))))
            of = np.searchsorted(ends, at, "right")
            for a, doc in zip(at[at + size <= ends[of]].tolist(), of[at + size <= ends[of]].tolist()):
                for item in own[int(grams[a])]:
                    best.setdefault((doc, item), (a - int(ends[doc]) + len(docs[doc]), 1.0))
        # Of equally similar places, the one that most windows agree on counts.
        for doc, item, first in sorted(starts, key=lambda x: (-starts[x], x)):
            begin = int(ends[doc]) - len(docs[doc])
            start = max(first, begin)
            likeness = self.similarity(item, words[start:min(first + self.words[item], int(ends[doc]))])
            if likeness >= SIMILARITY and likeness > best.get((doc, item), (0, 0.0))[1]:
                best[doc, item] = (start - begin, likeness)
        return [(doc, item, *found) for (doc, item), found in best.items()]

    def similarity(self, item: int, window: np.ndarray) -> float:
        """Shingles in common over all shingles, repeats included."""
        own, other = self.shingles[item], Counter(_mixed(window, SHINGLE).tolist())
        return (own & other).total() / max((own | other).total(), 1)


def _passes(benchmark: DataFrame):
    """The items in lists of bounded length."""
    rows = []
    for row in benchmark.where("text is not null").select("item_id", "text").toLocalIterator():
        rows.append(row)
        if len(rows) == ITEMS_PER_PASS:
            yield rows
            rows = []
    if rows:
        yield rows


def _found(items: Items, texts: pa.Array):
    """What :meth:`Items.search` finds in a column of texts."""
    held, first, count = [], 0, 0
    for i, text in enumerate(texts):
        held.append(word_hashes(text.as_py()))
        count += len(held[-1])
        if count >= WORDS_AT_ONCE or i == len(texts) - 1:
            yield from ((first + doc, *rest) for doc, *rest in items.search(held))
            held, first, count = [], i + 1, 0


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Benchmark items (``item_id``, ``text``) that occur in the documents.

    Every window of up to 46 words is fingerprinted. Where one is within 11 bits
    of a part of an item, the text around it, as long as the item, is compared
    with the item by five-word shingles, weighted by
    how often they occur, and count from a similarity of 0.8 on. Case and
    ASCII punctuation don't matter.

    Returns ``doc_id``, ``item_id``, ``first_word`` and ``similarity``, one
    row per document row and item found in it. Null texts hold nothing. Items
    of fewer than five words have no shingle and are found where all their words stand together. Large
    benchmarks are searched in several passes.
    """
    kind = benchmark.schema["item_id"].dataType.simpleString()
    schema = f"doc_id long, item_id {kind}, first_word long, similarity double"
    result = docs.sparkSession.createDataFrame([], schema)
    for rows in _passes(benchmark):
        items, ids = Items([r["text"] for r in rows]), [r["item_id"] for r in rows]

        def run(batches, items=items, ids=ids):
            for batch in batches:
                if found := list(_found(items, batch.column(1))):
                    doc, item, first, similarity = zip(*found)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(doc)), pa.array([ids[i] for i in item]), pa.array(first, pa.int64()),
                         pa.array(similarity)], ["doc_id", "item_id", "first_word", "similarity"])

        result = result.union(docs.select("doc_id", "text").mapInArrow(run, schema))
    return result


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = SHINGLE) -> DataFrame:
    """The rows of ``docs`` in which :func:`leaks` finds nothing, unchanged.

    Items of fewer than ``least_words`` words, which documents also hold by chance, drop nothing.
    """
    at = docs.columns.index("text")
    for rows in _passes(benchmark):
        items = Items([r["text"] for r in rows if len(word_hashes(r["text"])) >= least_words])

        def run(batches, items=items):
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[doc for doc, *_ in _found(items, batch.column(at))]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
