"""Pack token sequences into training windows by multiway number differencing."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyml.llm.tokenizing import STEP_CHARS, steps, word_tokenizer

#: Tokens of document ends that are packed together. A larger group leaves
#: less padding (at most about one window in a group) and takes more time.
GROUP_TOKENS = 1 << 19


def balanced(sizes: np.ndarray, count: int) -> np.ndarray:
    """Deal ``sizes`` into ``count`` parts with nearly equal sums; the part of each size.

    Karmarkar-Karp differencing: every size starts as a partial partition of
    its own, and the two with the largest imbalances are merged, the large
    sums of one with the small sums of the other, until one is left. A
    partition keeps its non-zero sums in descending order.
    """
    joined: list[tuple[int, int]] = []  # sums that were added up, numbered on from the sizes
    order = np.argsort(-sizes, kind="stable")
    heap = [(-int(sizes[i]), int(i), sizes[i:i + 1], np.array([i])) for i in order]
    heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, sums, nodes = heappop(heap)
        _, _, others, other_nodes = heappop(heap)
        if len(sums) < len(others):
            sums, nodes, others, other_nodes = others, other_nodes, sums, nodes
        both = max(0, len(sums) + len(others) - count)
        if both:  # the smallest sums here take the largest there
            start = len(sums) - both
            new = np.arange(len(joined), len(joined) + both) + len(sizes)
            joined.extend(zip(nodes[start:].tolist(), other_nodes[:both][::-1].tolist()))
            sums = np.concatenate([sums[:start], sums[start:] + others[:both][::-1], others[both:]])
            nodes = np.concatenate([nodes[:start], new, other_nodes[both:]])
        else:
            sums, nodes = np.concatenate([sums, others]), np.concatenate([nodes, other_nodes])
        by = np.argsort(-sums, kind="stable")
        sums, nodes = sums[by], nodes[by]
        spread = int(sums[0]) - (int(sums[-1]) if len(sums) == count else 0)
        heappush(heap, (-spread, serial, sums, nodes))
        serial += 1
    part = np.zeros(len(sizes) + len(joined), int)
    if heap:
        part[heap[0][3]] = np.arange(len(heap[0][3]))
    for i in range(len(joined) - 1, -1, -1):
        for node in joined[i]:
            part[node] = part[len(sizes) + i]
    return part[:len(sizes)]


def windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each size, with as few nearly equal windows as stay within ``capacity``."""
    count = -(-int(sizes.sum()) // capacity)
    while True:
        part = balanced(sizes, count)
        if np.bincount(part, sizes).max(initial=0) <= capacity:
            return part
        count += 1


class _Packer:
    """Collects pieces and gives them out in full windows."""

    def __init__(self, capacity: int, piece: int, serial: int):
        self.capacity, self.piece, self.serial = capacity, piece, serial
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, doc_id: int | None, ids: bytes) -> list[tuple]:
        total, start, done = len(ids) // 4, 0, []
        while total - start >= self.capacity:
            done.append(self._row((doc_id, start, self.capacity, total, ids), self.serial, 0))
            self.serial += 1
            start += self.capacity
        while start < total:
            length = min(self.piece, total - start)
            self.waiting.append((doc_id, start, length, total, ids[4 * start:4 * (start + length)]))
            self.tokens += length
            start += length
        return done + (self.flush() if self.tokens >= GROUP_TOKENS else [])

    def flush(self) -> list[tuple]:
        if not self.waiting:
            return []
        sizes = np.array([x[2] for x in self.waiting])
        part = windows(sizes, self.capacity)
        order = np.argsort(part, kind="stable")
        ends = np.cumsum(sizes[order])
        first = np.append(True, np.diff(part[order]) > 0)
        begin = np.maximum.accumulate(np.where(first, ends - sizes[order], 0))
        rows = [self._row(self.waiting[i], self.serial + p, o) for i, p, o in
                zip(order.tolist(), part[order].tolist(), (ends - sizes[order] - begin).tolist())]
        self.serial += int(part.max()) + 1
        self.waiting, self.tokens = [], 0
        return rows

    def _row(self, piece: tuple, sequence: int, offset: int) -> tuple:
        doc_id, start, length, total, ids = piece
        if len(ids) != 4 * length:
            ids = ids[4 * start:4 * (start + length)]
        return doc_id, start, length, total, sequence, offset, ids


SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_FIELDS = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in
                     ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids")])


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 1, piece: int = 512) -> DataFrame:
    """Tokenise all ``docs`` and pack them into windows of at most ``capacity`` tokens.

    ``tokenizer`` is the path of a word tokenizer file; every document ends
    with ``end_id``, so an empty or null text is that one token. A document's
    full windows stand alone. What remains of it is cut into pieces of at
    most ``piece`` tokens, which differencing spreads over nearly equal
    windows. Every task packs the documents of its own partition in groups
    of bounded size, so nothing is shuffled and no task holds more than a
    group.

    Returns one row per piece: its document, ``start`` there, ``length``, the
    document's ``doc_tokens``, the window's ``sequence_id`` (unique, not
    gapless), ``offset`` in the window and the ``ids`` as little-endian
    unsigned 32-bit integers. Repeated rows are packed like any others.
    """

    def run(batches):
        packer = _Packer(capacity, piece, TaskContext.get().partitionId() << 33)
        words, end = word_tokenizer(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), [text or "" for text in batch.column(1).to_pylist()]
            for part in steps(texts, STEP_CHARS):
                rows = []
                for key, ids in zip(keys[part], words.ids(texts[part])):
                    rows += packer.add(key, ids + end)
                if rows:
                    yield _batch(rows)
        if rows := packer.flush():
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _FIELDS)], schema=_FIELDS)
