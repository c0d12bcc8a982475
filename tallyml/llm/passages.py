"""Remove byte strings that already occur in a document with a smaller id.

Repeated strings appear as runs of suffixes with a long common prefix. Two
steps bring only the text together that may repeat: every string of the least
length has an anchor, the smallest hash of the 16-byte strings in it, so equal
strings have equal anchors. Stretches of text whose anchor other documents
have too are sent to the anchor's key range, and compared there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyml.llm.exchange import MESSAGE, MESSAGES, eights, in_parts, mixed, received, sent, table, unpacked_keys
from tallyml.llm.shared import written

#: Bytes that an anchor hashes.
ANCHOR = 16
#: A stretch of text with one anchor is cut at multiples of so many bytes.
LONGEST = 1024
#: Bytes of text that are put into one suffix order, if one anchor has no more.
TOGETHER = 1 << 17
NO_ID = np.iinfo(np.int64).max
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
_RESULT = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                     ("kept", pa.binary()), ("kept_sha256", pa.string())])


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` adjacent values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[:len(values) - width + size], values[width - size:]) if size < width else values


def anchors(text: bytes, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Where strings of ``least`` bytes with a new anchor start in ``text``, and the anchors."""
    found, starts = [], []
    for at in range(0, len(text) - least + 1, 1 << 16):
        loads = eights(text[at:at + (1 << 16) + least - 1])
        own = _smallest(mixed(loads[:-8], loads[8:]), least - ANCHOR + 1)
        new = np.append(True, own[1:] != own[:-1])
        new[::LONGEST] = True
        starts.append(np.flatnonzero(new) + at)
        smallest = own[starts[-1] - at]
        found.append(mixed(smallest, smallest))  # spread evenly, as smallest ones are not
    return np.concatenate(starts or [np.zeros(0, int)]), np.concatenate(found or [np.zeros(0, np.uint64)])


class _Stretches:
    """All stretches of a part's documents: where they start and end, their document (by place) and anchor."""

    def __init__(self, docs: pa.Table, least: int):
        self.texts = [text or b"" for text in docs.column("text").to_pylist()]
        ids = docs.column("doc_id").to_pylist()
        self.ids = np.array([NO_ID if i is None else i for i in ids], np.int64)
        found = [anchors(text, least) for text in self.texts]
        self.start = np.concatenate([x[0] for x in found])
        self.anchor = np.concatenate([x[1] for x in found])
        counts = [len(x[0]) for x in found]
        self.doc = np.repeat(np.arange(len(found)), counts)
        self.end = np.append(self.start[1:], 0) + least - 1
        last = np.cumsum(counts)[np.array(counts) > 0] - 1
        self.end[last] = np.array([len(t) for t in self.texts])[self.doc[last]]

    def keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The distinct anchors, each stretch's place among them, and whether several documents have the anchor."""
        keys, first, place = np.unique(self.anchor, return_index=True, return_inverse=True)
        several = np.zeros(len(keys), np.int64)
        several[place[self.doc != self.doc[first][place]]] = 1
        return keys, place, several

    def repeated(self, common: np.ndarray) -> None:
        """Keep the stretches whose anchor is ``common``, and number their distinct texts, ordered by anchor."""
        use = common[self.keys()[1]]
        self.start, self.end, self.doc, self.anchor = (x[use] for x in (self.start, self.end, self.doc, self.anchor))
        digest = xxhash.xxh3_64_intdigest
        texts = self.texts
        digests = np.fromiter((digest(texts[d][a:b]) for d, a, b in zip(self.doc.tolist(), self.start.tolist(), self.end.tolist())),
                              np.uint64, len(self.doc))
        order = np.lexsort((self.ids[self.doc], digests, self.anchor))
        new = np.append(True, (np.diff(digests[order]) > 0) | (np.diff(self.anchor[order]) > 0))[:len(order)]
        self.first = order[new]  # of each distinct text the stretch with the smallest document id
        self.number = np.empty(len(order), int)
        self.number[order] = np.cumsum(new) - 1


def repeated_prefixes(pieces: list[bytes], least: int) -> tuple[np.ndarray, np.ndarray]:
    """Groups of equal strings of ``least`` bytes in ``pieces``: the places in the joined pieces, and their groups.

    Places count over the pieces with one end mark after each. The suffixes of
    the pieces are put in order, which gives the Burrows-Wheeler transform.
    Suffixes with an unequal first byte are borders between intervals. Level by
    level, each interval is extended backwards by one byte: two neighbours that
    start with the same byte are parted if a border of the level before lies
    between what follows that byte. So common prefixes appear by increasing
    length, and what is not parted at ``least`` has at least that length.
    """
    sizes = np.array([len(x) for x in pieces])
    ends = np.cumsum(sizes + 1) - 1
    data = b"\0".join(pieces) + bytes(8)
    n = len(data) - 7
    places = np.arange(n)
    left = np.repeat(ends, sizes + 1) - places
    # The first five bytes as one number, of which those after an end mark don't count.
    key = np.ndarray((n,), ">u8", data, strides=(1,)).astype(np.int64) >> 24 & (1 << 40) - 1
    spare = np.maximum(5 - left, 0) * 8
    key = (key >> spare << spare) * 8 + np.minimum(left, 5)
    rank, size = _ranked(key, 43)[1], 5
    piece = np.repeat(np.arange(len(pieces)), sizes + 1)  # tells equal suffixes apart
    while True:  # order by twice as many bytes each time
        further = np.where(left >= size, rank[np.minimum(places + size, n - 1)] + len(pieces), piece)
        bits = int(max(n + len(pieces), 1)).bit_length() + 1
        order, rank = _ranked(rank << bits | further, 2 * bits)
        size *= 2
        if rank[order[-1]] == n - 1:
            break
    first = np.frombuffer(data, np.uint8)[:n][order]
    border = np.append(True, (first[1:] != first[:-1]) | (left[order][:-1] == 0))
    longer = rank[order - 1]  # the row of the suffix with one byte more in front
    follows = rank[np.minimum(order + 1, n - 1)]
    together = np.flatnonzero(~border)
    here, above = follows[together], follows[together - 1]
    # Where the two stay neighbours, one look at the new borders is enough; the others are tested on each level.
    side_by_side = np.zeros(n, bool)
    side_by_side[together] = here == above + 1
    together, here, above = (x[here != above + 1] for x in (together, here, above))
    new = np.flatnonzero(border)
    for _ in range(1, least):
        interval = np.cumsum(border, dtype=np.int32)
        same = interval.take(here) == interval.take(above)
        extended = longer[new]
        new = np.concatenate([extended[side_by_side[extended]], together[~same]])
        border[new] = True
        together, here, above = together[same], here[same], above[same]
    long = left[order] >= least
    return order[long], np.cumsum(border)[long]


def _ranked(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of ``keys`` of so many bits, and their ranks, equal for equal keys."""
    shift = len(keys).bit_length()
    if bits + shift < 64:  # sorting keys and places as one number is much faster
        both = np.sort(keys << shift | np.arange(len(keys)))
        order, found = both & (1 << shift) - 1, both >> shift
    else:
        order = np.argsort(keys)
        found = keys[order]
    rank = np.empty(len(keys), np.int64)
    rank[order] = np.cumsum(np.append(False, found[1:] != found[:-1]))
    return order, rank


def _lower_elsewhere(messages: pa.Table, least: int) -> pa.Table:
    """For each string of each stretch sent here: does a document with a smaller id have it?"""
    pieces: list[bytes] = []
    anchor, ids, sender = [], [], []
    for number, (keys, values) in enumerate(zip(unpacked_keys(messages), messages.column("values").to_pylist())):
        count = len(keys)
        anchor.append(keys)
        ids.append(np.frombuffer(values, np.int64, count))
        sizes = np.frombuffer(values, np.int64, count, 8 * count)
        stops = (np.cumsum(sizes) + 16 * count).tolist()
        pieces += [values[a:b] for a, b in zip([16 * count, *stops], stops)]
        sender.append(np.full(count, number))
    anchors_, ids_, senders = np.concatenate(anchor), np.concatenate(ids), np.concatenate(sender)
    numbers: dict[bytes, int] = {}
    number = np.fromiter((numbers.setdefault(x, len(numbers)) for x in pieces), int, len(pieces))
    distinct = list(numbers)
    lowest = np.full(len(distinct), NO_ID)
    np.minimum.at(lowest, number, ids_)
    of = np.zeros(len(distinct), np.uint64)
    of[number] = anchors_
    sizes = np.array([len(x) for x in distinct])
    windows = np.cumsum(sizes - least + 1)
    owner = np.zeros(windows[-1], np.int64)  # the smallest document id that has each string
    order = np.argsort(of, kind="stable")
    total = np.cumsum(sizes[order])
    new = np.flatnonzero(np.append(True, np.diff(of[order]) > 0))
    cuts = new[np.append(True, np.diff((total - sizes[order])[new] // TOGETHER) > 0)].tolist()
    for a, b in zip(cuts, [*cuts[1:], len(order)]):
        some = order[a:b]
        place, group = repeated_prefixes([distinct[i] for i in some.tolist()], least)
        begins = np.cumsum(sizes[some] + 1) - sizes[some] - 1
        piece = np.searchsorted(begins, place, "right") - 1
        heads = np.flatnonzero(np.append(True, np.diff(group) > 0))
        least_id = np.minimum.reduceat(lowest[some[piece]], heads)
        at = (windows - (sizes - least + 1))[some[piece]] + place - begins[piece]
        owner[at] = np.repeat(least_id, np.diff(np.append(heads, len(group))))
    counts = (sizes - least + 1)[number]
    starts = (windows - (sizes - least + 1))[number]
    rows = []
    for i, (to, part) in enumerate(zip(messages.column("to").to_pylist(), messages.column("part").to_pylist())):
        own = senders == i
        count = counts[own]
        offsets = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        rows.append((to, part, None, (owner[np.repeat(starts[own], count) + offsets] < np.repeat(ids_[own], count)).tobytes()))
    return table(rows, MESSAGES)


def remove_repeats(docs: DataFrame, least: int = 50) -> DataFrame:
    """Remove every byte that a repeated string of ``least`` bytes covers.

    A string is repeated if it also starts in a document with a smaller id.
    Strings are judged on the texts as they came, and never cross documents.
    Texts are taken as UTF-8 bytes, a null one as empty. A null id counts as
    larger than all others; rows with equal ids don't affect each other.

    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed runs), ``kept`` (the remaining bytes) and ``kept_sha256``.
    """
    if least < 2 * ANCHOR:
        raise ValueError(f"least must be {2 * ANCHOR} or more")
    texts, parts = in_parts(docs)

    def ask(docs: pa.Table) -> pa.Table:
        keys, _, several = _Stretches(docs, least).keys()
        return table(list(sent(docs.column("part")[0].as_py(), parts, keys, several.astype(np.int8))), MESSAGES)

    def compare(messages: pa.Table) -> pa.Table:
        keys = unpacked_keys(messages)
        several = np.concatenate([np.frombuffer(x, np.int8) for x in messages.column("values").to_pylist()])
        _, place, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
        common = np.bincount(place, several) + counts > 1
        answers = np.split(common[place], np.cumsum([len(x) for x in keys])[:-1])
        return table([(to, part, None, answer.tobytes()) for to, part, answer in
                      zip(messages.column("to").to_pylist(), messages.column("part").to_pylist(), answers)], MESSAGES)

    common = written(texts.groupBy("part").applyInArrow(ask, MESSAGE).groupBy("to").applyInArrow(compare, MESSAGE), "common-anchors")

    def send(docs: pa.Table, answers: pa.Table) -> pa.Table:
        own = _Stretches(docs, least)
        own.repeated(received(answers, "?"))
        doc, start, end = own.doc[own.first], own.start[own.first], own.end[own.first]
        rows, at = [], 0
        for to, part, keys, _ in sent(docs.column("part")[0].as_py(), parts, own.anchor[own.first]):
            some = slice(at, at := at + len(keys) // 8)
            bodies = [own.texts[d][a:b] for d, a, b in zip(doc[some].tolist(), start[some].tolist(), end[some].tolist())]
            rows.append((to, part, keys, b"".join([own.ids[doc[some]].tobytes(), (end - start)[some].tobytes(), *bodies])))
        return table(rows, MESSAGES)

    stretches = texts.groupBy("part").cogroup(common.groupBy("part")).applyInArrow(send, MESSAGE)
    lower = written(stretches.groupBy("to").applyInArrow(lambda x: _lower_elsewhere(x, least), MESSAGE), "lower-elsewhere")
    answers = common.withColumn("keys", F.lit(None).cast("binary")).union(lower.withColumn("keys", F.lit(b"")))

    def cut(docs: pa.Table, answers: pa.Table) -> pa.Table:
        own, first = _Stretches(docs, least), answers.column("keys").is_null()
        own.repeated(received(answers.filter(first), "?"))
        lower = received(answers.filter(pa.compute.invert(first)), "?")
        counts = own.end - own.start - least + 1  # strings that start in each stretch
        sizes = np.array([len(text) for text in own.texts])
        begins = np.cumsum(sizes) - sizes
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        at = np.repeat(begins[own.doc] + own.start, counts) + within
        answer = (np.cumsum(counts[own.first]) - counts[own.first])[own.number]
        lowest = own.ids[own.doc] == own.ids[own.doc[own.first]][own.number]  # others repeat that document
        starts = np.zeros(sizes.sum() + least, np.int32)
        starts[at + least] = lower[np.repeat(answer, counts) + within] | ~np.repeat(lowest, counts)
        starts = np.cumsum(starts, dtype=np.int32)
        gone = starts[least:] > starts[:-least]
        data, rows = np.frombuffer(b"".join(own.texts), np.uint8), []
        for doc_id, start, size in zip(docs.column("doc_id").to_pylist(), begins.tolist(), sizes.tolist()):
            out = gone[start:start + size]
            kept = data[start:start + size][~out].tobytes()
            spans = int(np.count_nonzero(out[1:] > out[:-1])) + int(out[:1].sum())
            rows.append((doc_id, size, size - len(kept), spans, kept, hashlib.sha256(kept).hexdigest()))
        return table(rows, _RESULT)

    return texts.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(cut, RESULT)
