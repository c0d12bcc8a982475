"""Score texts with an n-gram language model whose orders are mixed by deleted interpolation."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.llm.exchange import MESSAGE, MESSAGES, eights, in_parts, mixed, packed, received, sent, table, unpacked, unpacked_keys
from tallyml.llm.shared import written

#: Added to every word's count in the one-word model.
ADDED = 0.1
#: Contexts are put in buckets by the binary logarithm of their frequency.
BUCKETS = 48
#: Steps of the histogram from which the weights are learned, per unit of the natural logarithm.
STEPS = 16
LEAST, MOST = -20, 40
ROUNDS = 50
#: Words beyond this many bytes are hashed one by one.
LONG_WORD = 64
END = np.uint64(0x5851F42D4C957F2D)
SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
                     ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def tokens(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of ``texts``, and where each text's tokens end.

    Tokens are the words between ASCII white space with A-Z lowered, and one
    end token per text.
    """
    data = b"".join(x for text in texts for x in ((text or b"").lower(), b"\n")) + bytes(8)
    chars = np.frombuffer(data, np.uint8)[:-8]
    gap = (chars == 32) | ((chars >= 9) & (chars <= 13))
    edges = np.flatnonzero(np.diff(np.concatenate([[True], gap]).view(np.int8)))
    starts, stops = edges[::2], edges[1::2]
    sizes, loads = stops - starts, eights(data)
    hashes = sizes.astype(np.uint64)
    left = np.flatnonzero(sizes <= LONG_WORD)
    for at in range(0, LONG_WORD, 8):
        left = left[sizes[left] > at]
        if not len(left):
            break
        spare = np.maximum(8 - (sizes[left] - at), 0).astype(np.uint64) * np.uint64(8)
        hashes[left] = mixed(hashes[left], (loads[starts[left] + at] << spare) >> spare)
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i]:stops[i]])
    ends = np.cumsum([len(text or b"") + 1 for text in texts])
    words = np.searchsorted(starts, ends)
    return np.insert(hashes, words, END), words + np.arange(1, len(texts) + 1)


def _keys(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each token (even) and of it with the token before (odd), and the ends of the texts."""
    steps = []
    held, start = 0, 0
    for i, text in enumerate(texts):
        held += len(text or b"")
        if held > 1 << 20 or i == len(texts) - 1:
            steps.append(tokens(texts[start:i + 1]))
            held, start = 0, i + 1
    found = np.concatenate([x[0] for x in steps])
    counts = np.concatenate([np.diff(x[1], prepend=0) for x in steps])
    before = np.concatenate([[END], found[:-1]])  # a text starts after the end of another
    return found & ~np.uint64(1), mixed(before, found) | np.uint64(1), np.cumsum(counts)


def _counted(asked: DataFrame) -> DataFrame:
    """Training counts of every key, back to the parts that asked; with the training tokens and distinct ones of each range."""

    def count(messages: pa.Table) -> pa.Table:
        keys = unpacked_keys(messages)
        counts = np.concatenate([unpacked(x, "<i8") for x in messages.column("values").to_pylist()])
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.bincount(place, counts).astype(np.int64)
        word = np.zeros(len(sums), bool)
        word[place] = np.concatenate(keys) & np.uint64(1) == 0
        rows, at = [], 0
        for key, to, part in zip(keys, messages.column("to").to_pylist(), messages.column("part").to_pylist()):
            rows.append((to, part, None, packed(sums[place[at:at + len(key)]]), 0, 0))
            at += len(key)
        rows[0] = (*rows[0][:4], int(sums[word].sum()), int((sums[word] > 0).sum()))
        return table(rows, MESSAGES.append(pa.field("tokens", pa.int64())).append(pa.field("distinct", pa.int64())))

    return asked.groupBy("to").applyInArrow(count, f"{MESSAGE}, tokens long, distinct long")


class _Part:
    """The tokens of a part with their counts in the training texts."""

    def __init__(self, docs: pa.Table, answers: pa.Table):
        words, pairs, self.ends = _keys(docs.column("text").to_pylist())
        place = np.unique(np.concatenate([words, pairs]), return_inverse=True)[1]
        counts = received(answers, "<i8")[place].astype(float)
        self.word, self.pair = counts[:len(words)], counts[len(words):]
        first = np.append(0, self.ends[:-1])
        self.context = np.append(0.0, self.word[:-1])
        self.context[first] = self.word[self.ends - 1]  # the end token precedes every text


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 1)).astype(int), BUCKETS - 1)


def mixture_weights(histogram: dict[tuple[int, int], int]) -> np.ndarray:
    """Per bucket the weight of the two-word estimate, learned by expectation-maximisation.

    ``histogram`` counts held-out tokens by bucket and by the logarithm of how
    many times likelier the two-word estimate makes them than the one-word one.
    """
    counts = np.zeros((BUCKETS, (MOST - LEAST) * STEPS + 1))
    for (bucket, step), n in histogram.items():
        counts[bucket, step] = n
    ratio = np.exp(np.arange(counts.shape[1]) / STEPS + LEAST)
    ratio[0] = 0  # never seen together
    weights = np.full((BUCKETS, 1), 0.5)
    for _ in range(ROUNDS):
        share = weights * ratio / (weights * ratio + 1 - weights)
        weights = ((counts * share).sum(1, keepdims=True) + 0.5) / (counts.sum(1, keepdims=True) + 1)
    return weights[:, 0]


def score(docs: DataFrame, learn: Column) -> DataFrame:
    """Log probabilities (base 10) of all texts under a model of the rows where ``learn`` holds.

    The model mixes the relative frequency of a token after the one before
    with that of the token alone. The weights depend on how often the context
    was seen. They are learned on held-out counts: each training token is
    predicted from the counts without itself.

    Returns per row ``doc_id``, ``held_out`` (not learned from), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (the one-word model alone) and ``score``. A null text counts as empty: it
    is its end token. Repeated rows are scored, and learned from, one by one.
    """
    texts, parts = in_parts(docs, F.coalesce(learn, F.lit(False)).alias("learn"))

    def ask(docs: pa.Table) -> pa.Table:
        words, pairs, ends = _keys(docs.column("text").to_pylist())
        keys, place = np.unique(np.concatenate([words, pairs]), return_inverse=True)
        learned = np.repeat(docs.column("learn").to_numpy(), np.diff(ends, prepend=0))
        counts = np.bincount(place, np.tile(learned, 2), len(keys)).astype(np.int64)
        return table(list(sent(docs.column("part")[0].as_py(), parts, keys, counts)), MESSAGES)

    answers = written(_counted(texts.groupBy("part").applyInArrow(ask, MESSAGE)), "ngram-counts")
    total, distinct = (x or 0 for x in answers.agg(F.sum("tokens"), F.sum("distinct")).first())
    floor = ADDED * (distinct + 1)
    both = texts.groupBy("part").cogroup(answers.groupBy("part"))

    def compare(docs: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(docs, answers)
        use = np.repeat(docs.column("learn").to_numpy(), np.diff(part.ends, prepend=0)) & (part.context > 1)
        word, pair, context = part.word[use] - 1, part.pair[use] - 1, part.context[use] - 1
        ratio = np.maximum(pair, 1e-9) / context / ((word + ADDED) / (total - 1 + floor))
        step = np.where(pair > 0, np.clip(np.rint((np.log(ratio) - LEAST) * STEPS), 1, (MOST - LEAST) * STEPS), 0).astype(int)
        cells, counts = np.unique(_bucket(context) * 10_000 + step, return_counts=True)
        return pa.table({"cell": pa.array(cells, pa.int32()), "n": pa.array(counts, pa.int64())})

    cells = both.applyInArrow(compare, "cell int, n long").groupBy("cell").agg(F.sum("n")).collect()
    weights = mixture_weights({divmod(cell, 10_000): n for cell, n in cells})

    def rate(docs: pa.Table, answers: pa.Table) -> pa.Table:
        part = _Part(docs, answers)
        alone = (part.word + ADDED) / (total + floor)
        weight = np.where(part.context > 0, weights[_bucket(part.context)], 0)
        mixed_in = weight * part.pair / np.maximum(part.context, 1) + (1 - weight) * alone
        first = np.append(0, part.ends[:-1])
        learned = docs.column("learn").to_numpy()
        return pa.Table.from_arrays([
            docs.column("doc_id").combine_chunks(), pa.array(~learned), pa.array(np.diff(part.ends, prepend=0)),
            pa.array(np.add.reduceat((part.word > 0).astype(np.int64), first)), pa.array(np.full(len(learned), total, np.int64)),
            pa.array(np.add.reduceat(np.log10(alone), first)), pa.array(np.add.reduceat(np.log10(mixed_in), first))], schema=_SCORES)

    return both.applyInArrow(rate, SCORES)
