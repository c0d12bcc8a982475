"""Identify languages with hyperdimensional letter n-gram profiles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Length of the random vectors, and letters per n-gram.
DIMENSIONS = 1024
LETTERS = 3
#: Letters share a random vector if their code points agree modulo this.
ALPHABET = 1021
#: N-grams that are bound to vectors at once.
BOUND = 8192
UNKNOWN = "und"


def _letter_vectors() -> list[np.ndarray]:
    """Random vectors of 1 and -1 for each letter, rotated by its place in an n-gram; 0 is the gap between words."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (ALPHABET + 1, DIMENSIONS))
    return [np.ascontiguousarray(np.roll(base, LETTERS - 1 - place, axis=1)) for place in range(LETTERS)]


def _symbols() -> np.ndarray:
    """The number of each code point: 0 unless it is a letter."""
    return np.array([i % ALPHABET + 1 if chr(i).isalpha() else 0 for i in range(0x110000)], np.int16)


def ngrams(text: str, symbols: np.ndarray) -> np.ndarray:
    """The letter n-grams of a text as numbers, case ignored; runs of other characters count as one gap."""
    codes = symbols[np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)].astype(np.int64)
    if not codes.any():
        return codes[:0]
    codes = np.concatenate([[0], codes, [0]])
    codes = codes[np.append(True, (codes[1:] > 0) | (codes[:-1] > 0))]
    grams = codes[:len(codes) - LETTERS + 1].copy()
    for place in range(1, LETTERS):
        grams = grams * (ALPHABET + 1) + codes[place:len(codes) - LETTERS + 1 + place]
    return grams


def profile(grams: np.ndarray, vectors: list[np.ndarray]) -> np.ndarray:
    """The sum of the n-grams' vectors; an n-gram's vector is the product of its letters' rotated ones."""
    grams = np.sort(grams)
    starts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
    counts, grams = np.diff(np.append(starts, len(grams))).astype(np.float32), grams[starts]
    total = np.zeros(DIMENSIONS)
    for at in range(0, len(grams), BOUND):
        some, bound = grams[at:at + BOUND], None
        for place in range(LETTERS - 1, -1, -1):
            letter = vectors[place][some % (ALPHABET + 1)]
            bound = letter if bound is None else np.multiply(bound, letter, out=bound)
            some = some // (ALPHABET + 1)
        total += counts[at:at + BOUND] @ bound.astype(np.float32)
    return total


def learn(labelled: DataFrame) -> dict[str, np.ndarray]:
    """A prototype of unit length for each value of ``lang``, bundled from the whole texts of its rows.

    Rows without text or language are left out. Each task sends one vector
    per language and batch, so what reaches the driver depends only on the
    number of languages.
    """

    def bundle(batches):
        symbols, vectors = _symbols(), _letter_vectors()
        for batch in batches:
            langs, texts = batch.column(0).to_pylist(), batch.column(1)
            for lang in sorted(set(langs)):
                grams = [ngrams(texts[i].as_py(), symbols) for i, x in enumerate(langs) if x == lang]
                for vector in [profile(np.concatenate(grams), vectors)]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * DIMENSIONS), pa.array(range(DIMENSIONS), pa.int32()), pa.array(vector)],
                        ["lang", "place", "value"])

    rows = labelled.where("lang is not null and text is not null").select("lang", "text").mapInArrow(
        bundle, "lang string, place int, value double")
    bundles: dict[str, np.ndarray] = {}
    for lang, place, value in rows.groupBy("lang", "place").agg(F.sum("value")).toLocalIterator():
        bundles.setdefault(lang, np.zeros(DIMENSIONS))[place] = value
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(bundles.items()) if v.any()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray], *columns: Column | str) -> DataFrame:
    """``lang_pred`` and ``score`` of every text, beside the given ``columns`` of ``docs``.

    The prediction is the prototype with the largest cosine, of equal ones
    the first by name, and the score is that cosine (at least 0). A text that
    is null or has no letter gets ``und`` with score 0, and so does every text
    if there are no prototypes.
    """
    langs = list(prototypes)
    matrix = np.array([prototypes[lang] for lang in langs]).reshape(len(langs), DIMENSIONS)

    def predict(batches):
        symbols, vectors = _symbols(), _letter_vectors()
        for batch in batches:
            found = []
            for text in batch.column(batch.num_columns - 1):
                grams = ngrams(text.as_py() or "", symbols)
                if not len(grams) or not langs:
                    found.append((UNKNOWN, 0.0))
                    continue
                vector = profile(grams, vectors)
                near = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                best = int(near.argmax())
                found.append((langs[best], float(min(max(near[best], 0), 1))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array([x[0] for x in found]), pa.array([x[1] for x in found])],
                [*batch.schema.names[:-1], "lang_pred", "score"])

    rows = docs.select(*columns, F.col("text"))
    schema = rows.drop("text").schema.add("lang_pred", "string").add("score", "double")
    return rows.mapInArrow(predict, schema)
