"""Token ids and counts of whole texts, as the ``tokenizers`` library gives them.

The vocabulary and merge order come from the tokenizer's own file. The merges
themselves run in ``tiktoken``, which is several times faster; texts whose
handling could differ (special strings, rare control characters) go to
``tokenizers`` itself.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import regex
import tiktoken

#: The split pattern of byte-level tokenizers that keep a word's leading space.
BYTE_LEVEL = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: What the word tokenizer splits off besides runs of letters.
NOT_LETTERS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{N}|[^\s\p{L}\p{N}]+")
WORD_END = "</w>"
#: Distinct words whose ids a worker keeps; it starts anew beyond them.
KEPT_WORDS = 600_000
#: Texts are tokenised in steps of about so many characters.
STEP_CHARS = 1 << 21


def steps(texts: list[str], chars: int) -> Iterator[slice]:
    """Slices of ``texts`` with about ``chars`` characters each; one text is never split."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= chars:
            yield slice(start, i + 1)
            start, held = i + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(4)
def _library(path: str):
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def _bytes_by_letter() -> dict[str, int]:
    """Byte-level files write each byte as a visible character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks(path: str, end: bytes) -> tuple[dict[bytes, int], dict[str, int]]:
    """Each token's bytes with its id, and the special strings; ``end`` stands for the mark of a word's end."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    letters = _bytes_by_letter()
    ranks = {}
    for token, number in content["model"]["vocab"].items():
        if token not in special:
            body = token.removesuffix(WORD_END)
            ranks[bytes(letters[c] for c in body) + (end if body != token else b"")] = number
    return ranks, special


@lru_cache(4)
def _byte_level(path: str) -> tiktoken.Encoding:
    ranks, special = _ranks(path, b"")
    return tiktoken.Encoding(os.path.basename(path), pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens=special)


def count_tokens(texts: list[str], path: str) -> list[int]:
    """Number of tokens of each text under the byte-level tokenizer file ``path``."""
    def count(text: str) -> int:
        try:
            return len(_byte_level(path).encode(text, allowed_special="all"))
        except ValueError:  # its pattern gives up on very long white space; the library doesn't, but is slower
            return len(_library(path).encode(text, add_special_tokens=False).ids)

    return [count(text) for text in texts]


class WordTokenizer:
    """Ids under a lower-casing tokenizer file that marks word ends and drops white space.

    Each distinct word is encoded once and its ids are kept for the next
    texts, up to ``KEPT_WORDS`` words.
    """

    def __init__(self, path: str):
        self.path = path
        ranks, self.special = _ranks(path, b" ")
        self.encoding = tiktoken.Encoding(os.path.basename(path), pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self.ends = np.zeros(max(ranks.values()) + 1, bool)
        self.ends[[number for token, number in ranks.items() if len(token) > 1 and token.endswith(b" ")]] = True
        self.known: dict[str, bytes] = {}
        #: Python takes the last four for white space; the sigma's lower case depends on what follows.
        self.odd = (*self.special, "\u03a3", "\x1c", "\x1d", "\x1e", "\x1f")

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        words = [None if any(mark in text for mark in self.odd) else text.split() for text in texts]
        if len(self.known) > KEPT_WORDS:
            self.known.clear()
        self._learn(list(set().union(*filter(None, words)).difference(self.known)))
        known = self.known.__getitem__
        return [self._exact(text) if w is None else b"".join(map(known, w)) for text, w in zip(texts, words)]

    def _exact(self, text: str) -> bytes:
        return np.array(_library(self.path).encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        if not words:
            return
        lines = unicodedata.normalize("NFC", "\n".join(words)).lower()
        pieces = [line.split() for line in NOT_LETTERS.sub(r" \g<0> ", lines).split("\n")]
        ids = np.array(self.encoding.encode_ordinary(" ".join(chain.from_iterable(pieces)) + " "), "<u4")
        ends = np.append(0, np.flatnonzero(self.ends[ids]) + 1)  # before the first piece, and after each
        stops = (ends[np.cumsum([len(p) for p in pieces])] * 4).tolist()
        data, start = ids.tobytes(), 0
        for word, stop in zip(words, stops, strict=True):
            self.known[word] = data[start:stop]
            start = stop


@lru_cache(2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)
