"""Text column expressions: line splitting, the tokeniser and n-grams.

The tokeniser's rules: lower-case; delete every character that is not a to z,
space, tab, vertical tab or form feed (so ``Don't`` gives ``dont`` and
``café`` gives ``caf``); split at each space character; keep the non-empty
pieces in order. Tabs do not split, so ``a<TAB>b`` is one word. Line breaks
always separate words and bigrams never cross them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Line terminators, longest first so that CRLF counts as one break.
LINE_BREAK = "\r\n|\r|\n"

# Characters the tokeniser deletes after lower-casing: everything except
# a-z, space, tab, vertical tab and form feed.
NON_WORD_CHARS = "[^a-z \t\u000b\f]"

# The letters counted by the letter-frequency jobs.
LETTERS = "abcdefghijklmnopqrstuvwxyz"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_lines(text: str | Column) -> Column:
    """Array of the lines of ``text`` (empty pieces kept; NULL stays NULL)."""
    return F.split(_col(text), LINE_BREAK, -1)


def clean_line(line: str | Column) -> Column:
    """Lower-cased line with every non-word character deleted."""
    return F.regexp_replace(F.lower(_col(line)), NON_WORD_CHARS, "")


def line_words(line: str | Column) -> Column:
    """The words of one line, in order."""
    return F.filter(F.split(clean_line(line), " ", -1), lambda w: w != "")


def text_words(text: str | Column) -> Column:
    """The words of a whole text, in order, ignoring its line structure.

    A line break separates words exactly like a space, so for counting words
    the text need not be cut into lines first.
    """
    return line_words(F.translate(_col(text), "\r\n", "  "))


def ngrams(words: str | Column, n: int = 2) -> Column:
    """Runs of ``n`` consecutive words of an array, each joined by one space.

    ``words`` should be a column reference rather than an expression: it is
    referenced inside the lambdas, where Spark does not share repeated
    subexpressions.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    w = _col(words)
    if n == 1:
        return w
    if n == 2:
        rest = F.greatest(F.size(w) - 1, F.lit(0))
        return F.zip_with(F.slice(w, 1, rest), F.slice(w, 2, rest),
                          lambda a, b: F.concat(a, F.lit(" "), b))
    count = F.size(w) - (n - 1)
    grams = F.transform(F.sequence(F.lit(0), count - 1),
                        lambda i: F.array_join(F.slice(w, i + 1, n), " "))
    return F.when(count > 0, grams).otherwise(F.array().cast("array<string>"))


def without_words(words: str | Column, stop_words: list[str]) -> Column:
    """``words`` minus every element equal to a listed word.

    The list becomes a literal hash set (Catalyst turns a long ``IN`` list into
    ``INSET``), so each lookup is constant time and runs inside the scan stage.
    Callers bound the list's size before calling.
    """
    w = _col(words)
    if not stop_words:
        return w
    return F.filter(w, lambda x: ~x.isin(*stop_words))


def letter_count(lowered: Column, letter: str) -> Column:
    """Occurrences of one letter in an already lower-cased string."""
    return F.length(lowered) - F.length(F.replace(lowered, F.lit(letter), F.lit("")))
