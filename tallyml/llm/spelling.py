"""Group the spelling variants of a corpus's words around their usual forms.

Two words that differ by one inserted, deleted or replaced letter have letter
multisets that, seen as sets of numbered letters (first a, second a, ...),
differ in at most two elements. The elements are dealt into blocks, and a
signature is taken of every choice of all blocks but two. Near words have at
least one signature in common, so an equi-join finds them all.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyml.llm.shared import let, written

#: Runs of letters, from A to z and the accented ones of Latin-1.
WORD = "[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Elements in which the letters of near words may differ, and the blocks they are dealt into.
DIFFERENT, BLOCKS = 2, 7


def word_counts(docs: DataFrame, least_length: int, least_count: int) -> DataFrame:
    """``word`` and ``n`` of all words in ``text`` that are long and frequent enough; A-Z count as lower case."""
    words = docs.select(F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    return (words.where(F.length("word") >= least_length).groupBy(F.translate("word", UPPER, LOWER).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= least_count))


def signatures(word: Column) -> Column:
    """Hashes of the word's numbered letters, one for each choice of blocks."""
    # In sorted order, a letter's number is its distance from the first of its kind.
    elements = let(F.array_sort(F.split(word, "")), lambda letters: F.transform(
        letters, lambda x, i: F.concat(x, (i - F.array_position(letters, x)).cast("string"))))

    def block(all_: Column, number: int) -> Column:
        return F.array_join(F.filter(all_, lambda x: F.pmod(F.xxhash64(x), F.lit(BLOCKS)) == number), "")

    chosen = list(combinations(range(BLOCKS), BLOCKS - DIFFERENT))
    blocks = let(elements, lambda all_: F.array(*[block(all_, b) for b in range(BLOCKS)]))
    return let(blocks, lambda held: F.array(*[F.xxhash64(F.lit(i), *[held[b] for b in some]) for i, some in enumerate(chosen)]))


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of words that differ by exactly one letter, both ways round: ``word``, ``near``, ``near_n``."""
    signed = written(counts.select("word", "n", F.explode(signatures(F.col("word"))).alias("signature")), "signatures")
    pairs = signed.toDF("a", "a_n", "signature").join(signed.toDF("b", "b_n", "signature"), "signature").where(
        (F.col("a") < F.col("b")) & (F.abs(F.length("a") - F.length("b")) <= 1) & (F.levenshtein("a", "b", 1) == 1))
    pairs = written(pairs.select("a", "b", "a_n", "b_n").distinct(), "near-words")
    return pairs.select(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")).union(
        pairs.select("b", "a", "a_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``word -> form`` to the last form; the way halves in each round, and cannot lead back as counts grow."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "roots")


def variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """Every word of ``docs`` with the form that it is probably a variant of.

    A word's ``form`` is the most frequent word (ties: the first in code-point
    order) that differs from it by one letter, if that one is at least
    ``ratio`` times as frequent; else null. ``root`` is what following the
    forms leads to, the word itself if it has none. Returns ``word``,
    ``form``, ``root``, its count ``n``, the number of near words ``n_near``
    and ``form_n``.

    Null and empty texts have no words, and an empty table gives no rows.
    Repeated rows count each time. Columns other than ``text`` are ignored.
    """
    counts = written(word_counts(docs, least_length, least_count), "word-counts")
    first = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("first")
    near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), first)
    found = -F.col("first.less") >= ratio * F.col("n")
    joined = written(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(found, F.col("first.near")).alias("form"), F.when(found, -F.col("first.less")).alias("form_n")), "forms")
    roots = _roots(joined.where("form is not null"))
    return joined.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
