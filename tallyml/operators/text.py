"""Text frequency operators: tokens, letters, words, n-grams, stop words, top-k.

All counting runs as a generator inside the scan stage followed by one hash
aggregation with a map-side partial step, so a very frequent key (``the``, a
hot account) is combined before the shuffle and never lands in one task.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyml.functions.text import (LETTERS, letter_count, line_words, ngrams,
                                    split_lines, text_words, without_words)
from tallyml.session import run_folder
from tallyml.sources.tables import write_table

# Largest stop-word list shipped to tasks as a literal hash set.
MAX_INLINE_STOP_WORDS = 10_000
# Largest list removed with a broadcast anti-join; longer ones use a shuffle anti-join.
MAX_BROADCAST_STOP_WORDS = 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- tokens

def tokenize(df: DataFrame, text: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Positioned words: ``keys..., line_no, pos, word``, one row per word.

    ``line_no`` is the 0-based line of the text and ``pos`` numbers the words
    of a line 0, 1, 2 ... without gaps.
    """
    keys = list(keys or [])
    lines = df.select(*keys, F.posexplode(split_lines(text)).alias("line_no", "value"))
    return lines.select(*keys, "line_no",
                        F.posexplode(line_words("value")).alias("pos", "word"))


def words(df: DataFrame, text: str = "text", keys: list[str] | None = None) -> DataFrame:
    """One row per word occurrence (``keys..., word``), without positions."""
    keys = list(keys or [])
    return df.select(*keys, F.explode(text_words(text)).alias("word"))


def with_next_word(tokens: DataFrame, line_keys: list[str]) -> DataFrame:
    """Add ``next_word`` to already exploded tokens: the word at ``pos + 1``.

    For tokens that no longer have their text this uses a window over the
    line (``line_keys`` plus ``line_no``, which must identify one line of one
    row), so it shuffles by line. :func:`next_word_pairs` pairs words from the
    text itself without any shuffle and is the one the jobs use.
    """
    w = Window.partitionBy(*line_keys, "line_no").orderBy("pos")
    return tokens.withColumn("next_word", F.lead("word").over(w))


def next_word_pairs(df: DataFrame, text: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Each word occurrence with the following word of its line (NULL at the end).

    The pairing is done on the line's word array (each element with the one
    after it), so there is no shuffle: each input row yields its own
    pairs, and repeated rows yield repeated pairs.
    """
    keys = list(keys or [])
    lines = df.select(*keys, F.posexplode(split_lines(text)).alias("line_no", "value"))
    with_words = lines.select(*keys, "line_no", line_words("value").alias("w"))
    pairs = F.transform("w", lambda x, i: F.struct(x.alias("word"),
                                                   F.get(F.col("w"), i + 1).alias("next_word")))
    zipped = with_words.select(*keys, "line_no", F.posexplode(pairs).alias("pos", "pair"))
    return zipped.select(*keys, "line_no", "pos",
                         F.col("pair.word").alias("word"), F.col("pair.next_word").alias("next_word"))


# ---------------------------------------------------------------- counts

def letter_counts(df: DataFrame, text: str = "text", by: list[str] | None = None) -> DataFrame:
    """Case-insensitive counts of the letters a to z: ``by..., letter, count``.

    Each text is lower-cased once and the 26 per-letter counts are summed as
    plain aggregates, so no row per character is ever generated. Letters that
    never occur have no row; accented letters are not folded.
    """
    by = list(by or [])
    lowered = df.select(*by, F.lower(_col(text)).alias("_t"))
    sums = lowered.groupBy(*by).agg(*[
        F.sum(letter_count(F.col("_t"), c)).alias(f"_n_{c}") for c in LETTERS])
    stacked = sums.select(*by, F.explode(F.array(*[
        F.struct(F.lit(c).alias("letter"), F.col(f"_n_{c}").alias("count")) for c in LETTERS
    ])).alias("_p"))
    return (stacked.select(*by, F.col("_p.letter").alias("letter"),
                           F.col("_p.count").cast("long").alias("count"))
            .where(F.col("count") > 0))


def word_counts(df: DataFrame, text: str = "text", by: list[str] | None = None,
                stop_words: "StopWords | None" = None) -> DataFrame:
    """Exact count of every word: ``by..., word, count``."""
    by = list(by or [])
    if stop_words is not None and stop_words.inline is not None:
        toks = df.select(*by, F.explode(without_words(text_words(text), stop_words.inline)).alias("word"))
    else:
        toks = words(df, text, by)
        if stop_words is not None:
            toks = stop_words.drop_from(toks)
    return toks.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def ngram_counts(df: DataFrame, text: str = "text", n: int = 2, by: list[str] | None = None,
                 name: str = "ngram", stop_words: "StopWords | None" = None) -> DataFrame:
    """Exact count of every run of ``n`` adjacent words within a line.

    Each text is cut into lines and each line's word array is computed once
    as a column; the n-grams are built on that array and exploded into one
    partial/final aggregation: one shuffle in total. With ``stop_words`` the
    listed words are removed from each line first and the n-grams bridge
    them.
    """
    by = list(by or [])
    if stop_words is not None and stop_words.inline is None:
        return _ngram_counts_after_join(df.select(*by, _col(text).alias("_text")), n, by, name, stop_words)
    inline = stop_words.inline if stop_words is not None else []
    lines = df.select(*by, F.explode(split_lines(text)).alias("_line"))
    words_per_line = lines.select(*by, without_words(line_words("_line"), inline).alias("_w"))
    return (words_per_line.select(*by, F.explode(ngrams("_w", n)).alias(name))
            .groupBy(*by, name).agg(F.count(F.lit(1)).alias("count")))


def _ngram_counts_after_join(df: DataFrame, n: int, by: list[str], name: str, stop_words: "StopWords") -> DataFrame:
    """N-gram counts after removing a stop-word list too large to inline.

    The lines are numbered in a written table, so the numbers stay fixed and
    equal lines stay apart. Their words lose the list's in an anti-join and
    are paired again by a window over the line.
    """
    path = run_folder(df.sparkSession, "numbered_lines") + "/lines"
    numbered = df.select(*by, F.explode(split_lines("_text")).alias("_line")).withColumn("_row", F.monotonically_increasing_id())
    write_table(numbered, path)
    lines = df.sparkSession.read.parquet(path)
    toks = stop_words.drop_from(lines.select(*by, "_row", F.posexplode(line_words("_line")).alias("pos", "word")))
    w = Window.partitionBy("_row").orderBy("pos")
    parts = [F.col("word")] + [F.lead("word", k).over(w) for k in range(1, n)]
    grams = toks.select(*by, parts[-1].isNotNull().alias("_full"), F.concat_ws(" ", *parts).alias(name))
    return grams.where("_full").groupBy(*by, name).agg(F.count(F.lit(1)).alias("count"))


# ---------------------------------------------------------------- stop words

class StopWords:
    """A stop-word list taken from a one-column table.

    The list's size is checked first. Up to ``max_inline`` distinct entries
    it is collected once and applied as a literal hash set inside the scan
    stage (no shuffle, no broadcast); up to ``max_broadcast`` it is removed
    with a broadcast anti-join; beyond that with a shuffle anti-join, so its
    size never limits the job. Entries are compared exactly as stored: no
    trimming or case folding.
    """

    def __init__(self, table: DataFrame, column: str = "word",
                 max_inline: int = MAX_INLINE_STOP_WORDS, max_broadcast: int = MAX_BROADCAST_STOP_WORDS):
        self.table = table.select(F.col(column).alias("word")).where(F.col("word").isNotNull()).distinct()
        self.inline: list[str] | None = None
        self.broadcast = False
        bounded = self.table.limit(max_inline + 1).collect() if max_inline > 0 else None
        if bounded is not None and len(bounded) <= max_inline:
            self.inline = sorted(r.word for r in bounded)
        elif max_broadcast > 0:
            self.broadcast = self.table.limit(max_broadcast + 1).count() <= max_broadcast

    @classmethod
    def english(cls, spark: SparkSession) -> "StopWords":
        """Spark's own list of English stop words."""
        return cls(spark.createDataFrame([(w,) for w in StopWordsRemover.loadDefaultStopWords("english")], "word string"))

    def drop_from(self, tokens: DataFrame, column: str = "word") -> DataFrame:
        """Rows of ``tokens`` whose ``column`` equals no list entry."""
        if self.inline is not None:
            if not self.inline:
                return tokens
            return tokens.where(~F.col(column).isin(*self.inline))
        side = self.table.withColumnRenamed("word", column)
        return tokens.join(F.broadcast(side) if self.broadcast else side, column, "left_anti")

    def words_without(self, words_col: Column) -> Column:
        """An array expression with the listed words removed (inline lists only)."""
        if self.inline is None:
            raise ValueError("list too large to apply inside an array expression")
        return without_words(words_col, self.inline)


# ---------------------------------------------------------------- top-k

def rank_all(counts: DataFrame, key: str, count: str = "count") -> DataFrame:
    """Rank rows by ``count`` descending, ties by ``key`` ascending, from 1.

    The ranking window has no partition, so this is for small results only
    (such as the 26 letter counts); use :func:`top_k` to rank large ones.
    """
    return counts.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc(count), F.asc(key))))


def top_k(counts: DataFrame, key: str, k: int, count: str = "count",
          by: list[str] | None = None) -> DataFrame:
    """The first ``k`` rows by ``count`` descending, ties by ``key`` ascending.

    Without ``by`` the sort and limit fuse into one ``TakeOrderedAndProject``:
    each partition keeps its own best ``k`` and only those reach the final
    merge, so the ranking window afterwards sees at most ``k`` rows. With
    ``by`` the limit is per group; Spark applies it to each partition before
    the shuffle (``WindowGroupLimit``), so a hot group sends at most ``k`` rows
    per upstream partition to its final task.
    """
    order = [F.desc(count), F.asc(key)]
    if not by:
        best = counts.orderBy(*order).limit(k)
        ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
        return ranked
    w = Window.partitionBy(*by).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def rising(counts: DataFrame, k: int) -> DataFrame:
    """Per month, the ``k`` words whose share of all words rose most against the calendar month before.

    ``counts`` has ``month, word, count``. All rises of a month have the same
    denominator, so they are ranked by their numerators, which are whole
    numbers; ties go by word. A word that is new in a month had a share of 0.
    A month after one without words has no rows. Returns ``month, rank, word,
    count, rise``.
    """
    before = F.add_months("month", -1)
    totals = counts.groupBy("month").agg(F.sum("count").cast("decimal(19,0)").alias("total"))
    last = totals.select(F.add_months("month", 1).alias("month"), F.col("total").alias("last_total"))
    in_order = Window.partitionBy("word").orderBy("month")
    earlier = F.when(F.lag("month").over(in_order) == before, F.lag("count").over(in_order))
    with_last = counts.withColumn("earlier", F.coalesce(earlier, F.lit(0))).join(totals.join(last, "month"), "month")
    more = F.col("count").cast("decimal(19,0)") * F.col("last_total") - F.col("earlier").cast("decimal(19,0)") * F.col("total")
    rises = with_last.withColumn("more", more).where("more > 0")
    ranked = top_k(rises, "word", k, count="more", by=["month"])
    share = F.col("more").cast("double") / (F.col("total").cast("double") * F.col("last_total").cast("double"))
    return ranked.select("month", "rank", "word", "count", share.alias("rise"))


def associated_pairs(pairs: DataFrame, least: float = 10.83) -> DataFrame:
    """Word pairs that stand together more often than chance explains.

    ``pairs`` has ``first, second, count``. ``expected`` is the count that the
    words' own frequencies would give, and ``log_likelihood`` says how far the
    count is from it (above 10.83, chance explains fewer than one in a
    thousand). Returns ``first, second, count, expected, log_likelihood``.
    The totals per word are joined back, and Spark splits very frequent words.
    """
    total = pairs.agg(F.sum("count")).first()[0] or 0
    n = F.lit(float(total))
    firsts = pairs.groupBy("first").agg(F.sum("count").alias("_f"))
    seconds = pairs.groupBy("second").agg(F.sum("count").alias("_s"))
    joined = pairs.join(firsts, "first").join(seconds, "second")
    c, f, s = F.col("count"), F.col("_f"), F.col("_s")

    def cell(observed: Column, row: Column, column: Column) -> Column:
        o = observed.cast("double")
        return F.when(observed > 0, o * F.log(o * n / (row.cast("double") * column.cast("double")))).otherwise(0.0)

    likelihood = 2 * (cell(c, f, s) + cell(f - c, f, total - s) + cell(s - c, total - f, s) + cell(total - f - s + c, total - f, total - s))
    more = c.cast("decimal(19,0)") * F.lit(total).cast("decimal(19,0)") > f.cast("decimal(19,0)") * s.cast("decimal(19,0)")
    return joined.where(more).select("first", "second", "count", (f.cast("double") * s / n).alias("expected"), likelihood.alias("log_likelihood")).where(
        F.col("log_likelihood") > least)


# ---------------------------------------------------------------- profiles

def per_row_stats(df: DataFrame, text: str = "text", keys: list[str] | None = None) -> DataFrame:
    """Per input row: ``keys..., is_null, lines, words, bigrams``.

    Lines are counted with empty pieces (an empty text has one line, a null
    text none); bigrams are the within-line pairs. Computed from each row's
    own text with array functions, so no generator or shuffle is needed.
    """
    keys = list(keys or [])
    per_line = df.select(*keys, F.col(text).isNull().alias("is_null"),
                         F.transform(split_lines(text), lambda l: F.size(line_words(l))).alias("_wc"))
    zero = F.lit(0).cast("long")
    return per_line.select(
        *keys, "is_null",
        F.when(F.col("is_null"), zero).otherwise(F.size("_wc").cast("long")).alias("lines"),
        F.coalesce(F.aggregate("_wc", zero, lambda a, x: a + x), zero).alias("words"),
        F.coalesce(F.aggregate("_wc", zero, lambda a, x: a + F.greatest(x - 1, F.lit(0))), zero)
        .alias("bigrams"))
