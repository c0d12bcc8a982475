"""Text frequency jobs over the post feed.

Every job reads ``posts`` (and ``stop_words`` where named) from ``data_dir``.
All rows count, re-delivered copies included, unless a job says otherwise.
The ``*_SQL`` constants state each exact result in DuckDB SQL over views
named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyml.functions.time import utc_month
from tallyml.operators import text as T
from tallyml.sources.lines import text_lines as cut_lines
from tallyml.session import run_folder
from tallyml.sources.tables import read_table, write_table


def _posts(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    return read_table(spark, data_dir, "posts").select(*cols)


def _stop_words(spark: SparkSession, data_dir: str) -> T.StopWords:
    return T.StopWords(read_table(spark, data_dir, "stop_words"), "word")


# Shared DuckDB building blocks: lines with a row id, then words per line.
_LINES_CTE = r"""
rows_ AS (SELECT row_number() OVER () AS rid, * FROM posts),
lines_ AS (
  SELECT rid, post_id, account_id, created_at, source,
         unnest(regexp_split_to_array(text, '\r\n|\r|\n')) AS value,
         CAST(generate_subscripts(regexp_split_to_array(text, '\r\n|\r|\n'), 1) - 1 AS INTEGER) AS line_no
  FROM rows_ WHERE text IS NOT NULL),
lw_ AS (
  SELECT *, list_filter(string_split(regexp_replace(lower(value), '[^a-z \t\x0B\f]', '', 'g'), ' '),
                        lambda x: x <> '') AS w
  FROM lines_),
tokens_ AS (
  SELECT rid, post_id, account_id, created_at, source, line_no,
         unnest(w) AS word, CAST(generate_subscripts(w, 1) - 1 AS INTEGER) AS pos
  FROM lw_)
"""


# ---------------------------------------------------------------- lines, tokens

def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post text cut into its lines: ``post_id, line_no, value``."""
    return cut_lines(_posts(spark, data_dir, "post_id", "text"), "text", ["post_id"])


TEXT_LINES_SQL = "WITH " + _LINES_CTE + "SELECT post_id, line_no, value FROM lines_"


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned words of every post line: ``post_id, line_no, pos, word``."""
    return T.tokenize(_posts(spark, data_dir, "post_id", "text"), "text", ["post_id"])


POST_TOKENS_SQL = "WITH " + _LINES_CTE + "SELECT post_id, line_no, pos, word FROM tokens_"


def next_word_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each word occurrence with the next word of its line (NULL at the end)."""
    return T.next_word_pairs(_posts(spark, data_dir, "post_id", "text"), "text", ["post_id"])


NEXT_WORD_PAIRS_SQL = "WITH " + _LINES_CTE + r"""
SELECT post_id, line_no, pos, word,
       lead(word) OVER (PARTITION BY rid, line_no ORDER BY pos) AS next_word
FROM tokens_"""


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positioned words with stop words removed (positions keep their gaps)."""
    toks = T.tokenize(_posts(spark, data_dir, "post_id", "text"), "text", ["post_id"])
    return _stop_words(spark, data_dir).drop_from(toks)


CONTENT_TOKENS_SQL = "WITH " + _LINES_CTE + r"""
SELECT post_id, line_no, pos, word FROM tokens_
WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL)"""


# ---------------------------------------------------------------- letters

def letter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the letters a to z over all texts, ranked: ``letter, count, rank``."""
    counts = T.letter_counts(_posts(spark, data_dir, "text"), "text")
    # At most 26 rows: the ranking window runs on the aggregated result.
    return T.rank_all(counts, "letter").orderBy("rank")


LETTER_COUNTS_SQL = r"""
WITH c AS (SELECT l AS letter, CAST(count(*) AS BIGINT) AS count
           FROM (SELECT unnest(regexp_extract_all(lower(text), '[a-z]')) AS l FROM posts) GROUP BY l)
SELECT letter, count, CAST(row_number() OVER (ORDER BY count DESC, letter) AS INTEGER) AS rank FROM c"""


def letter_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Letter counts per posting client as stored: ``source, letter, count``."""
    return T.letter_counts(_posts(spark, data_dir, "source", "text"), "text", by=["source"])


LETTER_COUNTS_BY_SOURCE_SQL = r"""
SELECT source, l AS letter, CAST(count(*) AS BIGINT) AS count
FROM (SELECT source, unnest(regexp_extract_all(lower(text), '[a-z]')) AS l FROM posts)
GROUP BY source, l"""


# ---------------------------------------------------------------- words

def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every word: ``word, count``."""
    return T.word_counts(_posts(spark, data_dir, "text"), "text")


WORD_COUNTS_SQL = "WITH " + _LINES_CTE + \
    "SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens_ GROUP BY word"


def word_counts_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent words: ``rank, word, count``."""
    top = T.top_k(T.word_counts(_posts(spark, data_dir, "text"), "text"), "word", 30)
    return top.select("rank", "word", "count")


WORD_COUNTS_TOP30_SQL = "WITH " + _LINES_CTE + r""",
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens_ GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 30"""


def word_counts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC calendar month of posting time: ``month, word, count``."""
    posts = _posts(spark, data_dir, "created_at", "text").select(
        utc_month("created_at").alias("month"), "text")
    return T.word_counts(posts, "text", by=["month"])


WORD_COUNTS_BY_MONTH_SQL = "WITH " + _LINES_CTE + r"""
SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, word,
       CAST(count(*) AS BIGINT) AS count
FROM tokens_ GROUP BY 1, 2"""


def word_post_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word: distinct posts using it and total occurrences.

    Occurrences are first summed per (post, word) - which also folds the
    copies of a re-delivered post - and then per word, so both figures come
    from two partial/final aggregations without a distinct over raw rows.
    """
    toks = T.words(_posts(spark, data_dir, "post_id", "text"), "text", ["post_id"])
    per_post = toks.groupBy("post_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_post.groupBy("word").agg(F.count(F.lit(1)).alias("posts"),
                                        F.sum("n").cast("long").alias("occurrences"))


WORD_POST_FREQUENCY_SQL = "WITH " + _LINES_CTE + r"""
SELECT word, CAST(count(DISTINCT post_id) AS BIGINT) AS posts, CAST(count(*) AS BIGINT) AS occurrences
FROM tokens_ GROUP BY word"""


# ---------------------------------------------------------------- n-grams

def bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every within-line pair of adjacent words: ``bigram, count``."""
    return T.ngram_counts(_posts(spark, data_dir, "text"), "text", 2, name="bigram")


BIGRAM_COUNTS_SQL = "WITH " + _LINES_CTE + r"""
SELECT g AS bigram, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS g FROM lw_)
GROUP BY g"""


def bigram_counts_top30(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 most frequent within-line bigrams: ``rank, bigram, count``."""
    counts = T.ngram_counts(_posts(spark, data_dir, "text"), "text", 2, name="bigram")
    return T.top_k(counts, "bigram", 30).select("rank", "bigram", "count")


BIGRAM_COUNTS_TOP30_SQL = "WITH " + _LINES_CTE + r""",
c AS (SELECT g AS bigram, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS g FROM lw_)
      GROUP BY g)
SELECT CAST(row_number() OVER (ORDER BY count DESC, bigram) AS INTEGER) AS rank, bigram, count
FROM c ORDER BY count DESC, bigram LIMIT 30"""


def trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count of every within-line run of three words: ``trigram, count``."""
    return T.ngram_counts(_posts(spark, data_dir, "text"), "text", 3, name="trigram")


TRIGRAM_COUNTS_SQL = "WITH " + _LINES_CTE + r"""
SELECT g AS trigram, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(list_transform(range(1, len(w) - 1),
                                   lambda i: w[i] || ' ' || w[i + 1] || ' ' || w[i + 2])) AS g FROM lw_)
GROUP BY g"""


def content_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigrams of each line after its stop words are removed: ``bigram, count``."""
    stop = _stop_words(spark, data_dir)
    return T.ngram_counts(_posts(spark, data_dir, "text"), "text", 2,
                          name="bigram", stop_words=stop)


CONTENT_BIGRAM_COUNTS_SQL = "WITH " + _LINES_CTE + r""",
kept AS (SELECT rid, line_no, word,
                row_number() OVER (PARTITION BY rid, line_no ORDER BY pos) AS k
         FROM tokens_ WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL))
SELECT a.word || ' ' || b.word AS bigram, CAST(count(*) AS BIGINT) AS count
FROM kept a JOIN kept b ON a.rid = b.rid AND a.line_no = b.line_no AND b.k = a.k + 1
GROUP BY 1"""


# ---------------------------------------------------------------- stop words, top-k

def top_content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent words that are not stop words: ``rank, word, count``."""
    counts = T.word_counts(_posts(spark, data_dir, "text"), "text",
                           stop_words=_stop_words(spark, data_dir))
    return T.top_k(counts, "word", 20).select("rank", "word", "count")


TOP_CONTENT_WORDS_SQL = "WITH " + _LINES_CTE + r""",
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM tokens_
      WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM c ORDER BY count DESC, word LIMIT 20"""


def top_words_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's 20 most frequent non-stop words: ``account_id, rank, word, count``.

    Counts are aggregated per (account, word) with a map-side partial step,
    so the hot account's rows are spread over all tasks by word; the per
    account limit is then applied to every partition before the shuffle by
    account (``WindowGroupLimit``), so its final task receives at most 20 rows
    per upstream partition.
    """
    counts = T.word_counts(_posts(spark, data_dir, "account_id", "text"), "text",
                           by=["account_id"], stop_words=_stop_words(spark, data_dir))
    return T.top_k(counts, "word", 20, by=["account_id"]).select("account_id", "rank", "word", "count")


TOP_WORDS_PER_ACCOUNT_SQL = "WITH " + _LINES_CTE + r""",
c AS (SELECT account_id, word, CAST(count(*) AS BIGINT) AS count FROM tokens_
      WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY 1, 2),
r AS (SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY count DESC, word)
                              AS INTEGER) AS rank, word, count FROM c)
SELECT * FROM r WHERE rank <= 20"""


# ---------------------------------------------------------------- profiles

def post_token_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: ``post_id, lines, words, bigrams``.

    The figures come from each row's own text; copies of a post are equal,
    so one aggregation by ``post_id`` keeps one value per post.
    """
    stats = T.per_row_stats(_posts(spark, data_dir, "post_id", "text"), "text", ["post_id"])
    return stats.groupBy("post_id").agg(F.max("lines").alias("lines"), F.max("words").alias("words"),
                                        F.max("bigrams").alias("bigrams"))


POST_TOKEN_STATS_SQL = "WITH " + _LINES_CTE + r""",
pl AS (SELECT rid, post_id, line_no, len(w) AS n FROM lw_),
pr AS (SELECT r.rid, r.post_id, count(pl.line_no) AS lines, coalesce(sum(pl.n), 0) AS words,
              coalesce(sum(greatest(pl.n - 1, 0)), 0) AS bigrams
       FROM rows_ r LEFT JOIN pl ON pl.rid = r.rid GROUP BY r.rid, r.post_id)
SELECT post_id, CAST(max(lines) AS BIGINT) AS lines, CAST(max(words) AS BIGINT) AS words,
       CAST(max(bigrams) AS BIGINT) AS bigrams
FROM pr GROUP BY post_id"""


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row size profile: rows, posts, null_texts, lines, words, distinct_words, bigrams.

    The row-level figures and the distinct post count are one aggregation
    over per-row stats (the distinct count is a partial/final aggregate on
    ``post_id``); the distinct word count needs the words themselves and is
    a second aggregation, attached as a scalar subquery - no join.
    """
    posts = _posts(spark, data_dir, "post_id", "text")
    stats = T.per_row_stats(posts, "text", ["post_id"])
    distinct_words = T.words(posts, "text").select(F.count_distinct("word")).scalar()
    return stats.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("post_id").cast("long").alias("posts"),
        F.sum(F.col("is_null").cast("long")).alias("null_texts"),
        F.sum("lines").alias("lines"),
        F.sum("words").alias("words"),
        distinct_words.cast("long").alias("distinct_words"),
        F.sum("bigrams").alias("bigrams"))


CORPUS_SUMMARY_SQL = "WITH " + _LINES_CTE + r"""
SELECT CAST((SELECT count(*) FROM posts) AS BIGINT) AS rows,
       CAST((SELECT count(DISTINCT post_id) FROM posts) AS BIGINT) AS posts,
       CAST((SELECT count(*) FROM posts WHERE text IS NULL) AS BIGINT) AS null_texts,
       CAST((SELECT count(*) FROM lines_) AS BIGINT) AS lines,
       CAST((SELECT count(*) FROM tokens_) AS BIGINT) AS words,
       CAST((SELECT count(DISTINCT word) FROM tokens_) AS BIGINT) AS distinct_words,
       CAST((SELECT coalesce(sum(greatest(len(w) - 1, 0)), 0) FROM lw_) AS BIGINT) AS bigrams"""


# ---------------------------------------------------------------- approximate

def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words (HyperLogLog++, relative error ``rsd``)."""
    toks = T.words(_posts(spark, data_dir, "text"), "text")
    return toks.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20,
                     max_items_tracked: int = 100_000, candidates: int = 200) -> DataFrame:
    """Approximate top ``k`` words for corpora too large for a full exact count.

    A frequent-items sketch (``approx_top_k``, merged map-side like any
    partial aggregate) proposes ``candidates`` words; their counts are then
    taken exactly in a second pass that keeps only those words, so only a
    bounded set of keys is ever shuffled. Returns ``rank, word, count``.
    """
    texts = _posts(spark, data_dir, "text")
    toks = T.words(texts, "text")
    sketch = toks.select(F.expr(f"approx_top_k(word, {int(candidates)}, {int(max_items_tracked)})")
                         .alias("top")).collect()[0]["top"] or []
    proposed = [r["item"] for r in sketch]
    if not proposed:
        return spark.createDataFrame([], "rank int, word string, count double")
    exact = (toks.where(F.col("word").isin(*proposed)).groupBy("word")
             .agg(F.count(F.lit(1)).cast("double").alias("count")))
    return T.top_k(exact, "word", k).select("rank", "word", "count")


# ---------------------------------------------------------------- per-group views

def word_counts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per posting client as stored (NULL its own group): ``source, word, count``."""
    return T.word_counts(_posts(spark, data_dir, "source", "text"), "text", by=["source"])


WORD_COUNTS_BY_SOURCE_SQL = "WITH " + _LINES_CTE + \
    "SELECT source, word, CAST(count(*) AS BIGINT) AS count FROM tokens_ GROUP BY source, word"


def top_bigrams_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account's 20 most frequent within-line bigrams: ``account_id, rank, bigram, count``.

    Stop words are kept, as in the bigram job. The per-account limit runs on
    every partition before the shuffle by account, so a hot account sends at
    most 20 pairs per upstream partition to its final task.
    """
    counts = T.ngram_counts(_posts(spark, data_dir, "account_id", "text"), "text", 2,
                            by=["account_id"], name="bigram")
    return T.top_k(counts, "bigram", 20, by=["account_id"]).select("account_id", "rank", "bigram", "count")


TOP_BIGRAMS_PER_ACCOUNT_SQL = "WITH " + _LINES_CTE + r""",
c AS (SELECT account_id, g AS bigram, CAST(count(*) AS BIGINT) AS count
      FROM (SELECT account_id, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1])) AS g
            FROM lw_)
      GROUP BY 1, 2),
r AS (SELECT account_id, CAST(row_number() OVER (PARTITION BY account_id ORDER BY count DESC, bigram)
                              AS INTEGER) AS rank, bigram, count FROM c)
SELECT * FROM r WHERE rank <= 20"""


def trending_content_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For each UTC month, the ``k`` content words whose share rose most: ``month, rank, word, count, rise``."""
    posts = _posts(spark, data_dir, "created_at", "text").select(utc_month("created_at").alias("month"), "text")
    counts = T.word_counts(posts, "text", by=["month"], stop_words=_stop_words(spark, data_dir))
    return T.rising(counts, k)


TRENDING_CONTENT_WORDS_SQL = "WITH " + _LINES_CTE + r""",
c AS (SELECT CAST(date_trunc('month', timezone('UTC', created_at)) AS DATE) AS month, word, CAST(count(*) AS HUGEINT) AS n
      FROM tokens_ WHERE word NOT IN (SELECT word FROM stop_words WHERE word IS NOT NULL) GROUP BY 1, 2),
t AS (SELECT month, CAST(sum(n) AS HUGEINT) AS total FROM c GROUP BY 1),
r AS (SELECT c.month, c.word, c.n, c.n * b.total - coalesce(p.n, 0) * t.total AS more, t.total * b.total AS of
      FROM c JOIN t USING (month) JOIN t b ON b.month = c.month - INTERVAL 1 MONTH
      LEFT JOIN c p ON p.word = c.word AND p.month = b.month)
SELECT month, CAST(row_number() OVER w AS INTEGER) AS rank, word, CAST(n AS BIGINT) AS count, CAST(more AS DOUBLE) / of AS rise
FROM r WHERE more > 0 WINDOW w AS (PARTITION BY month ORDER BY more DESC, word) QUALIFY rank <= 20"""


def significant_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bigrams that occur more often than chance explains: ``bigram, count, expected, log_likelihood``."""
    path = run_folder(spark, "significant_phrases") + "/bigrams"
    write_table(bigram_counts(spark, data_dir), path)
    words = F.split("bigram", " ")
    pairs = spark.read.parquet(path).select(words[0].alias("first"), words[1].alias("second"), "count")
    return T.associated_pairs(pairs).select(F.concat_ws(" ", "first", "second").alias("bigram"), "count", "expected", "log_likelihood")


SIGNIFICANT_PHRASES_SQL = "WITH " + _LINES_CTE + r""",
p AS (SELECT a.word AS x, b.word AS y, CAST(count(*) AS BIGINT) AS c FROM tokens_ a
      JOIN tokens_ b ON a.rid = b.rid AND a.line_no = b.line_no AND b.pos = a.pos + 1 GROUP BY 1, 2),
t AS (SELECT *, CAST(sum(c) OVER (PARTITION BY x) AS DOUBLE) AS f, CAST(sum(c) OVER (PARTITION BY y) AS DOUBLE) AS s,
             CAST(sum(c) OVER () AS DOUBLE) AS n FROM p),
l AS (SELECT x || ' ' || y AS bigram, c AS count, f * s / n AS expected, 2 * (c * ln(c * n / (f * s))
        + CASE WHEN f > c THEN (f - c) * ln((f - c) * n / (f * (n - s))) ELSE 0 END
        + CASE WHEN s > c THEN (s - c) * ln((s - c) * n / ((n - f) * s)) ELSE 0 END
        + CASE WHEN n - f - s + c > 0 THEN (n - f - s + c) * ln((n - f - s + c) * n / ((n - f) * (n - s))) ELSE 0 END) AS log_likelihood
      FROM t WHERE c * n > f * s)
SELECT * FROM l WHERE log_likelihood > 10.83"""

# One or more marks of a repost at the start of a text.
REPOST = r"^( *RT @[^\s:]+: )+"


def reposted_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts that several posts carry: ``body, posts, accounts, reposts, first_post_id, first_account_id``.

    A body is the text's words without repost marks. Copies of a post count
    once, and texts without words are left out.
    """
    posts = _posts(spark, data_dir, "post_id", "account_id", "created_at", "text").where("text is not null")
    words = T.text_words(F.regexp_replace("text", REPOST, ""))
    bodies = posts.select("post_id", "account_id", "created_at", F.col("text").rlike(REPOST).cast("long").alias("reposted"),
                          F.array_join(words, " ").alias("body")).where("body <> ''").dropDuplicates(["post_id"])
    first = F.min(F.struct("created_at", "post_id", "account_id")).alias("first")
    # Counted per account first, so that a text of one busy account is one row.
    per_account = bodies.groupBy("body", "account_id").agg(F.count("*").alias("posts"), F.sum("reposted").alias("reposts"), first)
    return per_account.groupBy("body").agg(
        F.sum("posts").alias("posts"), F.count("*").alias("accounts"), F.sum("reposts").alias("reposts"), F.min("first").alias("first")
    ).where("posts > 1").select("body", "posts", "accounts", "reposts", F.col("first.post_id").alias("first_post_id"),
                                F.col("first.account_id").alias("first_account_id"))


REPOSTED_TEXTS_SQL = r"""
WITH p AS (SELECT DISTINCT post_id, account_id, created_at, text, regexp_replace(text, '^( *RT @[^\s\x0B:]+: )+', '') AS rest
           FROM posts WHERE text IS NOT NULL),
b AS (SELECT *, array_to_string(list_filter(string_split(regexp_replace(lower(translate(rest, chr(13) || chr(10), '  ')), '[^a-z \t\x0B\f]', '', 'g'), ' '),
                                            lambda x: x <> ''), ' ') AS body FROM p)
SELECT body, count(*) AS posts, count(DISTINCT account_id) AS accounts, CAST(sum(CASE WHEN rest <> text THEN 1 ELSE 0 END) AS BIGINT) AS reposts,
       arg_min(post_id, (created_at, post_id)) AS first_post_id, arg_min(account_id, (created_at, post_id)) AS first_account_id
FROM b WHERE body <> '' GROUP BY body HAVING count(*) > 1"""
