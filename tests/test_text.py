"""Text jobs: DuckDB oracles, golden sample sentences, tokeniser edge cases, laws."""

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from tallyml.operators import text as T
from tallyml.plans import text_jobs as J
from tallyml.sources.lines import text_lines
from tests.oracle import assert_matches_sql

EXACT = ["text_lines", "post_tokens", "next_word_pairs", "content_tokens", "letter_counts",
         "letter_counts_by_source", "word_counts", "word_counts_top30", "word_counts_by_month",
         "word_post_frequency", "bigram_counts", "bigram_counts_top30", "trigram_counts",
         "content_bigram_counts", "top_content_words", "top_words_per_account", "post_token_stats",
         "corpus_summary", "word_counts_by_source", "top_bigrams_per_account"]

SAMPLE = [
    "crazy           @crazy fox jumped      over the fence",
    "crazy fox       jumped",
    "the fence       is high for fox",
    "crazy fox is smart",
    "fox             jumped very high",
]


@pytest.mark.parametrize("name", EXACT)
def test_matches_reference_sql(spark, sf001, name):
    assert_matches_sql(getattr(J, name)(spark, sf001), sf001, getattr(J, name.upper() + "_SQL"))


def _posts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")


def _as_dict(df, key):
    return {r[key]: r["count"] for r in df.collect()}


def test_sample_letters(spark):
    got = _as_dict(T.letter_counts(_posts(spark, SAMPLE)), "letter")
    assert got == {"e": 11, "f": 8, "r": 8, "o": 7, "c": 6, "h": 6, "a": 5, "x": 5, "y": 5, "i": 4,
                   "m": 4, "z": 4, "d": 3, "j": 3, "p": 3, "s": 3, "t": 3, "u": 3, "g": 2, "n": 2, "v": 2}
    assert sum(got.values()) == 97


def test_sample_words(spark):
    got = _as_dict(T.word_counts(_posts(spark, SAMPLE)), "word")
    assert got == {"fox": 5, "crazy": 4, "jumped": 3, "fence": 2, "high": 2, "is": 2, "the": 2,
                   "for": 1, "over": 1, "smart": 1, "very": 1}


def test_sample_bigrams(spark):
    got = _as_dict(T.ngram_counts(_posts(spark, SAMPLE), n=2), "ngram")
    assert got == {"crazy fox": 3, "fox jumped": 3, "the fence": 2, "crazy crazy": 1, "fence is": 1,
                   "for fox": 1, "fox is": 1, "high for": 1, "is high": 1, "is smart": 1,
                   "jumped over": 1, "jumped very": 1, "over the": 1, "very high": 1}
    assert sum(got.values()) == 19


def test_sample_top_words_with_spark_list(spark):
    words = StopWordsRemover.loadDefaultStopWords("english")
    stop = T.StopWords(spark.createDataFrame([(w,) for w in words], "word string"))
    counts = T.word_counts(_posts(spark, SAMPLE), stop_words=stop)
    top = T.top_k(counts, "word", 20).orderBy("rank")
    assert [(r.word, r["count"]) for r in top.collect()] == [
        ("fox", 5), ("crazy", 4), ("jumped", 3), ("fence", 2), ("high", 2), ("smart", 1)]


def test_pizza_bigrams(spark):
    got = _as_dict(T.ngram_counts(_posts(spark, ["I like to eat pizza"]), n=2), "ngram")
    assert got == {"i like": 1, "like to": 1, "to eat": 1, "eat pizza": 1}


@pytest.mark.parametrize("line, tokens", [
    ("Don't STOP", ["dont", "stop"]),
    ("e-mail 42 now", ["email", "now"]),
    ("tab\there x", ["tab\there", "x"]),
    ("a \t b", ["a", "\t", "b"]),
    ("café über", ["caf", "ber"]),
    ("solo", ["solo"]),
    ("", []),
    ("   ", []),
])
def test_tokeniser_edge_cases(spark, line, tokens):
    rows = T.tokenize(_posts(spark, [line]), keys=["post_id"]).orderBy("pos").collect()
    assert [r.word for r in rows] == tokens
    assert [r.pos for r in rows] == list(range(len(tokens)))


def test_lines_keep_empty_pieces(spark):
    # CRLF is one break, a lone CR and LF are breaks, empty pieces are lines.
    df = _posts(spark, ["a\r\nb\rc\n", "", None])
    rows = sorted((r.post_id, r.line_no, r.value) for r in text_lines(df, "text", ["post_id"]).collect())
    assert rows == [(0, 0, "a"), (0, 1, "b"), (0, 2, "c"), (0, 3, ""), (1, 0, "")]


def test_bigrams_never_cross_lines(spark):
    got = _as_dict(T.ngram_counts(_posts(spark, ["one two\nthree four", "five\r\nsix"]), n=2), "ngram")
    assert got == {"one two": 1, "three four": 1}


def test_bigram_total_law(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    total = T.ngram_counts(posts, n=2).agg(F.sum("count")).first()[0]
    stats = T.per_row_stats(posts).agg(F.sum("bigrams")).first()[0]
    assert total == stats


def test_counts_ignore_partitioning(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    a = sorted(T.word_counts(posts).collect())
    b = sorted(T.word_counts(posts.repartition(7)).collect())
    assert a == b


@pytest.mark.parametrize("max_broadcast", [1_000_000, 0])
def test_large_stop_list_paths_equal_inline(spark, sf001, max_broadcast):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").select("text")
    table = spark.read.parquet(f"{sf001}/stop_words.parquet")
    inline = T.StopWords(table)
    joined = T.StopWords(table, max_inline=0, max_broadcast=max_broadcast)
    assert inline.inline and joined.inline is None and joined.broadcast == (max_broadcast > 0)
    a = sorted(T.ngram_counts(posts, n=2, stop_words=inline).collect())
    b = sorted(T.ngram_counts(posts, n=2, stop_words=joined).collect())
    assert a == b
    c = sorted(T.word_counts(posts, stop_words=inline).collect())
    d = sorted(T.word_counts(posts, stop_words=joined).collect())
    assert c == d


def test_stop_words_match_exactly(spark):
    table = spark.createDataFrame([("the",), ("don't",), ("the",), (" fox",)], "word string")
    counts = _as_dict(T.word_counts(_posts(spark, ["The fox don't"]), stop_words=T.StopWords(table)), "word")
    assert counts == {"fox": 1, "dont": 1}


def test_approx_distinct_words_within_error(spark, sf001):
    exact = J.word_counts(spark, sf001).count()
    est = J.approx_distinct_words(spark, sf001).first()["distinct_words"]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_top_words_bounds(spark, sf001):
    exact = {r.word: r["count"] for r in J.word_counts(spark, sf001).collect()}
    c20 = sorted(exact.values(), reverse=True)[19]
    got = J.approx_top_words(spark, sf001).collect()
    assert len(got) == 20 and [r["rank"] for r in got] == list(range(1, 21))
    returned = {r.word: r["count"] for r in got}
    for w, c in returned.items():
        assert abs(c - exact[w]) <= 0.02 * exact[w]
        assert exact[w] >= 0.98 * c20
    for w, c in exact.items():
        if c > 1.02 * c20:
            assert w in returned


def test_next_word_law(spark, sf001):
    pairs = J.next_word_pairs(spark, sf001).where("next_word IS NOT NULL")
    grams = pairs.select(F.concat_ws(" ", "word", "next_word").alias("bigram")).groupBy("bigram").count()
    assert sorted(grams.collect()) == sorted(J.bigram_counts(spark, sf001).collect())


def test_window_pairing_equals_array_pairing(spark):
    posts = _posts(spark, SAMPLE + ["one two\nthree four five", "", None, "solo"])
    by_window = T.with_next_word(T.tokenize(posts, keys=["post_id"]), ["post_id"])
    by_array = T.next_word_pairs(posts, keys=["post_id"])
    cols = ["post_id", "line_no", "pos", "word", "next_word"]
    assert sorted(by_window.select(*cols).collect()) == sorted(by_array.select(*cols).collect())


def test_read_lines_from_text_files(spark, tmp_path):
    from tallyml.sources.lines import read_lines
    path = tmp_path / "lines.txt"
    path.write_bytes(b"Crazy fox\r\njumped\rover\n\nthe fence\n")
    lines = [r.value for r in read_lines(spark, str(path)).collect()]
    assert lines == ["Crazy fox", "jumped", "over", "", "the fence"]
    counts = _as_dict(T.word_counts(read_lines(spark, str(path)), "value"), "word")
    assert counts == {"crazy": 1, "fox": 1, "jumped": 1, "over": 1, "the": 1, "fence": 1}


def test_corpus_summary_law(spark, sf001):
    r = J.corpus_summary(spark, sf001).first()
    tokens = T.tokenize(spark.read.parquet(f"{sf001}/posts.parquet"), keys=["post_id"])
    # Each line with at least one word has exactly one word at position 0.
    lines_with_words = tokens.where(F.col("pos") == 0).count()
    assert r.bigrams == r.words - lines_with_words
    assert r.words == tokens.count()
    assert r.distinct_words == J.word_counts(spark, sf001).count()
