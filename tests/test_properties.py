"""Generated inputs checked against plain-Python brute force."""

import re
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tallyml.operators import metrics as M
from tallyml.operators import text as T

# Characters whose lower-casing is the same in Python and on the JVM.
ALPHABET = "aAbBcCzZ \t\u000b\f\r\n-'.,!?é1@#"


def brute_words(text):
    out = []
    for line in re.split("\r\n|\r|\n", text):
        cleaned = re.sub("[^a-z \t\u000b\f]", "", line.lower())
        out.append([w for w in cleaned.split(" ") if w])
    return out


SLOW = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=25))
def test_words_and_bigrams_match_brute_force(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, text string")
    lines = [brute_words(t) for t in texts if t is not None]
    want_words = Counter(w for text in lines for line in text for w in line)
    want_bigrams = Counter(f"{a} {b}" for text in lines for line in text for a, b in zip(line, line[1:]))
    got_words = {r.word: r["count"] for r in T.word_counts(df).collect()}
    got_bigrams = {r.ngram: r["count"] for r in T.ngram_counts(df, n=2).collect()}
    assert got_words == dict(want_words)
    assert got_bigrams == dict(want_bigrams)


def brute_auc(rows):
    pos = [s for l, s in rows if l == 1.0]
    neg = [s for l, s in rows if l == 0.0]
    if not pos or not neg:
        return None
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


@SLOW
@given(st.lists(st.tuples(st.sampled_from([0.0, 1.0]), st.integers(0, 12).map(lambda x: x / 12)),
                min_size=1, max_size=60),
       st.sampled_from([1, 3, 128]))
def test_auc_matches_pairwise_count(spark, rows, ranges):
    df = spark.createDataFrame([("m", l, s) for l, s in rows], "model string, label double, score double")
    ladder = M.score_ladder(df, ["model"], ranges=ranges)
    got = M.auc_from_ladder(ladder, ["model"]).first().auc
    want = brute_auc(rows)
    assert (got is None and want is None) or abs(got - want) < 1e-12
    distinct = sorted({s for _, s in rows}, reverse=True)
    for r in ladder.collect():
        assert r.point == distinct.index(r.score) + 1
        assert r.pos_ge == sum(1 for l, s in rows if l == 1.0 and s >= r.score)
        assert r.neg_ge == sum(1 for l, s in rows if l == 0.0 and s >= r.score)
