"""Hard negatives, similar sets and spelling variants against brute-force versions, over small rows with odd ones among them."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyml.llm import hard_negatives, similar_sets, spelling


def prose(r, n, vocabulary=400):
    """Invented words."""
    return [f"w{r.randrange(vocabulary)}" for _ in range(n)]


# ---------------------------------------------------------------- similar sets

def plain_groups(rows, size, percent):
    sets = []
    for _, text in rows:
        words = (text or "").translate({c: c + 32 for c in range(65, 91)}).split()
        sets.append({" ".join(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    lowest = [min(rows[j][0] for j in range(len(rows)) if root[j] == root[i]) for i in range(len(rows))]
    return sorted((rows[i][0], len(sets[i]), lowest[i]) for i in range(len(rows)))


def edited(words, r, changes):
    words = list(words)
    for _ in range(changes):
        words[r.randrange(len(words))] = f"new{r.randrange(10 ** 6)}"
    return words


@pytest.mark.parametrize("limit, percent", [(500_000, 85), (300, 85), (2_000, 80)])
def test_similar_sets(spark, monkeypatch, limit, percent):
    monkeypatch.setattr(similar_sets, "MOST_SHINGLES", limit)
    r = random.Random(limit)
    passage, texts = prose(r, 40), [None, "", " \t\n", "One two", "one  TWO", "one", "É é", "a " * 300, "a " * 200]
    for _ in range(12):
        base = prose(r, r.choice([7, 12, 60, 200]))
        texts += [" ".join(edited(base, r, k)) for k in (0, 0, 1, 1, 2, 3, 5)]
    texts += [" ".join(edited(prose(r, 60) + passage + prose(r, 30), r, 1)) for _ in range(30)]
    chain = prose(r, 150)
    for _ in range(40):  # each is near its neighbours only
        chain = edited(chain, r, 2)
        texts.append(" ".join(chain))
    rows = list(enumerate(texts, 5)) + [(5, None), (8, "One two")]
    r.shuffle(rows)
    docs = spark.createDataFrame([(*x, 1, "x") for x in rows], "doc_id long, text string, key int, team string").repartition(5)
    found = similar_sets.groups(docs, 4, percent)
    expected = plain_groups(rows, 4, percent)
    # Rows without words are linked with nothing, not even with rows of the same id.
    assert sorted(map(tuple, found.collect())) == expected
    assert similar_sets.groups(docs.limit(0), 4, percent).count() == 0


# ---------------------------------------------------------------- hard negatives

def plain_negatives(rows, anchors, positives, negatives, low, high):
    usable = [(i, [int(256 * x // 1) for x in v], l) for i, v, l in rows
              if i is not None and l is not None and v is not None and all(x is not None and abs(x) < float("inf") for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for i, v, l in usable:
        if i % anchors == 0:
            ranked = sorted((-score(v, w), j, m) for j, w, m in usable if j != i)
            for s, j, _ in [x for x in ranked if x[2] == l][:positives]:
                fits = [(t, k) for t, k, m in ranked if m != l and low * -s <= 100 * -t <= high * -s][:negatives]
                out += [(i, j, n, k, -s, -t) for n, (t, k) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_hard_negatives(spark, monkeypatch, scale):
    monkeypatch.setattr(hard_negatives, "QUERIES", 12)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 90)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 8)
    monkeypatch.setattr(hard_negatives, "MEMBERS", 4)
    r = random.Random(3)
    centres = [[r.gauss(0, scale) for _ in range(8)] for _ in range(6)]
    rows = [(i, [x + r.gauss(0, 0.4 * scale) for x in r.choice(centres)], r.randrange(3)) for i in range(400)]
    rows += [(1000 + i, rows[i % 7][1], i % 3) for i in range(40)]  # ties
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")] * 8, 1), (2030, [float("inf")] * 8, 0), (2040, [1.0] * 8, None),
             (2050, [], 1), (2060, [0.0] * 8, 1), (2070, [2.0 * scale, 1.0], 2)]
    table = spark.createDataFrame([(*x, 7) for x in rows], "vec_id long, embedding array<double>, label int, id int").repartition(3)
    found = hard_negatives.mine(table, F.col("vec_id") % 10 == 0, 5, 10, 30, 90)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, found.collect())) == plain_negatives(rows, 10, 5, 10, 30, 90)
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_hard_negatives_in_many_shuffle_partitions(spark):
    r = random.Random(5)
    rows = [(i, [r.gauss(0, 1) for _ in range(6)], i % 3) for i in range(200)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    names = ["spark.sql.adaptive.coalescePartitions.enabled", "spark.sql.shuffle.partitions"]
    before = [spark.conf.get(name) for name in names]
    try:
        for name, value in zip(names, ["false", "23"]):
            spark.conf.set(name, value)
        found = sorted(map(tuple, hard_negatives.mine(table, F.col("vec_id") % 20 == 0).collect()))
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)
    assert found == plain_negatives(rows, 20, 5, 10, 30, 90)


# ---------------------------------------------------------------- spelling variants

def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(counts, ratio):
    form, out = {}, []
    for w, n in counts.items():
        around = sorted((-m, v) for v, m in counts.items() if near(w, v))
        form[w] = around[0][1] if around and -around[0][0] >= ratio * n else None
        out.append((w, n, len(around)))
    def root(w):
        return w if form[w] is None else root(form[w])
    return sorted((w, form[w], root(w), n, k, counts.get(form[w])) for w, n, k in out)


def test_spelling_variants(spark):
    r = random.Random(4)
    counts = Counter({"élégance": 60, "elégance": 12, "aabbcc": 50, "aabbc": 900, "abcabc": 7, "banana": 400, "bananna": 80, "banannas": 16, "bannannas": 5,
                      "Überall": 40, "überall": 8, "seldom": 4})
    for _ in range(60):
        word = "".join(r.choice("abcde") for _ in range(r.randint(6, 9)))
        counts[word] += r.choice([5, 30, 200])
        at = r.randrange(len(word))
        counts[word[:at] + r.choice(["", "x", "aa"]) + word[at + 1:]] += 6
    words = [w for w, n in counts.items() for _ in range(n)]
    r.shuffle(words)
    texts = [" ".join(w.upper() if w.isascii() and r.random() < 0.3 else w for w in words[i:i + 97]) for i in range(0, len(words), 97)]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate([None, "", "12 - 34", *texts])], "doc_id long, text string, word int")
    kept = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    found = spelling.variants(docs)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(plain_variants(kept, 5), key=repr)
    assert spelling.variants(docs.limit(0)).count() == 0
