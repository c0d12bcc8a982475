"""Corpus operators against plain versions, over small rows with odd ones among them."""

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tallyml.llm import (decontamination, exchange, language, lines, near_duplicates, packing, passages, quality,
                         scoring, sharding, token_counts)
from tallyml.llm.shared import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, part int, hash string"
WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """Invented words."""
    r = random.Random(seed)
    return " ".join("".join(r.choice("abcdefghiklmnorstu") for _ in range(r.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(1, 120), prose(2, 30)
    texts = [base, base, base.replace(base.split()[60], "changed"), None, "", " \t\n", "Éa ß 漢字", "a" * 3000, "aa " * 500,
             f"{prose(3, 40)} {shared} {prose(4, 40)}", f"{prose(5, 20)}\n{shared}\n{prose(6, 9)}", prose(7, 4000), "One", "x\x00y" * 40,
             "x\x00y" * 30]
    rows = [(i, t, "en" if i % 3 else None, None, len(t or ""), 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [(None, shared, "en", None, 1, 1, "x"), rows[0]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(autouse=True)
def small_parts(monkeypatch):
    monkeypatch.setattr(exchange, "PART_BYTES", 4000)


def test_shards(docs, empty):
    rows = sharding.shard_rows(docs, 8).collect()
    assert len(rows) == docs.count()
    for shard in range(8):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
    more = {(r["doc_id"], r["text_crc32"]): r["shard"] for r in sharding.shard_rows(docs, 9).collect()}
    assert all(more[r["doc_id"], r["text_crc32"]] == r["grown_shard"] for r in rows)
    assert sharding.shard_rows(empty, 8).count() == 0


def test_near_duplicate_groups(docs, empty):
    rows = docs.select("doc_id", "text").collect()

    def fingerprint(text):
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    fps = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (fps[i] ^ fps[j]).bit_count() <= 4 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = Counter((r[0], f"{fp:016x}", lowest[g]) for r, fp, g in zip(rows, fps, group))
    assert Counter(map(tuple, near_duplicates.groups(docs, 4, 4).collect())) == expected
    assert near_duplicates.groups(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rows = [(None, prose(30, 50)), (None, prose(31, 50)), (1, prose(32, 50)), (1, prose(33, 50)), (1, prose(33, 50)), (None, prose(32, 50)), (2, prose(33, 50))]
    kept = near_duplicates.keep_one(spark.createDataFrame([(i, t, None, None, 1, 1, "x") for i, t in rows], SCHEMA), 4, 4)
    assert Counter((r["doc_id"], r["text"]) for r in kept.collect()) == Counter(rows[:4])


def test_languages(spark, empty):
    rows = [(i, " ".join(random.Random(i).choices(w, k=30)), lang, None, 1, 1, "x") for i in range(40)
            for lang, w in (("en", "the and that with this from".split()), ("fr", "les des une dans pour avec".split()))]
    found = language.identify(spark.createDataFrame(rows, SCHEMA), language.learn(spark.createDataFrame(rows[::2] + rows[1:20:2], SCHEMA)), "lang")
    assert found.where("lang = lang_pred and score between 0 and 1").count() == 80
    odd = language.identify(spark.createDataFrame([(1, t, None, None, 1, 1, "x") for t in (None, "", "12 !")], SCHEMA), {}, "doc_id")
    assert {(r["lang_pred"], r["score"]) for r in odd.collect()} == {("und", 0.0)}
    assert language.learn(empty) == {}


def test_repeated_passages(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    order = sorted(((math.inf if i is None else i), (t or "").encode(), i) for i, t in rows)
    first, expected = {}, Counter()
    for key, text, _ in order:
        for at in range(len(text) - 49):
            first.setdefault(text[at:at + 50], key)
    for key, text, doc_id in order:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 49):
            if first[text[at:at + 50]] < key:
                gone[at:at + 50] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        expected[doc_id, len(text), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()] += 1
    assert Counter(map(tuple, passages.remove_repeats(docs).drop("kept").collect())) == expected
    assert passages.remove_repeats(empty).count() == 0


def test_common_prefixes_on_all_alphabets():
    r = random.Random(1)
    for letters, least in ((b"ab", 7), (b"a", 7), (b"ab\0\xff", 3)):
        pieces = list({bytes(r.choice(letters) for _ in range(r.randint(3, 40))) for _ in range(99)})
        text, groups = b"\0".join(pieces), {}
        for place, group in zip(*(x.tolist() for x in passages.repeated_prefixes(pieces, least))):
            groups.setdefault(group, []).append(text[place:place + least])
        assert all(len(set(g)) == 1 for g in groups.values())
        assert len({g[0] for g in groups.values()}) == len(groups)
        assert sum(map(len, groups.values())) == sum(max(len(p) - least + 1, 0) for p in pieces)


def test_repeated_lines(spark, empty):
    line = prose(20, 150)
    texts = [f"{line}\nonly here and nowhere else in this table\nshort", f"{line.upper()}!\nanother line that stands in one document",
             f"{line}s\nshort", None, ""]
    df = spark.createDataFrame([(i, t, None, None, len(t or ""), 1, "x") for i, t in enumerate(texts)], SCHEMA)
    out = {r["doc_id"]: r for r in lines.remove_repeats(df).collect()}
    assert [out[i]["text"] for i in range(5)] == [texts[0], "another line that stands in one document", "short", None, ""]
    assert out[2]["n_chars"] == 5 and lines.remove_repeats(df).columns == df.columns
    assert lines.remove_repeats(empty).count() == 0


def kept_lines(spark, texts):
    df = spark.createDataFrame([(i, t, None, None, len(t), 1, "x") for i, t in enumerate(texts)], SCHEMA)
    return {r["doc_id"]: r["text"] for r in lines.remove_repeats(df).collect()}


def test_near_lines_of_few_words(spark):
    r, texts = random.Random(5), []
    for i in range(300):  # up to a fifth of the characters changed, as whole words or one by one
        line = prose(1000 + i, r.randint(5, 40))
        if i % 2:
            words = line.split()
            k = min((k for k in range(len(words)) if len(words[k]) <= len(line) // 5), key=lambda k: abs(k - len(words) // 2))
            words[k] = "z" * len(words[k])
            texts += [line, " ".join(words)]
        else:
            at = set(r.sample(range(len(line)), len(line) // 10))
            texts += [line, "".join("z" if k in at else c for k, c in enumerate(line))]
    kept = kept_lines(spark, texts)
    assert all(kept[i] == texts[i] for i in range(0, 600, 2))
    assert sum(kept[i] == "" for i in range(1, 600, 2)) >= 0.97 * 300


def test_near_lines_of_documents_against_all_pairs(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    found = lines._each_line(docs.select("doc_id", "text")).cache()
    each = found.where(F.length("line") >= lines.NEAR_CHARS).groupBy("hash").agg(F.min("line").alias("line"), F.min(F.length("line")).alias("n")).cache()
    a, b = each.repartition(32).alias("a"), each.alias("b")
    longer = F.greatest("a.n", "b.n")
    edits = F.floor(longer * 0.2 + 1e-9).cast("int")
    near = a.join(F.broadcast(b), (F.col("a.hash") < F.col("b.hash")) & (F.abs(F.col("a.n") - F.col("b.n")) <= edits)).where(
        F.call_function("levenshtein", F.col("a.line"), F.col("b.line"), edits) >= 0).select("a.hash", "b.hash").collect()
    roots = {r["node"]: r["root"] for r in components(lines._near_lines(found)).collect()}
    linked = sum(x in roots and roots[x] == roots.get(y) for x, y in near)
    assert len(near) > 20 and linked >= 0.9 * len(near), (linked, len(near))


def test_near_lines_of_many_words(spark):
    words = prose(21, 3000).split()
    edited = [w for i, w in enumerate(words) if i % 40] + ["more"]
    other = words[:1000] + prose(22, 2000).split()
    texts = [" ".join(words), " ".join(edited), " ".join(other)]
    assert kept_lines(spark, texts) == {0: texts[0], 1: "", 2: texts[2]}


def test_repeated_lines_of_few_words_or_without_spaces(spark):
    texts = ["All rights reserved\n" + "漢字仮名交じり文の長い行" * 3, "all rights  reserved.\n" + "漢字仮名交じり文の長い行" * 3, "a\tbc\tdef\tgh", "a bc def gh", "12", "12"]
    assert kept_lines(spark, texts) == {0: texts[0], 1: "", 2: texts[2], 3: "", 4: "12", 5: "12"}


def test_token_counts_and_packing(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    folder, rows = os.environ["TOKENIZER_DIR"], docs.select("doc_id", "text").collect()
    path = os.path.join(folder, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    for _ in range(2):  # the second call finds all counts in the cache
        assert Counter(map(tuple, token_counts.count(docs, path, str(tmp_path / "cache")).collect())) == expected
    assert token_counts.count(empty, path, str(tmp_path / "none")).count() == 0

    path = os.path.join(folder, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    ids = Counter((i, np.array([*library.encode(t or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for i, t in rows)
    pieces = packing.pack(docs.dropDuplicates(["doc_id"]), path).collect()
    whole = {}
    for p in sorted(pieces, key=lambda p: p["start"]):
        whole[p["doc_id"]] = whole.get(p["doc_id"], b"") + p["ids"]
    assert set(whole.items()) <= set(ids) and len(whole) == len({i for i, _ in rows})
    sequences = {}
    for p in sorted(pieces, key=lambda p: p["offset"]):
        assert p["offset"] == sequences.get(p["sequence_id"], 0)
        sequences[p["sequence_id"]] = p["offset"] + p["length"]
    assert max(sequences.values()) <= 2048
    assert packing.pack(empty, path).count() == 0


def test_scores(docs, empty):
    rows = docs.select("doc_id", "text").collect()
    tokens = [[*WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), "\n"] for _, t in rows]
    learned = [i is not None and zlib.crc32(str(i).encode()) % 10 != 0 for i, _ in rows]
    counts = Counter(w for ws, use in zip(tokens, learned) if use for w in ws)
    total, floor = sum(counts.values()), 0.1 * (len(counts) + 1)
    expected = Counter((i, not use, len(ws), sum(counts[w] > 0 for w in ws), total,
                        round(sum(math.log10((counts[w] + 0.1) / (total + floor)) for w in ws), 5))
                       for (i, _), ws, use in zip(rows, tokens, learned))
    found = scoring.score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0).collect()
    assert Counter((*r[:5], round(r["base_score"], 5)) for r in found) == expected
    assert all(r["score"] < 0 for r in found)
    assert scoring.score(empty, F.lit(True)).count() == 0


def test_leaks(spark, docs, empty):
    item, other = prose(2, 30), prose(99, 25)
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, "too short")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(docs, benchmark).collect()} == {(9, 1), (10, 1), (None, 1)}
    assert decontamination.drop_leaks(docs, benchmark).count() == docs.count() - 3
    assert decontamination.leaks(empty, benchmark).count() == decontamination.leaks(docs, benchmark.limit(0)).count() == 0


def test_leaks_of_long_items(spark):
    items, rows = [], []
    for i in range(20):
        item, other = prose(200 + i, 1000 if i % 2 else 220).split(), prose(300 + i, 110).split()
        copy = [*other[:55], *item[55:-55], *other[55:]] if i % 2 else [*item[:100], *other[:20], *item[120:]]
        items.append((i, " ".join(item)))
        rows.append((i, " ".join([prose(400 + i, 30), *copy, prose(500 + i, 30)]), None, None, 1, 1, "x"))
    found = decontamination.leaks(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r["doc_id"], r["item_id"]) for r in found.collect()) == [(i, i) for i in range(20)]


def test_quality_in_rare_and_unnamed_languages(spark):
    r = random.Random(3)
    common = {"aa": prose(40, 30).split(), "bb": prose(41, 30).split()}

    def text(lang, n):
        return " ".join(r.choice(common[lang]) if r.random() < 0.6 else prose(r.randrange(10**6), 1) for _ in range(n))

    junk = " ".join(f"{r.randrange(10**6)} $%" for _ in range(50))  # made up for the test
    rows = [("aa", text("aa", 200_000)), ("bb", text("bb", 1500)), ("bb", junk), (None, text("aa", 200)), (None, text("bb", 200)), (None, prose(42, 200)),
            (None, junk), ("cc", prose(43, 200)), ("cc", junk)]
    df = spark.createDataFrame([(i, t, lang, None, 1, 1, "x") for i, (lang, t) in enumerate(rows)], SCHEMA)
    assert sorted(r["doc_id"] for r in quality.keep_good(df).collect()) == [0, 1, 3, 4, 7]


def test_quality(docs, empty):
    found = docs.select("doc_id", "text", quality.measures(quality.references(docs)).alias("m")).collect()
    for _, text, m in found:
        words, seen = WORDS.findall(text or ""), Counter()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen.update(windows)
        repeated = len({k for i, w in enumerate(windows) if seen[w] > 1 for k in range(i, i + 5)})
        full = [x for x in (text or "").split("\n") if WORDS.search(x)]
        assert m[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(full) - len(set(full)), repeated)
        assert m["base_failed"] == (len(words) < 10 or 100 * repeated > 20 * len(words)) and not (m["kept"] and m["base_failed"])
    assert quality.keep_good(empty).count() == 0
