"""Quality rules for documents: counts of bad signs, and distance from how a language is written."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyml.llm.shared import SPACES, let, written

SYMBOLS = "[#*$%&|<>]"
#: Classes of characters that are counted; all others, mostly small letters and white space, are one more.
CLASSES = (r"\p{Lu}", "[0-9]", r"[.,;:!?'\"()-]", SYMBOLS)
#: Common words per language that have a bin of their own.
COMMON_WORDS = 50
#: Languages with fewer words than this get no reference.
LEAST_WORDS = 1000


@dataclass(frozen=True)
class Limits:
    """When a document is rejected. Distances are Jensen-Shannon distances, from 0 to 1."""

    words: int = 10
    repeated_percent: int = 20
    #: Fewest words for a judgement by character classes, and by common words.
    class_words: int = 20
    common_words: int = 60
    class_distance: float = 0.25
    common_distance: float = 0.45


@dataclass(frozen=True)
class References:
    """For each language the shares of the character classes and of its common words."""

    classes: dict[str, list[float]]
    #: Words are known by their hashes.
    common: dict[str, dict[int, float]]


def _words(text: Column) -> Column:
    body = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, SPACES))


def _classes(text: Column) -> list[Column]:
    """Characters of each class, and all characters."""
    return [*[F.regexp_count(text, F.lit(pattern)) for pattern in CLASSES], F.length(text)]


def references(docs: DataFrame) -> References:
    """Learn each language's histograms from all ``docs`` with a ``lang`` and a text.

    The driver receives ``COMMON_WORDS`` words and five shares per language
    that has at least ``LEAST_WORDS`` words.
    """
    texts = docs.where("lang is not null and text is not null").select("lang", "text")
    words = texts.select("lang", F.explode(_words(F.col("text"))).alias("word")).groupBy("lang", F.xxhash64("word").alias("word")).count()
    by_count = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counts = written(words, "words")
    total = {r["lang"]: r["n"] for r in counts.groupBy("lang").agg(F.sum("count").alias("n")).collect()}
    common: dict[str, dict[int, float]] = {lang: {} for lang, n in total.items() if n >= LEAST_WORDS}
    top = counts.withColumn("place", F.row_number().over(by_count)).where(F.col("place") <= COMMON_WORDS)
    for r in top.where(F.col("lang").isin(list(common))).collect():
        common[r["lang"]][r["word"]] = r["count"] / total[r["lang"]]
    sums = texts.select("lang", F.posexplode(F.array(*_classes(F.col("text")))).alias("place", "n"))
    seen = {lang: [0] * (len(CLASSES) + 1) for lang in common}
    for r in sums.where(F.col("lang").isin(list(common))).groupBy("lang", "place").agg(F.sum("n").alias("n")).collect():
        seen[r["lang"]][r["place"]] = r["n"]
    classes = {lang: [n / max(all_chars, 1) for n in (*own, all_chars - sum(own))] for lang, (*own, all_chars) in seen.items()}
    return References(classes, common)


def _divergence(p: Column, q: Column) -> Column:
    """What one bin with the shares ``p`` and ``q`` adds to the Jensen-Shannon divergence in bits."""
    def half(a):
        return F.when(a > 0, a * F.log2(2 * a / (p + q))).otherwise(0.0)
    return (half(p) + half(q)) / 2


def _distance(divergence: Column) -> Column:
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _map(values: dict, of) -> Column:
    return F.create_map(*[x for key, value in values.items() for x in (F.lit(key), of(value))])


def _common_distance(words: Column, shares: Column, known: list[int]) -> Column:
    """Distance between the hashes of a text's words and the language's common words; all others are one bin."""
    total, zero = F.size(words).cast("double"), F.lit(0.0)
    every = F.aggregate(F.map_values(shares), zero, lambda a, x: a + x)

    def of_common(found):  # sorted, so that equal words stand together
        def add(starts):
            def one(state, k):
                at = starts[k]
                p = (F.coalesce(F.get(starts, k + 1), F.size(found)) - at) / total
                return let(F.element_at(shares, found[at]), lambda q: F.when(q.isNull(), state).otherwise(F.struct(
                    (state["d"] + _divergence(p, q)).alias("d"), (state["p"] + p).alias("p"), (state["q"] + q).alias("q"))))

            none = F.struct(zero.alias("d"), zero.alias("p"), zero.alias("q"))
            return F.when(F.size(starts) == 0, none).otherwise(F.aggregate(F.sequence(F.lit(0), F.size(starts) - 1), none, one))

        places = F.filter(F.transform(found, lambda x, i: F.when((i == 0) | (x != F.get(found, i - 1)), i)), lambda i: i.isNotNull())
        return let(let(places, add), lambda s: _distance(
            s["d"] + (every - s["q"]) / 2 + _divergence(F.greatest(1 - s["p"], zero), F.greatest(1 - every, zero))))

    return let(F.sort_array(F.filter(words, lambda w: w.isin(known))), of_common)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a five-word window which the text has at least twice."""

    def covered(hashes):
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def places(sorted_at):
            def repeated(x, k):
                return F.coalesce(F.get(sorted_at, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(
                    F.get(sorted_at, k + 1)["h"] == x["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(sorted_at, repeated), lambda x: x["i"]))

        start = F.struct(F.lit(-5).alias("last"), F.lit(0).alias("n"))
        return F.aggregate(let(at, places), start, lambda s, i: F.struct(
            i.alias("last"), (s["n"] + F.least(F.lit(5), i - s["last"])).alias("n")), lambda s: s["n"])

    # The last four windows are shorter, so they never equal another one.
    windows = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, 5)]))
    some = let(windows, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))
    return F.when(F.size(words) < 6, 0).otherwise(some)


def measures(known: References, limits: Limits = Limits(), text: str = "text", lang: str = "lang") -> Column:
    """Everything the rules say about a row, as one struct column.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``class_distance``,
    ``common_distance``, ``base_failed`` and ``kept``. A null text has no
    words and fails. A row whose language is null is compared with
    the reference whose common words are nearest. So is a row whose language
    has no reference, but by character classes alone: all of its words are
    foreign to every reference, also in a good text. Where a text is too short
    for a distance, that distance is null.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    with_words = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    langs = sorted(known.classes)
    words_known = sorted({w for shares in known.common.values() for w in shares})
    references_by_lang = _map({x: x for x in langs}, lambda x: F.struct(
        F.array(*map(F.lit, known.classes[x])).alias("classes"), _map(known.common[x], F.lit).alias("common")))

    def of_words(words):
        return let(F.length(F.array_join(words, "")), lambda chars: let(
            F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: of_hashes(chars, hashes)))

    def class_shares(n):
        rest = n[len(CLASSES)] - sum((n[i] for i in range(1, len(CLASSES))), n[0])
        return F.transform(F.array(*[n[i] for i in range(len(CLASSES))], rest), lambda x: x / F.greatest(n[len(CLASSES)], F.lit(1)))

    def distances(count, hashes, own):
        def of_classes(ref):
            return _distance(F.aggregate(F.zip_with(own, ref["classes"], _divergence), F.lit(0.0), lambda a, x: a + x))

        def to(ref):
            return F.struct(F.when(count >= limits.common_words, _common_distance(hashes, ref["common"], words_known)).alias("common"),
                            of_classes(ref).alias("classes"))

        def near(ref):
            return F.struct(_common_distance(hashes, ref["common"], words_known).alias("common"), of_classes(ref).alias("classes"))

        def to_nearest(found):
            judged_by_words = F.col(lang).isNull() & (count >= limits.common_words)
            return F.struct(F.when(judged_by_words, found["common"]).alias("common"), found["classes"].alias("classes"))

        return let(F.try_element_at(references_by_lang, F.col(lang)), lambda ref: F.when(ref.isNotNull(), to(ref)).otherwise(
            let(F.array_min(F.transform(F.map_values(references_by_lang), near)), to_nearest)))

    def of_hashes(word_chars, hashes):
        count = F.size(hashes)
        class_distance = common_distance = F.lit(None).cast("double")
        if langs:
            apart = let(let(F.array(*_classes(body)), class_shares), lambda own: distances(count, hashes, own))
            both = F.when(count >= limits.class_words, apart)
            class_distance, common_distance = both["classes"], both["common"]
        return F.struct(
            count.cast("long").alias("n_words"), word_chars.cast("long").alias("word_chars"),
            F.regexp_count(body, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            let(with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            class_distance.alias("class_distance"), common_distance.alias("common_distance"))

    def judged(m):
        base = (m["n_words"] < limits.words) | (100 * m["n_repeat_words"] > limits.repeated_percent * m["n_words"])
        far = (F.coalesce(m["class_distance"] > limits.class_distance, F.lit(False))
               | F.coalesce(m["common_distance"] > limits.common_distance, F.lit(False)))
        return F.struct(*[m[x].alias(x) for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                                  "class_distance", "common_distance")],
                        base.alias("base_failed"), (~base & ~far).alias("kept"))

    return let(let(_words(body), of_words), judged)


def keep_good(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The rows of ``docs`` that the rules keep, unchanged."""
    return docs.where(measures(references(docs), limits)["kept"])
