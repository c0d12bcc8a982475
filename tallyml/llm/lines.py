"""Remove lines that repeat earlier ones, exactly or with small edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyml.llm.shared import components, hinted, let, written

#: Lines of fewer characters are never removed: words and numbers repeat by chance.
LEAST_CHARS = 6
SIMILARITY = 0.8
#: Lines of at least ``LONG`` characters are looked up by fingerprints, those of at most
#: ``SHORT`` by grams: edits of single characters can touch most words of a short line.
#: Lines that are similar enough differ little in length, so any two share one of the ways.
LONG, SHORT = 200, 256
#: A fingerprint has three numbers of 64 bits. Near lines differ in at most ``MOST_BITS`` of the
#: 192 bits, and are found if they agree in one of twelve blocks of 16 bits.
NUMBERS, BLOCK, MOST_BITS = 3, 16, 50
#: Where words end: at spaces, and after each letter of scripts that are written without them.
WORD_ENDS = r" |(?<=[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u2E80-\u9FFF])"
#: Lines with fewer words and fewer characters than these are compared for equality alone.
NEAR_WORDS, NEAR_CHARS = 5, 20
#: (fewest characters, most characters, characters of a gram) of short lines.
GRAMS = ((0, 50, 6), (40, 150, 8), (120, SHORT, 12))
#: A short line is looked up by the smallest gram hash of each of so many bins (a power of two).
BINS = 16
#: Characters that are counted to rule out pairs before their edits are counted.
COUNTED = " etaoinsrhldcumg"
#: Longer lines are compared in pieces of so many characters.
PIECE = 2000
#: Characters by which the next piece is found again in the other line, and how many such marks are tried.
MARK, MARKS = 24, 4


def normalised(line: Column) -> Column:
    """A line in lower case without ASCII punctuation and control characters, its words one space apart."""
    bare = F.regexp_replace(F.lower(line), r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F\x00-\x08\x0E-\x1F]+", "")
    return F.btrim(F.regexp_replace(bare, r"[\x09-\x0D\x85\p{Z}]+", " "), F.lit(" "))


def _each_line(docs: DataFrame) -> DataFrame:
    """Normalised lines with their hash and the row they are from; rows with equal id and text are one row."""
    lines = docs.where("text is not null").select(
        "doc_id", F.xxhash64("doc_id", "text").alias("row"), F.posexplode(F.split("text", "\n")).alias("line_no", "line"))
    lines = lines.select("doc_id", "row", "line_no", F.explode(F.array(normalised(F.col("line")))).alias("line"))
    return lines.where(F.length("line") >= LEAST_CHARS).withColumn("hash", F.xxhash64("line"))


def _fingerprints(found: DataFrame) -> DataFrame:
    """SimHash of each different long line: ``hash``, ``length`` and the numbers ``f0`` to ``f2``.

    A bit is 1 if the words that have it in their hash make up more than half
    of the line's characters. Two counters share a number, one for a bit of
    each half. They are summed where the line is, so no counters are moved.
    """
    length = F.length("line")
    some = found.where(length >= LONG).select("hash", length.alias("length"), "line", F.monotonically_increasing_id().alias("id"))
    words = some.repartition("id").select("id", "hash", "length", F.explode(F.split("line", WORD_ENDS)).alias("word"))
    words = words.select("id", "hash", "length", F.length("word").cast("long").alias("weight"),
                         *[F.xxhash64("word", F.lit(i)).alias(f"h{i}") for i in range(NUMBERS)])
    both = (1 << 32) + 1
    counts = words.groupBy("id", "hash", "length").agg(F.sum("weight").alias("all"), *[
        F.sum(F.shiftrightunsigned(f"h{i}", k).bitwiseAND(F.lit(both)) * F.col("weight")).alias(f"c{i}_{k}")
        for i in range(NUMBERS) for k in range(32)])

    def bits(i: int, k: int) -> Column:
        # Adding this takes a counter over half of all to its bit 30.
        over = (F.col(f"c{i}_{k}") * 2 + (F.lit((1 << 30) - 1) - F.col("all")) * both).bitwiseAND(F.lit(both << 30))
        return F.shiftrightunsigned(over, 30 - k) if k < 31 else F.shiftleft(over, 1)

    numbers = [reduce(Column.bitwiseOR, [bits(i, k) for k in range(32)]).alias(f"f{i}") for i in range(NUMBERS)]
    return counts.select("hash", "length", *numbers).distinct()


def _alike(a: str, b: str) -> Column:
    """Whether lines can be near by their lengths and fingerprints."""
    m, n = F.col(f"{a}.length"), F.col(f"{b}.length")
    apart = sum(F.bit_count(F.col(f"{a}.f{i}").bitwiseXOR(F.col(f"{b}.f{i}"))) for i in range(NUMBERS))
    return (F.abs(m - n) <= _most_edits(m, n)) & (apart <= MOST_BITS)


def _blocks(prints: DataFrame, size: int) -> DataFrame:
    """``prints`` once for each block of ``size`` bits, with the block and its place as ``key``."""
    blocks = [F.shiftrightunsigned(f"f{i}", at).bitwiseAND(F.lit((1 << size) - 1)) + F.lit((i * 64 + at) << size)
              for i in range(NUMBERS) for at in range(0, 64, size)]
    return prints.select("*", F.explode(F.array(*blocks)).alias("key"))


def _keys(found: DataFrame) -> DataFrame:
    """The grams by which each short line is looked up: ``key``, ``hash``, ``length`` of the line and place ``at`` in it."""
    length = F.length("line")
    some = found.where((length <= SHORT) & ((length >= NEAR_CHARS) | (F.size(F.split("line", " ")) >= NEAR_WORDS))).groupBy("hash").agg(
        F.min("line").alias("line"))
    sizes = F.array(*[F.when(length.between(least, most), size) for least, most, size in GRAMS])
    sized = some.select("hash", "line", length.alias("length"), F.explode(F.array_compact(sizes)).alias("size"))
    placed = sized.where(F.col("length") >= F.col("size")).select("*", F.explode(F.sequence(F.lit(1), F.col("length") - F.col("size") + 1)).alias("at"))
    grams = placed.select("hash", "length", "size", F.col("at").cast("long").alias("at"), F.xxhash64(F.col("line").substr(F.col("at"), F.col("size"))).alias("gram"))
    # The upper 55 bits are from the gram's hash, the others say where it is.
    lowest = grams.groupBy("hash", "length", "size", F.col("gram").bitwiseAND(F.lit(BINS - 1)).alias("bin")).agg(
        F.min(F.col("gram").bitwiseAND(F.lit(-1 << 9)).bitwiseOR(F.col("at"))).alias("low"))
    return lowest.select(F.xxhash64("size", "bin", F.shiftright("low", 9)).alias("key"), "hash", "length",
                         F.col("low").bitwiseAND(F.lit((1 << 9) - 1)).cast("int").alias("at"))


def _most_edits(a: Column, b: Column) -> Column:
    """Edits that lines of these lengths may differ in."""
    return F.floor((1 - SIMILARITY) * F.greatest(a, b) + 1e-9).cast("int")


def _may_match(a: str, b: str) -> Column:
    """Whether lines can be near if they agree in the gram: what stands before and after it must not differ too much in length."""
    x, y, m, n = (F.col(f"{side}.{name}") for name in ("at", "length") for side in (a, b))
    return F.abs(x - y) + F.abs((m - x) - (n - y)) <= _most_edits(m, n)


def _edits_by_piece(a: Column, b: Column) -> Column:
    """Edits that turn ``a`` into ``b``, summed over pieces of ``a`` and what stands for them in ``b``.

    The start of each next piece is looked for in ``b`` near where it should
    be. The sum is never less than the edit distance.
    """
    pieces = F.ceil(F.length(a) / PIECE).cast("int")

    def add(state, i):
        def found(k):  # where the next piece starts in b, by the mark k
            begin = F.greatest(state["at"] + PIECE // 2, F.lit(1))
            mark = a.substr((i + 1) * PIECE + 1 + k * MARK, F.lit(MARK))
            place = F.call_function("locate", mark, b.substr(begin, F.lit(PIECE + (MARKS + 1) * MARK)))
            return F.when((F.length(mark) == MARK) & (place > 0), begin + place - 1 - k * MARK)

        def step(end):
            return F.struct(end.alias("at"), (state["n"] + F.levenshtein(
                a.substr(i * PIECE + 1, F.lit(PIECE)), b.substr(state["at"], end - state["at"]))).alias("n"))

        last = F.greatest(F.length(b) + 1, state["at"])
        end = F.when(i == pieces - 1, last).otherwise(F.coalesce(*map(found, range(MARKS)), F.least(state["at"] + PIECE, last)))
        return let(F.greatest(end, state["at"]), step)

    return F.aggregate(F.sequence(F.lit(0), pieces - 1), F.struct(F.lit(1).alias("at"), F.lit(0).alias("n")), add, lambda s: s["n"])


def _near(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """Those of the ``pairs`` of line hashes whose lines have an edit similarity of at least ``SIMILARITY``."""
    pairs = written(pairs.distinct(), "line-pairs")
    wanted = written(pairs.select(F.explode(F.array("a", "b")).alias("hash")).distinct(), "paired-lines")
    texts = found.select("hash", "line").join(hinted(wanted), "hash").groupBy("hash").agg(F.min("line").alias("line"))
    counts = F.struct(*[(F.length("line") - F.length(F.translate("line", c, ""))).alias(f"n{i}") for i, c in enumerate(COUNTED)])
    texts = written(texts.select("hash", "line", counts.alias("counts")), "counted-lines")
    both = pairs.join(texts.toDF("a", "x", "m"), "a").join(texts.toDF("b", "y", "n"), "b")
    x, y = F.col("x"), F.col("y")
    most = _most_edits(F.length(x), F.length(y))
    # An edit takes away at most one character and adds at most one.
    more = [F.col(f"m.n{i}") - F.col(f"n.n{i}") for i in range(len(COUNTED))]
    both = both.where((sum(F.greatest(d, F.lit(0)) for d in more) <= most) & (sum(F.greatest(-d, F.lit(0)) for d in more) <= most))
    near = F.when(F.greatest(F.length(x), F.length(y)) <= PIECE, F.call_function("levenshtein", x, y, most) >= 0).otherwise(
        _edits_by_piece(x, y) <= most)
    return written(both.where(near).select("a", "b"), "near-lines")


def _to_first(keyed: DataFrame, may_match) -> tuple[DataFrame, DataFrame]:
    """The rows of ``keyed`` whose key others have too, and pairs of each with the first row of its key."""
    same, own = Window.partitionBy("key"), F.struct(*[c for c in keyed.columns if c != "key"])
    shared = written(keyed.select("*", F.count("*").over(same).alias("n"), F.min(own).over(same).alias("first")).where("n > 1").drop("n"), "shared-keys")
    pairs = shared.select(own.alias("own"), "first").where("own.hash <> first.hash").where(may_match("first", "own"))
    return shared.drop("first"), pairs.select(F.col("first.hash").alias("a"), F.col("own.hash").alias("b"))


def _apart(keyed: DataFrame, may_match) -> DataFrame:
    """Pairs of rows that share a key and aren't connected yet."""
    a, b = keyed.alias("a"), keyed.alias("b")
    met = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.hash") < F.col("b.hash")) & (F.col("a.root") != F.col("b.root")) & may_match("a", "b"))
    return met.select(F.col("a.hash").alias("a"), F.col("b.hash").alias("b"))


def _near_lines(found: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between different lines that are near.

    Lines that share a gram or half a number of the fingerprint are compared
    with the first of them at first. Then those that share a gram or a block
    are compared with each other unless links connect them already. So a
    large group of near copies needs few comparisons.
    """
    prints = written(_fingerprints(found), "line-fingerprints")
    grams, short = _to_first(_keys(found), _may_match)
    _, long = _to_first(_blocks(prints, 2 * BLOCK), _alike)
    links = _near(short.union(long), found)
    roots = hinted(written(components(links).withColumnRenamed("node", "hash"), "line-roots"))
    grams, prints = (written(rows.join(roots, "hash", "left").withColumn("root", F.coalesce("root", "hash")), "rooted-lines") for rows in (grams, prints))
    return links.union(_near(_apart(grams, _may_match).union(_apart(_blocks(prints, BLOCK), _alike)), found))


def repeats(docs: DataFrame) -> DataFrame:
    """The lines to remove from each document: ``doc_id``, ``row`` (hash of id and text) and ``lines`` (numbers from 0).

    Lines are equal if they are so after :func:`normalised`. Near lines are
    found by blocks of their SimHash, and short ones by passages that they
    share; their edit similarity decides. Long lines with many edits can be
    missed: in a simulation, 91% were found with a twentieth of the words
    replaced, 60% with a tenth, 21% with a fifth, and 40% with a fiftieth of
    the characters changed one by one. Equal and near lines form groups,
    over several links if need be. Of a group, the line that comes first by
    document id and line number stays.
    """
    found = _each_line(docs)
    place = F.struct("doc_id", "row", "line_no")
    distinct = written(found.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")), "distinct-lines")
    grouped = components(_near_lines(found)).withColumnRenamed("node", "hash")
    near = distinct.join(grouped, "hash")
    first = near.groupBy("root").agg(F.min("first").alias("keep"))
    kept = near.join(first, "root").select("hash", "keep").union(
        distinct.where("n > 1").join(grouped, "hash", "left_anti").select("hash", F.col("first").alias("keep")))
    spare = found.join(hinted(written(kept, "kept-lines")), "hash").where(~place.eqNullSafe(F.col("keep")))
    return spare.groupBy("doc_id", "row").agg(F.collect_set("line_no").alias("lines"))


def remove_repeats(docs: DataFrame, report: bool = False) -> DataFrame:
    """``docs`` without lines that repeat an earlier line, exactly or nearly.

    All rows and columns stay; a text that loses all its lines is empty, and
    a column ``n_chars`` follows the text. Null texts, lines of fewer than
    six characters and empty tables are left as they are. Rows that repeat the id
    and text of another row get the same text as that row. With ``report``,
    only ``doc_id``, ``text``, ``n_lines`` and ``n_removed`` are returned.
    """
    spare = hinted(written(repeats(docs.select("doc_id", "text")), "repeated-lines").toDF("spare_id", "spare_row", "lines"))
    # The caller's columns travel in one struct, so their names can't clash.
    whole = F.struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("whole")
    rows = docs.select(whole, "doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    joined = rows.join(spare, (F.col("key") == F.col("spare_row")) & F.col("doc_id").eqNullSafe(F.col("spare_id")), "left")
    text = let(F.split("text", "\n"), lambda x: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("lines")), lambda i: x[i]), "\n"))
    same = F.col("lines").isNull()
    cut = joined.select("whole", "doc_id", "lines", "text", F.when(same, F.col("text")).otherwise(text).alias("left"))
    if report:
        return cut.select("doc_id", F.col("left").alias("text"), F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"),
                          F.when(same, 0).otherwise(F.size("lines")).alias("n_removed"))
    own = {name: F.col("whole").getField(name) for name in docs.columns}
    return cut.select(*[
        F.col("left").alias("text") if name == "text" else
        F.when(same, own[name]).otherwise(F.length("left")).cast(kind).alias(name) if name == "n_chars" else own[name].alias(name)
        for name, kind in docs.dtypes])
