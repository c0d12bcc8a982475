"""Documents whose word shingles overlap strongly, found with a token-group matrix.

Similar documents are put into groups. For each group, the union of the
shingles that its documents can be found by is kept (the matrix). A document
can be similar to a member only if enough of its own shingles are in that
union, so the other groups are never opened. Opened groups are compared
exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyml.llm.exchange import packed, unpacked
from tallyml.llm.shared import components, hinted, written

#: Log2 of the counters that estimate how common a shingle is.
COUNTER_BITS = 20
CHUNK = 1 << 14
#: Shingles (not distinct) of the members, and of the visitors, that are compared at once.
MOST_SHINGLES = 500_000
#: Words whose hashes a task keeps.
KNOWN_WORDS = 150_000
#: A set's profile counts its shingles by hash in so many classes.
CLASSES = 64
#: Texts that are turned into sets at once.
TEXTS = 1000
#: Of the shingles that a pair is looked up by, it has so many in common.
SHARED = 2
MIX = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


def shingles(text: bytes, size: int, known: dict[bytes, int]) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``size`` words (fewer words: of the whole text); A-Z count as lower case.

    ``known`` keeps the hashes of words between calls.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(known) > KNOWN_WORDS:
        known.clear()
    for word in set(words):
        if word not in known:
            known[word] = xxhash.xxh64_intdigest(word)
    hashes = np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out ^ hashes[i:i + count]) * MIX[0]
        out ^= out >> np.uint64(32)
    return np.unique(out)


def _slices(batches):
    for batch in batches:
        for i in range(0, batch.num_rows, TEXTS):
            yield batch.slice(i, TEXTS)


def _common(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of the corpus fall on each counter. The table has a fixed size, whatever the corpus has."""
    def count(batches):
        known, total = {}, np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in _slices(batches):
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                np.add.at(total, (shingles(text or b"", size, known) >> np.uint64(64 - COUNTER_BITS)).astype(np.int64), 1)
        yield pa.RecordBatch.from_arrays([pa.array(range(0, len(total), CHUNK), pa.int64()), pa.array(
            [packed(total[i:i + CHUNK]) for i in range(0, len(total), CHUNK)], pa.binary())], ["start", "counts"])

    def add(table: pa.Table) -> pa.Table:
        total = sum(unpacked(x, "<i8") for x in table.column("counts").to_pylist())
        return pa.Table.from_arrays([table.column("start").slice(0, 1), pa.array([packed(total)], pa.binary())], ["start", "counts"])

    rows = docs.select("text").mapInArrow(count, "start long, counts binary").groupBy("start").applyInArrow(
        add, "start long, counts binary").collect()
    out = np.zeros(1 << COUNTER_BITS, np.uint32)
    for start, counts in rows:
        out[start:start + CHUNK] = np.minimum(unpacked(counts, "<i8"), 2 ** 32 - 1)
    return out


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The shingle set of every row of ``docs``: ``row``, ``doc_id``, ``key`` (equal for equal sets), ``n``, ``team``, ``found_by``, ``profile`` and ``tokens``.

    ``team`` is the group that a set belongs to at first; similar sets often
    agree in it. ``found_by`` has the rarest shingles: of sets that are
    similar enough, at least ``SHARED`` are the same. Of the equal sets that
    one task has, only the first row has the last three.
    """
    common = _common(docs, size)

    def run(batches):
        known, seen = {}, set()
        for batch in _slices(batches):
            out = []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                tokens = shingles(text or b"", size, known)
                n, key = len(tokens), xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63)
                if not n or key in seen:
                    out.append((key, n, 0, [], b"", b""))
                    continue
                seen.add(key)
                lows = [int((tokens * m).min()) for m in MIX[1:]]
                short = tokens >> np.uint64(16)  # a pair has far fewer than 2^48 shingles to tell apart
                rare = np.lexsort((short, common[tokens >> np.uint64(64 - COUNTER_BITS)]))
                reach = n - -(-percent * n // 100) + SHARED
                profile = np.bincount((short % np.uint64(CLASSES)).astype(np.int64), minlength=CLASSES).astype("<i4")
                out.append((key, n, hash((*lows,)), short[rare[:reach]].astype(np.int64), packed(profile), packed(np.diff(short, prepend=np.uint64(0)))))
            columns = list(zip(*out)) or [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["row", "doc_id", "key", "n", "team", "found_by", "profile", "tokens"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, "row long, doc_id long, key long, n long, team long, found_by array<long>, profile binary, tokens binary")


def _others(i: int, members: int, within: bool, roots: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets of a group have to be compared with its member ``i``.

    Visitors aren't compared with each other, and members with each other only
    if ``within``; nor is what links connect already, or what differs too much in size.
    """
    places = np.arange(len(roots))
    near = 100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])
    return (places > i if within else places >= members) & (roots != roots[i]) & near


def _hopeful(profiles: np.ndarray, roots: np.ndarray, sizes: np.ndarray, members: int, within: bool, percent: int) -> np.ndarray:
    """Which sets of a group can be similar to another one: in each class, two sets share no more than the smaller count."""
    keep = np.zeros(len(roots), bool)
    for i in range(members):
        others = np.flatnonzero(_others(i, members, within, roots, sizes, percent))
        most = np.minimum(profiles[others], profiles[i]).sum(1, dtype=np.int64)
        others = others[100 * most >= percent * (sizes[others] + sizes[i] - most)]
        keep[others] = True
        keep[i] |= len(others) > 0
    return keep


def _links(keys: list[int], roots: np.ndarray, tokens: list[np.ndarray], sizes: np.ndarray, members: int, within: bool,
           percent: int) -> list[tuple[int, int]]:
    """Pairs of keys that connect all similar sets of a group; the first ``members`` are its own, the others visit it."""
    starts = np.append(0, np.cumsum([len(t) for t in tokens])[:-1])
    _, flat = np.unique(np.concatenate(tokens), return_inverse=True)
    marked, found = np.zeros(flat.max() + 1, np.int32), []
    for i in range(members):
        others = _others(i, members, within, roots, sizes, percent)
        if not others.any():
            continue
        own = flat[starts[i]:starts[i] + len(tokens[i])]
        marked[own] = 1
        same = np.add.reduceat(marked[flat], starts)
        marked[own] = 0
        for j in np.flatnonzero(others & (100 * same >= percent * (sizes + sizes[i] - same))):
            if roots[i] != roots[j]:
                found.append((keys[i], keys[j]))
                roots[roots == roots[j]] = roots[i]
    return found


def _compare(grouped: DataFrame, visits: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` between the sets of each group, and between them and the sets that visit it.

    ``grouped`` has ``key, row, n, team, root`` of every set, and ``visits`` the ``key`` and ``team`` of visitors.
    Visitors of a much visited group are dealt to several tasks. Shingles are
    sent only of sets whose profile leaves a chance.
    """
    grouped = grouped.select("key", "row", "n", "team", "root")
    coming = written(visits.join(grouped.drop("team"), "key"), "visits")
    guests = coming.groupBy("team").agg(F.ceil(F.sum("n") / MOST_SHINGLES).alias("parts"))
    size = grouped.groupBy("team").agg(F.count("*").alias("size"))
    opened = written(size.join(guests, "team", "left").where(F.col("parts").isNotNull() | (F.col("size") > 1))
                     .select("team", F.coalesce("parts", F.lit(1)).cast("int").alias("parts")), "opened-groups")
    own = grouped.join(hinted(opened), "team").select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("guest"))
    from_afar = coming.join(hinted(opened), "team").select(
        *grouped.columns, "parts", F.pmod(F.xxhash64("key"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("guest"))
    place = "row long, key long, n long, root long, team long, part int, guest int"
    together = written(own.unionByName(from_afar).select("row", "key", "n", "root", "team", "part", "guest"), "compared-sets")

    def arranged(table: pa.Table) -> tuple:
        table = table.sort_by([("guest", "ascending"), ("key", "ascending")])
        members = int((table.column("guest").to_numpy() == 0).sum())
        return table, table.column("root").to_numpy().copy(), table.column("n").to_numpy(), members, table.column("part")[0].as_py() == 0

    def sift(table: pa.Table) -> pa.Table:
        table, roots, sizes, members, inside = arranged(table)
        profiles = np.stack([unpacked(x, "<i4") for x in table.column("profile").to_pylist()])
        return table.drop_columns("profile").filter(pa.array(_hopeful(profiles, roots, sizes, members, inside, percent)))

    def link(table: pa.Table) -> pa.Table:
        table, roots, sizes, members, inside = arranged(table)
        tokens = [np.cumsum(unpacked(x, "<u8"), dtype=np.uint64) for x in table.column("tokens").to_pylist()]
        found = _links(table.column("key").to_pylist(), roots, tokens, sizes, members, inside, percent)
        return pa.Table.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    columns = [x.split()[0] for x in place.split(", ")]
    profiled = sets.select("row", "profile").join(hinted(together), "row").select(*columns, "profile")
    hopeful = written(profiled.groupBy("team", "part").applyInArrow(sift, place), "hopeful-sets")
    full = sets.select("row", "tokens").join(hinted(hopeful), "row")
    return full.groupBy("team", "part").applyInArrow(link, "a long, b long")


def groups(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document, over links between sets of word shingles with a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``,
    the smallest id that a chain of links reaches. Documents without words,
    null texts too, are linked with nothing. Repeated rows are rows of their
    own in one component. An empty table gives an empty result; columns other
    than ``doc_id`` and ``text`` are ignored.

    No pair is lost: which groups there are only affects the time. First,
    every set is compared within its group and with the one other group that
    shares most of its rare shingles, which links large clusters of copies.
    Then larger groups are made, and the matrix says which of them can hold
    something similar that isn't linked yet.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be over 50 and at most 100")
    sets = written(_sets(docs, shingle, percent), "shingle-sets")
    distinct = written(sets.where("n > 0").groupBy("key").agg(
        F.min("row").alias("row"), F.max("n").alias("n"), F.max_by("team", -F.col("row")).alias("team"),
        F.min("doc_id").alias("lowest"), F.count("*").alias("copies")), "distinct-sets")
    # Groups that are too large for one task are dealt into several ones.
    large = written(distinct.groupBy("team").agg(F.ceil(F.sum("n") / MOST_SHINGLES).alias("parts")).where("parts > 1"), "large-groups")
    team = F.when(F.col("parts").isNull(), F.col("team")).otherwise(F.xxhash64("team", F.pmod(F.xxhash64("key"), F.col("parts"))))
    grouped = written(distinct.join(hinted(large), "team", "left").select("key", "row", "n", team.alias("team"), F.col("key").alias("root")), "grouped-sets")

    by_token = Window.partitionBy("token")
    found_by = sets.select("key", F.explode("found_by").alias("token")).repartition("token").dropDuplicates(["token", "key"])
    shared = written(found_by.withColumn("sets", F.count("*").over(by_token)).where("sets > 1").select("token", "key"), "shared-shingles")
    shared = written(shared.join(grouped.select("key", "team"), "key"), "matrix")
    first = (shared.withColumn("first", F.min("team").over(by_token)).where("first <> team")
             .groupBy("key", "first").agg(F.count("*").alias("overlap")).where(F.col("overlap") >= SHARED)
             .groupBy("key").agg(F.max_by("first", F.struct("overlap", "first")).alias("team")))
    first = written(first, "first-visits")
    links = written(_compare(grouped, first, sets, percent), "first-links")
    roots = hinted(components(links).withColumnRenamed("node", "key"))

    # Larger groups leave fewer visits: components whose first members met in the same group are put together.
    leads = written(grouped.select(F.col("key").alias("root"), F.col("team").alias("own")).join(first.toDF("root", "lead"), "root", "left")
                    .select("root", F.coalesce("lead", "own").alias("lead")), "leads")
    rooted = written(grouped.drop("root", "team").join(roots, "key", "left").withColumn("root", F.coalesce("root", "key")).join(leads, "root"), "rooted-sets")
    size = rooted.groupBy("lead").agg(F.ceil(F.sum("n") / MOST_SHINGLES).alias("parts"))
    team = F.xxhash64("lead", F.pmod(F.xxhash64("key"), F.col("parts")))
    grouped = written(rooted.join(size, "lead").select("key", "row", "n", "root", team.alias("team")), "regrouped-sets")
    # Shingles that only one component has lead to nothing new.
    several = F.min("root").over(by_token) < F.max("root").over(by_token)
    open_ = written(shared.select("key", "token").join(grouped.select("key", "root", "team"), "key")
                    .withColumn("several", several).where("several").drop("several"), "open-shingles")
    matrix = open_.groupBy("token", F.col("team").alias("to")).agg(F.min("root").alias("low"), F.max("root").alias("high"))
    asked = open_.join(matrix, "token").where((F.col("team") < F.col("to")) & ((F.col("low") != F.col("root")) | (F.col("high") != F.col("root"))))
    further = asked.groupBy("key", F.col("to").alias("team")).agg(F.count("*").alias("overlap")).where(
        F.col("overlap") >= SHARED).select("key", "team")
    links = links.union(written(_compare(grouped, further, sets, percent), "further-links"))

    linked = distinct.join(components(links).withColumnRenamed("node", "key"), "key", "left").withColumn("root", F.coalesce("root", "key"))
    named = linked.groupBy("root").agg(F.min("lowest").alias("component_id"), F.sum("copies").alias("copies")).where("copies > 1")
    named = written(linked.select("key", "root").join(named, "root").select("key", "component_id"), "components")
    return sets.join(hinted(named), "key", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
