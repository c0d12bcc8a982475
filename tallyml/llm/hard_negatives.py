"""Hard negatives: rows of another label that score nearly as high as an anchor's positives.

Anchors are clustered by direction. For each cluster, the candidates are
sorted once by the highest score that any member could reach with them (from
the angles to the cluster's centre). Every member walks that shared list and
stops as soon as the bound shows that nothing further on can change its result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallyml.llm.exchange import packed, unpacked
from tallyml.llm.shared import written

#: Queries and candidates that one task compares.
QUERIES, CANDIDATES = 32_768, 16_384
#: Members of a cluster, on average.
MEMBERS = 64
#: Candidates that are scored in the first step of a walk and at most in a later one.
FIRST_STEP, LARGEST_STEP = 256, 4096
ANY = 1 << 62


def _whole(vectors: DataFrame, scale: int) -> DataFrame:
    """``id``, ``label`` and ``vec`` (whole numbers, packed) of the usable rows."""
    def run(batches):
        for batch in batches:
            rows = (np.array(x, np.float64) for x in batch.column(2).to_pylist())
            vecs = [np.floor(scale * x).astype(np.int64) for x in rows]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([packed(((v << 1) ^ (v >> 63)).view("<u8")) for v in vecs], pa.binary())],
                ["id", "label", "vec"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    return usable.select(F.col("vec_id").cast(LongType()).alias("id"), F.col("label").cast(LongType()).alias("label"),
                         F.col("embedding").cast("array<double>")).mapInArrow(run, "id long, label long, vec binary")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Packed vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(column), width), np.int64)
    for row, data in zip(out, column.to_pylist()):
        v = unpacked(data, "<u8")
        row[:len(v)] = (v >> np.uint64(1)).view(np.int64) ^ -(v & np.uint64(1)).view(np.int64)
    return out


def _clusters(units: np.ndarray) -> np.ndarray:
    """A cluster number for each direction (k-means from evenly spaced rows)."""
    centres = units[::MEMBERS].copy()
    for _ in range(4):
        own = np.concatenate([np.argmax(units[i:i + 4096] @ centres.T, axis=1) for i in range(0, len(units), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, units)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 0, sums / np.where(norms > 0, norms, 1), centres)
    return own


def _best(q: dict[str, np.ndarray], c: dict[str, np.ndarray], k: int, same: bool) -> tuple[np.ndarray, ...]:
    """For each query its ``k`` best candidates within its limits: places of query and candidate, and the score."""
    length = {id(x): np.sqrt((x["vec"].astype(np.float64) ** 2).sum(1)) for x in (q, c)}
    qn, cn = length[id(q)], length[id(c)]
    # Scores are exact in doubles up to 2^53; only larger vectors need slower whole numbers.
    kind = np.float64 if qn.max() * cn.max() < 2 ** 53 else np.int64
    queries, candidates = q["vec"].astype(kind), c["vec"].astype(kind)
    units, others = q["vec"] / np.maximum(qn, 1)[:, None], c["vec"] / np.maximum(cn, 1)[:, None]
    own = _clusters(units)
    least, slack, found = q["low"].astype(np.int64), 1e-6 * cn.max(), []
    for cluster in np.unique(own):
        active = np.flatnonzero(own == cluster)
        centre = units[active].mean(0)
        centre /= max(np.linalg.norm(centre), 1e-12)
        widest = np.arccos(np.clip(units[active] @ centre, -1, 1)).max()
        bound = cn * np.cos(np.maximum(np.arccos(np.clip(others @ centre, -1, 1)) - widest, 0)) + slack
        order = np.argsort(-bound)
        held = np.zeros((3, 0), np.int64)
        at, step = 0, FIRST_STEP
        while at < len(order) and len(active):
            part = order[at:at + step]
            scores = (candidates[part] @ queries[active].T).astype(np.int64)
            fits = ((scores >= least[active]) & (scores <= q["high"][active])
                    & ((c["label"][part][:, None] == q["label"][active]) == same) & (c["id"][part][:, None] != q["id"][active]))
            x, y = np.nonzero(fits)
            held = np.concatenate([held, np.stack([active[y], part[x], scores[x, y]])], axis=1)
            held = held[:, np.lexsort((c["id"][held[1]], -held[2], held[0]))]
            starts = np.flatnonzero(np.append(True, held[0, 1:] != held[0, :-1])) if held.size else np.zeros(0, np.int64)
            place = np.arange(held.shape[1]) - np.repeat(starts, np.diff(np.append(starts, held.shape[1])))
            last = held[:, place == k - 1]
            least[last[0]] = last[2]
            held = held[:, place < k]
            at, step = at + step, min(2 * step, LARGEST_STEP)
            if at < len(order):  # a member stops when no later candidate can reach its k-th best score
                active = active[bound[order[at]] * qn[active] + 1e-6 * qn[active] >= least[active]]
        found.append(held)
    return tuple(np.concatenate(found, axis=1))


def best(queries: DataFrame, candidates: DataFrame, k: int, same: bool) -> DataFrame:
    """The ``k`` candidates with the highest scores for each query ``(id, tag)``, ties by smaller id.

    Only scores from ``low`` to ``high`` count, and only candidates with the
    same label as the query (or, without ``same``, another one). Both tables
    are dealt into blocks, and every task compares one block of each.
    """
    groups = queries.count() // QUERIES + 1
    rows, cores = candidates.count(), candidates.sparkSession.sparkContext.defaultParallelism
    blocks = max(rows // CANDIDATES, min(rows // 512, cores)) + 1
    # Both tables need block numbers of one type: equal numbers of different types are sent to different tasks.
    left = queries.withColumn("g", F.pmod(F.xxhash64("id", "tag"), F.lit(groups)).cast("int")).withColumn(
        "b", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = candidates.withColumn("b", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")).withColumn(
        "g", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def run(own: pa.Table, others: pa.Table) -> pa.Table:
        if own.num_rows and others.num_rows:
            width = max(max(map(len, t.column("vec").to_pylist())) for t in (own, others)) // 8
            q, c = ({n: _matrix(t.column(n), width) if n == "vec" else t.column(n).to_numpy() for n in t.column_names if n not in "gb"}
                    for t in (own, others))
            x, y, scores = _best(q, c, k, same)
            found = [q["id"][x], q["tag"][x], c["id"][y], scores]
        else:
            found = [[], [], [], []]
        return pa.Table.from_arrays([pa.array(x, pa.int64()) for x in found], ["id", "tag", "other", "score"])

    pairs = left.groupBy("g", "b").cogroup(right.groupBy("g", "b")).applyInArrow(run, "id long, tag long, other long, score long")
    order = Window.partitionBy("id", "tag").orderBy(F.desc("score"), "other")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
         low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """Hard negatives of the rows of ``vectors`` (``vec_id``, ``embedding``, ``label``) that ``anchors`` selects.

    Components are multiplied by ``scale`` and rounded down, so scores (inner
    products) are whole numbers and ties are exact. An anchor's positives are
    the best other rows of its label. Its negatives for a positive are the
    best rows of other labels that score between ``low`` and ``high`` percent of that
    positive. Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, or a null or non-finite component,
    take no part. Shorter vectors count as filled up with zeros. Of rows with
    one id each is a candidate, but none of them for each other. An empty
    table gives an empty result; further columns are ignored.
    """
    candidates = written(_whole(vectors, scale), "whole-vectors")
    chosen = candidates.join(vectors.where(anchors).select(F.col("vec_id").cast(LongType()).alias("id")).distinct(), "id", "left_semi")
    own = written(chosen.dropDuplicates(["id"]), "anchors")
    limits = [F.lit(0).cast("long").alias("tag"), F.lit(-ANY).alias("low"), F.lit(ANY).alias("high")]
    found = written(best(own.select("*", *limits), candidates, positives, same=True)
                    .select("id", F.col("other").alias("tag"), F.col("score").alias("positive_score")), "positives")

    def down(percent: int) -> Column:  # that share of the score, rounded down exactly
        return F.floor(F.col("positive_score").cast("decimal(20,0)") * percent / 100).cast("long")

    asked = found.join(own, "id").select("id", "tag", "label", "vec", (-down(-low)).alias("low"), down(high).alias("high"))
    return best(asked, candidates, negatives, same=False).join(found, ["id", "tag"]).select(
        F.col("id").alias("anchor_id"), F.col("tag").alias("positive_id"), "rank",
        F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
