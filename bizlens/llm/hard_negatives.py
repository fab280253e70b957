"""Hard negatives for contrastive training: near vectors of another label, but not too near.

Each anchor has a few positives, its nearest vectors of the same label. A negative for a
positive must score between a lower and an upper share of the positive's score. These windows
overlap. The upper limits of an anchor's positives cut the scores into slots that don't, and
only the best of each slot are kept, first while rows stream past, then over all parts. Put
together, an anchor's slots are one descending list, and each window's answer is a run of it.

Anchors are packed into blocks of bounded size, and every block meets all vectors, in
several lanes that work side by side. A task holds one block, its best finds and one batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizlens.session import cut_lineage

#: Bytes of the anchors that one task holds, and of the numbers it works on at once.
BLOCK_BYTES = 16 << 20
#: Most vectors that one lane streams past a block.
LANE_ROWS = 1 << 22

_READY = "id long, label long, vector binary"
_SCORED = "anchor_id long, slot int, id long, score long"
#: Vectors longer than this in fixed point could have scores beyond 64 bits.
_LONGEST = 2.0 ** 28


# --- fixed point -----------------------------------------------------------------------

def _fixed_point(batches: Iterator[pa.RecordBatch], scale: float) -> Iterator[pa.RecordBatch]:
    """Vectors as 32-bit whole numbers; rows with a null or non-finite component are left out."""
    for batch in batches:
        lists = batch.column(2).cast(pa.large_list(pa.float64()))
        values = lists.flatten()
        lengths = np.array([n or 0 for n in lists.value_lengths().to_pylist()], dtype=np.int64)
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        known = np.asarray(values.is_valid())
        numbers = np.floor(values.fill_null(0.0).to_numpy(zero_copy_only=False) * scale)
        with np.errstate(invalid="ignore", over="ignore"):
            fine = known & np.isfinite(numbers)
            squares = np.where(fine, numbers, 0.0) ** 2
        keep = [i for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
                if fine[a:b].all() and squares[a:b].sum() < _LONGEST ** 2]
        whole = np.where(fine & (np.abs(numbers) < 2 ** 31), numbers, 0).astype("<i4")
        kept = batch.take(pa.array(keep, pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [kept.column(0), kept.column(1), pa.array([whole[bounds[i]:bounds[i + 1]].tobytes() for i in keep], pa.binary())],
            names=["id", "label", "vector"])


def _matrix(column: pa.Array | list[bytes], width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    rows = column.to_pylist() if isinstance(column, pa.Array) else column
    return np.frombuffer(b"".join(r.ljust(4 * width, b"\0") for r in rows), "<i4").reshape(len(rows), width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` and ``b``."""
    def longest(m: np.ndarray) -> float:
        return float(np.sqrt((m.astype(np.float64) ** 2).sum(axis=1).max(initial=0.0)))

    # No partial sum can exceed the product of the lengths, so doubles are exact below 2^53.
    if longest(a) * longest(b) < 2.0 ** 52:
        return (a.astype(np.float64) @ b.astype(np.float64).T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


# --- the best of a stream --------------------------------------------------------------

class _Best:
    """The ``size`` highest scores seen, ties by smaller id, each id once."""

    def __init__(self, size: int) -> None:
        self.size = size
        self.scores, self.ids = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        if len(self.scores) == self.size:
            near = scores >= self.scores[-1]
            scores, ids = scores[near], ids[near]
        if not len(scores):
            return
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))
        first = np.sort(np.unique(ids[order], return_index=True)[1])[:self.size]
        self.scores, self.ids = scores[order][first], ids[order][first]


def window_limits(positive: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole score from ``low`` to ``high`` percent of each positive's score."""
    return -((-low * positive) // 100), (high * positive) // 100


class _Positives:
    """The nearest vectors of an anchor's own label."""

    def __init__(self, anchor: tuple, size: int) -> None:
        self.id, self.label = anchor[:2]
        self.best = _Best(size)

    def add(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        own = (labels == self.label) & (ids != self.id)
        self.best.add(scores[own], ids[own])

    def slots(self) -> list[_Best]:
        return [self.best]


class _Negatives:
    """The nearest vectors of other labels in each slot between the upper limits of the windows."""

    def __init__(self, anchor: tuple, size: int, low: int, high: int) -> None:
        self.id, self.label = anchor[:2]
        least, greatest = window_limits(np.array(sorted(set(anchor[3]), reverse=True), np.int64), low, high)
        open_ = least <= greatest
        # Positives whose limits round to one value share a slot, and the lower one bounds it.
        tops, first = np.unique(-greatest[open_], return_index=True)
        counts = np.diff(np.append(first, open_.sum()))
        self.tops, self.floors = -tops, least[open_][first + counts - 1]
        self.best = [_Best(size) for _ in self.tops]

    def add(self, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> None:
        if not len(self.tops):
            return
        inside = (labels != self.label) & (scores <= self.tops[0]) & (scores >= self.floors[-1])
        scores, ids = scores[inside], ids[inside]
        slot = np.searchsorted(-self.tops, -scores, side="right") - 1
        for i, best in enumerate(self.best):
            mine = (slot == i) & (scores >= self.floors[i])
            best.add(scores[mine], ids[mine])

    def slots(self) -> list[_Best]:
        return self.best


def _meet(batches: Iterator[pa.RecordBatch], collector) -> Iterator[pa.RecordBatch]:
    """Every block's best finds; a block's anchors arrive before the vectors of its lane."""
    block, anchors, vectors, collectors = None, [], None, []

    def finds() -> pa.RecordBatch:
        rows = [(c.id, i, best) for c in collectors for i, best in enumerate(c.slots()) if len(best.ids)]
        sizes = [len(best.ids) for _, _, best in rows]

        def joined(parts: list) -> np.ndarray:
            return np.concatenate(parts) if parts else np.empty(0, np.int64)

        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([r[0] for r in rows], sizes).astype(np.int64)),
             pa.array(np.repeat([r[1] for r in rows], sizes).astype(np.int32)),
             pa.array(joined([b.ids for *_, b in rows])), pa.array(joined([b.scores for *_, b in rows]))],
            names=["anchor_id", "slot", "id", "score"])

    def compare(ids: np.ndarray, labels: np.ndarray, column: pa.Array) -> None:
        nonlocal vectors
        width = max([len(v) for v in anchors] + [len(v) for v in column.to_pylist()]) // 4
        if vectors is None or vectors.shape[1] != width:
            vectors = _matrix(anchors, width)
        rows = _matrix(column, width)
        step = max(1, BLOCK_BYTES // (8 * len(ids)))
        for start in range(0, len(collectors), step):
            for c, scores in zip(collectors[start:start + step], _products(vectors[start:start + step], rows)):
                c.add(scores, ids, labels)

    for batch in batches:
        lanes = np.stack([np.asarray(batch.column(0)), np.asarray(batch.column(1))], axis=1)
        is_row = np.asarray(batch.column(2).cast(pa.int8())).astype(bool)
        cuts = np.flatnonzero((np.diff(lanes, axis=0) != 0).any(axis=1) | (np.diff(is_row.astype(np.int8)) != 0)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if start == end:
                continue
            if block != tuple(lanes[start]):
                yield finds()
                block, anchors, vectors, collectors = tuple(lanes[start]), [], None, []
            part = batch.slice(start, end - start)
            if is_row[start]:
                if collectors:
                    compare(np.asarray(part.column(3)), np.asarray(part.column(4)), part.column(5))
            else:
                anchors += part.column(5).to_pylist()
                collectors += map(collector, zip(*(part.column(i).to_pylist() for i in (3, 4, 5, 6))))
    yield finds()


def _best_of_all(anchors: DataFrame, vectors: DataFrame, collector, blocks: int, lanes: int, size: int) -> DataFrame:
    """The ``size`` best per anchor and slot, from every vector."""
    none = F.lit(None).cast("array<long>")
    headers = anchors.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"),
                             F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(False).alias("is_row"),
                             "id", "label", "vector", "positives" if "positives" in anchors.columns else none.alias("positives"))
    rows = vectors.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
                          F.pmod(F.hash("id"), F.lit(lanes)).alias("lane"), F.lit(True).alias("is_row"),
                          "id", "label", "vector", none.alias("positives"))
    met = (headers.unionByName(rows).repartition("block", "lane").sortWithinPartitions("block", "lane", "is_row")
                  .mapInArrow(partial(_meet, collector=collector), _SCORED))
    order = Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "id")
    return met.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low: int = 30,
                        high: int = 90, scale: float = 256.0, id_column: str = "vec_id", vector: str = "embedding",
                        label: str = "label") -> DataFrame:
    """The best negatives for each of an anchor's positives.

    Components are multiplied by ``scale`` and rounded down, and a score is the inner product
    of these whole numbers, so results are exact and don't depend on the order of additions.
    Higher scores come first, ties by smaller id. An anchor's positives are its first
    ``positives`` other rows of the same label. For each, the first ``negatives`` rows of
    other labels are returned whose score is from ``low`` to ``high`` percent of the
    positive's. Columns: ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score``, ``negative_score``.

    Rows with a null id, label or vector or a null or non-finite component take no part, nor
    do vectors whose scores could exceed 64 bits. Shorter vectors count as ending in zeros.
    An id that occurs in several rows counts once, with its best score; as an anchor it
    stands for the least of its rows. Anchors without positives or negatives have no rows.
    """
    named = vectors.filter(F.col(id_column).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull())
    chosen = named.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(label).alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    ready = cut_lineage(chosen.select("id", "label", "vector").mapInArrow(partial(_fixed_point, scale=scale), _READY))
    anchor_ids = chosen.filter("is_anchor").select("id").distinct()
    anchors = cut_lineage(ready.join(anchor_ids, "id", "left_semi").groupBy("id").agg(
        F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))

    size = anchors.agg(F.coalesce(F.sum(F.octet_length("vector") + 64), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    lanes = max(1, -(-partitions // blocks), -(-ready.count() // LANE_ROWS))

    near = cut_lineage(_best_of_all(anchors, ready, partial(_Positives, size=positives), blocks, lanes, positives)
                       .select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")))
    limits = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("positive_score").alias("positives"))
    found = _best_of_all(anchors.join(limits, "id"), ready, partial(_Negatives, size=negatives, low=low, high=high),
                         blocks, lanes, negatives)

    # Slots descend and don't overlap, so their finds in order of score are one list per anchor.
    lists = found.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), F.col("id").alias("negative_id")))).alias("ranked"))
    score = F.col("positive_score")
    run = F.slice(F.filter("ranked", lambda n: -n["below"] * 100 <= score * high), 1, negatives)
    inside = F.filter(run, lambda n: -n["below"] * 100 >= score * low)
    return near.join(lists, "anchor_id").select(
        "anchor_id", "positive_id", "positive_score", F.posexplode(inside).alias("place", "negative")).select(
        "anchor_id", "positive_id", (F.col("place") + 1).cast("int").alias("rank"), "negative.negative_id",
        "positive_score", (-F.col("negative.below")).alias("negative_score"))
