"""Exact similarity links between embeddings by dual traversal of cover trees.

Vectors are cut into blocks around pivots. Each block becomes a cover tree: nested levels of
centres whose radii halve, every vector within the radius of its centre. Two trees are walked
down together. A pair of nodes is dropped once the distance of the centres exceeds the
threshold by both covering radii, and taken whole once it falls short of it by as much, so
dense groups are counted without looking at their pairs.
"""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import table
from bizlens.llm.matching import components, lowest_reachable
from bizlens.session import cut_lineage

#: Vectors in a block, on average, and at most as many pivots.
BLOCK_ROWS, MAX_PIVOTS = 4096, 1024

#: Centre distances of the levels below the root, for unit vectors.
RADII = (1.0, 0.5, 0.25, 0.125)

#: Blocks that a task holds against as many others, and lists of blocks that small inputs are dealt into.
HELD_BLOCKS, LEAST_LISTS = 6, 8

#: Rounding room for bounds on distances; pairs in it are measured one by one.
SLACK = 1e-7


def _distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class CoverTree:
    """Unit vectors in tree order; for each level its nodes' first rows, centres and radii."""

    def __init__(self, keys: np.ndarray, copies: np.ndarray, given: np.ndarray):
        vectors, chain, centres = _unit(given), [], np.zeros(1, np.int64)
        levels = [centres]
        for radius in RADII:
            centres = self._add_centres(vectors, centres, 1 - radius * radius / 2)
            levels.append(centres)
        below = np.arange(len(vectors))
        up = np.arange(len(vectors))
        for centres in reversed(levels):
            # Each centre of the level below hangs on the nearest centre of this one.
            near = np.concatenate([(vectors[below[i:i + 1024]] @ vectors[centres].T).argmax(axis=1)
                                   for i in range(0, len(below), 1024)])
            parent = np.empty(len(vectors), np.int64)
            parent[below] = centres[near]
            up = parent[up]
            chain.append(up)
            below = centres
        order = np.lexsort(chain)
        self.keys, self.copies, self.given, self.vectors = keys[order], copies[order], given[order], vectors[order]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        self.starts, self.centres, self.radii = [], [], []
        for nodes in reversed(chain):
            nodes = nodes[order]
            starts = np.flatnonzero(np.diff(nodes, prepend=-1))
            away = _distance(np.einsum("ij,ij->i", self.vectors, vectors[nodes]))
            self.starts.append(np.append(starts, len(order)))
            self.centres.append(place[nodes[starts]])
            self.radii.append(np.maximum.reduceat(away, starts))
        self._add_rows()

    def _add_rows(self) -> None:
        """The last level, where each vector is a node."""
        n = len(self.keys)
        self.starts.append(np.arange(n + 1))
        self.centres.append(np.arange(n))
        self.radii.append(np.zeros(n))

    @staticmethod
    def _add_centres(vectors: np.ndarray, centres: np.ndarray, cosine: float) -> np.ndarray:
        """Centres plus as many vectors as it takes to have one near every vector."""
        rest = np.arange(len(vectors))
        rest = rest[(vectors @ vectors[centres].T).max(axis=1) < cosine]
        while len(rest):
            part = rest[:512]
            near, taken, new = vectors[part] @ vectors[part].T >= cosine, np.zeros(len(part), bool), []
            for i in range(len(part)):
                if not taken[i]:
                    new.append(part[i])
                    taken |= near[i]
            centres = np.concatenate([centres, new])
            rest = rest[512:]
            if len(rest):
                rest = rest[(vectors[rest] @ vectors[new].T).max(axis=1) < cosine]
        return centres

    def pack(self) -> bytes:
        """The tree with its vectors as given, half the size of unit vectors; the level of single rows is implied."""
        out = io.BytesIO()
        np.savez(out, self.keys, self.copies, self.given,
                 *(x for level in list(zip(self.starts, self.centres, self.radii))[:-1] for x in level))
        return out.getvalue()

    @classmethod
    def unpack(cls, data: bytes) -> CoverTree:
        tree = cls.__new__(cls)
        parts = list(np.load(io.BytesIO(data)).values())
        tree.keys, tree.copies, tree.given = parts[:3]
        tree.vectors = _unit(tree.given)
        tree.starts, tree.centres, tree.radii = parts[3::3], parts[4::3], parts[5::3]
        tree._add_rows()
        return tree


def linked_rows(a: CoverTree, b: CoverTree, min_cosine: float, same: bool
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of ``a`` then ``b`` that have links: row, linked copies, and a row of its group."""
    limit, size = float(_distance(np.array(min_cosine))), len(a.keys) + len(b.keys)
    shift = 0 if same else len(a.keys)
    total = np.zeros(size + 1, np.int64)
    weight_a, weight_b = (np.concatenate([[0], np.cumsum(t.copies)]) for t in (a, b))
    ends: list[tuple[np.ndarray, np.ndarray]] = []

    def take(level: int, p: np.ndarray, q: np.ndarray) -> None:
        """Count all pairs between the vectors of nodes p and q."""
        for i, j in zip(p.tolist(), q.tolist()):
            a0, a1, b0, b1 = (*a.starts[level][i:i + 2], *b.starts[level][j:j + 2])
            total[a0] += weight_b[b1] - weight_b[b0]
            total[a1] -= weight_b[b1] - weight_b[b0]
            if same and i == j:
                total[a0:a1] -= a.copies[a0:a1]
                total[a0 + 1:a1 + 1] += a.copies[a0:a1]
            else:
                total[b0 + shift] += weight_a[a1] - weight_a[a0]
                total[b1 + shift] -= weight_a[a1] - weight_a[a0]
            ends.append((np.arange(a0, a1), np.full(a1 - a0, b0 + shift)))
            ends.append((np.arange(b0, b1) + shift, np.full(b1 - b0, a0)))

    p, q, last = np.zeros(1, np.int64), np.zeros(1, np.int64), len(a.starts) - 1
    for level in range(1, last + 1):
        low_a = np.searchsorted(a.starts[level], a.starts[level - 1])
        low_b = np.searchsorted(b.starts[level], b.starts[level - 1])
        below = [(np.empty(0, np.int64), np.empty(0, np.int64))]
        order = np.argsort(p, kind="stable")
        nodes, first = np.unique(p[order], return_index=True)
        for i, others in zip(nodes.tolist(), np.split(q[order], first[1:])):
            # The children of node i against those of all nodes of b that are left for it.
            many = low_b[others + 1] - low_b[others]
            y = np.repeat(low_b[others] - np.cumsum(many) + many, many) + np.arange(many.sum())
            there, radii = b.vectors[b.centres[level][y]].T, b.radii[level][y]
            for at in range(low_a[i], low_a[i + 1], 1024):
                x = np.arange(at, min(at + 1024, low_a[i + 1]))
                cosine = a.vectors[a.centres[level][x]] @ there
                if level == last:
                    near = cosine >= min_cosine
                else:
                    far = limit + a.radii[level][x][:, None] + radii + SLACK
                    near = cosine >= 1 - np.minimum(far, 2) ** 2 / 2
                r, c = np.nonzero(near)
                left, right = x[r], y[c]
                if same:   # each pair once; a single vector has no pair with itself
                    wide = np.diff(a.starts[level])[left] > 1
                    keep = (left < right) | ((left == right) & wide)
                    r, c, left, right = r[keep], c[keep], left[keep], right[keep]
                if level == last:
                    for rows, copies in ((left, b.copies[right]), (right + shift, a.copies[left])):
                        np.add.at(total, rows, copies)
                        np.add.at(total, rows + 1, -copies)
                    ends.append((left, right + shift))
                else:
                    away = _distance(cosine[r, c]) + a.radii[level][left] + radii[c]
                    whole = away <= limit - SLACK
                    take(level, left[whole], right[whole])
                    below.append((left[~whole], right[~whole]))
        p, q = (np.concatenate(x) for x in zip(*below))
    links = np.cumsum(total[:-1])
    ends.append((np.empty(0, np.int64), np.empty(0, np.int64)))
    left, right = (np.concatenate(x) for x in zip(*ends))
    group = lowest_reachable(size, left, right)
    rows = np.unique(np.concatenate([left, right]))
    return rows, links[rows], group[rows]


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def vector_groups(vectors: DataFrame, min_cosine: float = 0.9, id_column: str = "vec_id",
                  embedding: str = "embedding") -> DataFrame:
    """One row per vector: id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine in double precision is at least ``min_cosine``;
    ``component_id`` is the smallest id reachable by links. Equal vectors are merged first, so
    thousands of copies cost one comparison. Vectors that are null, empty or zero or hold null
    or non-finite values link with nothing; vectors of different length neither. Where data has
    no clusters no exact method can exclude much, and blocks are compared with most others.
    """
    spark = vectors.sparkSession
    e = F.col(embedding)
    sound = F.coalesce(F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                       & F.exists(e, lambda x: x != 0), F.lit(False))
    given = vectors.select(F.col(id_column).alias("id"), F.when(sound, F.xxhash64(embedding)).alias("key"),
                           F.when(sound, e).alias("vector"))
    rows, usable = cut_lineage(given.select("id", "key")), given.where("key is not null")
    distinct = cut_lineage(usable.groupBy("key").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"))
                                 .withColumn("size", F.size("vector")))
    found = None
    for size, n in [(r["size"], r["n"]) for r in distinct.groupBy("size").agg(F.count("*").alias("n")).collect()]:
        some = _links(spark, distinct.where(F.col("size") == size).drop("size"), size, n, min_cosine)
        found = some if found is None else found.unionByName(some)
    if found is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"),
                           F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    found = cut_lineage(found)
    groups = components(found.select(F.col("key").alias("a"), F.col("other").alias("b")))
    counts = (distinct.select("key", "copies").join(found.groupBy("key").agg(F.sum("links").alias("links")), "key", "left")
                      .join(groups, "key", "left")
                      .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                              F.coalesce("group", "key").alias("group")))
    placed = rows.select("id", "key").join(counts, "key", "left")
    first = placed.where("key is not null").groupBy("group").agg(F.min("id").alias("first"))
    component = F.coalesce("first", "id")
    return placed.join(first, "group", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))


def _links(spark: SparkSession, distinct: DataFrame, size: int, n: int, min_cosine: float) -> DataFrame:
    """``key``, ``links`` and ``other`` (a key of the same group), for each block pair."""
    n_pivots = min(max(1, n // BLOCK_ROWS), MAX_PIVOTS)
    first = distinct.orderBy("key").limit(n_pivots).select("vector").toArrow()["vector"].combine_chunks()
    pivots = _unit(_matrix(first, size))

    def nearest(batches):
        for batch in batches:
            cell = (_unit(_matrix(batch.column(2), size)) @ pivots.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))],
                                             names=["key", "copies", "vector", "cell"])

    kind = distinct.schema["vector"].dataType.simpleString()
    cells = distinct.select("key", "copies", "vector").mapInArrow(
        nearest, f"key long, copies long, vector {kind}, cell int")
    # A crowded cell is dealt over several blocks. There are MAX_PIVOTS counts at most.
    parts = cells.groupBy("cell").agg(F.ceil(F.count("*") / (2 * BLOCK_ROWS)).alias("parts"))
    blocks = cells.join(F.broadcast(parts), "cell").withColumn("part", F.pmod("key", F.col("parts")))

    def build(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        tree = CoverTree(group["key"].to_numpy(), group["copies"].to_numpy(),
                         _matrix(group["vector"].combine_chunks(), size))
        return pa.table({"cell": group["cell"][:1], "part": group["part"][:1],
                         "centre": pa.array([tree.vectors[tree.centres[0][0]].tolist()]),
                         "radius": pa.array([float(tree.radii[0][0])]), "tree": pa.array([tree.pack()], pa.binary())})

    trees = cut_lineage(blocks.groupBy("cell", "part").applyInArrow(
        build, "cell int, part long, centre array<double>, radius double, tree binary"))
    # One narrow row a block.
    order = trees.select("cell", "part").toArrow().to_pylist()
    numbers = spark.createDataFrame([(r["cell"], r["part"], i) for i, r in enumerate(sorted(
        order, key=lambda r: (r["cell"], r["part"])))], "cell int, part long, block int")
    # Each task reads one list of blocks against another straight from the checkpoint. A shuffle
    # would write every block once for each block in its reach, which grows with the square of the input.
    lists = min(len(order), max(LEAST_LISTS, -(-len(order) // HELD_BLOCKS)))
    one = trees.join(F.broadcast(numbers), ["cell", "part"]).drop("cell", "part").coalesce(lists)
    two = one.select(*(F.col(c).alias(f"{c}_b") for c in one.columns))
    cosine = F.aggregate(F.zip_with("centre", "centre_b", lambda x, y: x * y), F.lit(0.0), lambda x, y: x + y)
    reach = F.col("radius") + F.col("radius_b") + float(_distance(np.array(min_cosine))) + SLACK
    near = (F.col("block") <= F.col("block_b")) & (F.sqrt(F.greatest(2 - 2 * cosine, F.lit(0.0))) <= reach)
    pairs = one.join(two.hint("shuffle_replicate_nl"), near).select("block", "block_b", "tree", "tree_b")

    def compare(batches):
        for batch in batches:
            for one, two, x, y in zip(*(c.to_pylist() for c in batch.columns)):
                a = CoverTree.unpack(x)
                b = a if one == two else CoverTree.unpack(y)
                rows, links, group = linked_rows(a, b, min_cosine, one == two)
                keys = np.concatenate([a.keys, b.keys])
                yield pa.RecordBatch.from_arrays([pa.array(keys[rows]), pa.array(links), pa.array(keys[group])],
                                                 names=["key", "links", "other"])

    return pairs.mapInArrow(compare, "key long, links long, other long")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings at a cosine of 0.9."""
    return vector_groups(table(spark, data_dir, "embeddings"))
