"""Grouping of similar things: candidate links from hash buckets, and connected components.

The things are 64-bit keys that stand for weighted sets, such as the shingles of a text. The
caller gives buckets that similar keys are likely to share and the sets themselves; their
weighted Jaccard distance decides.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bizlens.llm.common import stored
from bizlens.session import cut_lineage

#: Most sets, and bytes of sets on average, that are compared with as many others at once.
BLOCK_SETS, BLOCK_BYTES = 1000, 2 << 20

#: Entries of buckets that a task gathers before it deals them, and that are put in order at once.
DEALT_ENTRIES = 1_000_000

#: Most keys of one bucket that a task sends to the place of the bucket; more are spread over all places.
CROWD = 64

#: Features that so many sets share at most are matched pair by pair.
FEW_SETS = 16

#: Features and their weights, each feature once; a feature weighs the same in every set.
WeightedSet = tuple[np.ndarray, np.ndarray]


def components(links: DataFrame) -> DataFrame:
    """``key`` and ``group`` (smallest key of its component) for all keys in links ``a``, ``b``.

    Randomised contraction: in each round every key moves to the key of lowest rank among
    itself and its neighbours, and links between moved keys form the next round. The first
    round ranks by key, which folds stars around their lowest key at once; later ranks are
    random, so that the number of keys shrinks by a constant factor a round on average,
    whatever the shape. A key with very many links costs no more than an aggregate, and
    nothing is gathered in one place.
    """
    rest = stored(links.where("a != b").select("a", "b").distinct())
    moved, rounds = None, 0
    while not rest.isEmpty():
        rounds += 1
        both = rest.unionByName(rest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda key: F.struct(
            (F.xxhash64(F.lit(rounds), F.col(key)) if rounds > 1 else F.col(key)).alias("rank"), F.col(key).alias("to"))
        step = stored(both.groupBy("a").agg(F.min(rank("b")).alias("best"))
                               .select(F.col("a").alias("key"), F.least("best", rank("a"))["to"].alias("to")))
        moves = lambda key: step.select(F.col("key").alias(key), F.col("to").alias(f"{key}_to"))
        rest = stored(rest.join(moves("a"), "a").join(moves("b"), "b").where("a_to != b_to")
                               .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b"))
                               .distinct())
        if moved is None:
            moved = step
        else:
            later = step.select(F.col("key").alias("to"), F.col("to").alias("then"))
            moved = stored(moved.join(later, "to", "left").select("key", F.coalesce("then", "to").alias("to")))
    if moved is None:
        return links.select(F.col("a").alias("key"), F.col("a").alias("group")).limit(0)
    first = moved.groupBy("to").agg(F.min("key").alias("group"))
    return moved.join(first, "to").select("key", "group")


def lowest_reachable(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the lowest one reachable over the links left-right."""
    group = np.arange(size)
    while True:
        low = np.minimum(group[left], group[right])
        new = group.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == group).all():
            return group
        group = new


def common_weights(sets: list[WeightedSet], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Weight that each set in ``left`` shares with each in ``right``, as products of matrices."""
    out = np.zeros((len(left), len(right)))
    features, weights = (np.concatenate(x) for x in zip(*sets))
    row = np.repeat(np.arange(len(sets)), [len(f) for f, _ in sets])
    _, column, times = np.unique(features, return_inverse=True, return_counts=True)
    # Features of one set alone are shared with none, but for a set compared with itself.
    place = np.cumsum(times > 1) - 1
    used = times[column] > 1
    row, column, weights = row[used], place[column[used]], weights[used]
    order = np.argsort(column, kind="stable")
    row, column, weights = row[order], column[order], weights[order]
    few = times[times > 1][column] <= FEW_SETS
    if few.any():
        r, c, w, n = row[few], column[few], weights[few], len(sets)
        pairs, shared = [], []
        for apart in range(1, FEW_SETS):
            at = np.flatnonzero(c[apart:] == c[:-apart])
            if not len(at):
                break
            pairs += [r[at] * n + r[at + apart], r[at + apart] * n + r[at]]
            shared += [w[at], w[at]]
        out += np.bincount(np.concatenate(pairs), np.concatenate(shared), n * n).reshape(n, n)[np.ix_(left, right)]
        # The rest are columns of their own.
        row, weights = row[~few], weights[~few]
        column = np.unique(column[~few], return_inverse=True)[1]
    columns = int(column[-1]) + 1 if len(column) else 0
    for at in range(0, columns, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        width = min(4096, columns - at)
        held, weight = np.zeros((len(sets), width), np.float32), np.zeros(width, np.float32)
        held[row[a:b], column[a:b] - at] = 1
        weight[column[a:b] - at] = weights[a:b]
        out += (held[left] * weight) @ held[right].T
    return out


def crowded_buckets(rows: DataFrame, hashed: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[np.ndarray, np.ndarray]]],
                    entries: int) -> DataFrame:
    """``bucket`` and ``key`` of all buckets that hold several keys.

    ``hashed`` makes arrays of keys and of their buckets from ``rows``, about ``entries`` in all.
    Most buckets hold one key, so they are not rows of a table: tasks deal them in packed form to
    places by range. Buckets keep 48 bits, since those that fall together only cost a comparison.
    """
    places = -(-entries // DEALT_ENTRIES) or 1

    def deal(batches):
        held, size = [], 0
        for keys, buckets in hashed(batches):
            held.append((keys, buckets.view(np.uint64) >> np.uint64(16)))
            size += len(keys)
            if size >= DEALT_ENTRIES:
                yield from parts(*(np.concatenate(x) for x in zip(*held)))
                held, size = [], 0
        if size:
            yield from parts(*(np.concatenate(x) for x in zip(*held)))

    def parts(keys, buckets):
        keys, buckets, new = _in_order(keys, buckets)
        first = np.flatnonzero(new)
        nth = np.arange(len(keys)) - np.repeat(first, np.diff([*first, len(keys)]))
        place = ((buckets >> np.uint64(16)) * np.uint64(places) >> np.uint64(32)).astype(np.int32)
        usual = nth < CROWD
        yield pack(keys[usual], buckets[usual], place[usual], False)
        if not usual.all():
            keys, buckets = keys[~usual], buckets[~usual]
            place = (keys.view(np.uint64) % np.uint64(places)).astype(np.int32)
            order = np.argsort(place, kind="stable")
            yield pack(keys[order], buckets[order], place[order], True)

    def pack(keys, buckets, place, crowded):
        names, first = np.unique(place, return_index=True)
        ends = [*first[1:], len(place)]
        # Bytes of equal rank lie together: the high ones of numbers in order hardly take space.
        planes = buckets.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]
        return pa.RecordBatch.from_pydict({
            "place": names, "crowded": pa.array([crowded] * len(names)),
            "keys": pa.array([keys[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            "buckets": pa.array([planes[a:b].T.tobytes() for a, b in zip(first, ends)], pa.binary())})

    def find(dealt: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_buffer(), np.int64) for x in dealt["keys"]]
        buckets = []
        for x, n in zip(dealt["buckets"], map(len, keys)):
            whole = np.zeros((n, 8), np.uint8)
            whole[:, :6] = np.frombuffer(x.as_buffer(), np.uint8).reshape(6, n).T
            buckets.append(whole.view("<u8").ravel())
        sure = dealt["crowded"].to_pylist()
        out = [(k, b) for k, b, c in zip(keys, buckets, sure) if c]
        usual = [(k, b) for k, b, c in zip(keys, buckets, sure) if not c]
        if usual:
            k, b, new = _in_order(*(np.concatenate(x) for x in zip(*usual)))
            several = ~(new & np.append(new[1:], True))
            out.append((k[several], b[several]))
        k, b = (np.concatenate(x) for x in zip(*out))
        return pa.table({"bucket": b.view(np.int64), "key": k})

    return (rows.mapInArrow(deal, "place int, crowded boolean, keys binary, buckets binary")
                .groupBy("place").applyInArrow(find, "bucket long, key long"))


def _in_order(keys: np.ndarray, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct entries by bucket and key, and where a bucket begins."""
    order = np.lexsort((keys, buckets))
    keys, buckets = keys[order], buckets[order]
    new = np.append(True, buckets[1:] != buckets[:-1])
    distinct = new | np.append(True, keys[1:] != keys[:-1])
    return keys[distinct], buckets[distinct], new[distinct]


def similar_groups(buckets: DataFrame, contents: Callable[[DataFrame], DataFrame],
                   as_set: Callable[[pa.Buffer], WeightedSet], max_distance: float) -> DataFrame:
    """``key`` and ``group`` of all keys linked, directly or not, by pairs that share a bucket.

    ``buckets`` has ``bucket`` and ``key``, best of `crowded_buckets` alone; ``contents`` returns ``key`` and binary ``content``
    for a table of keys, and ``as_set`` makes a set of a content. First every key is compared
    with the leader of each of its buckets, the key that shares its buckets with the most others:
    among edited copies that is the one closest to the original. That settles each bucket whose
    keys end up in one group, however large. In the others, keys outside the leader's group are
    compared with all keys in blocks, each a product of matrices. Left out are those so close to
    the leader that the triangle inequality excludes a link. So no link within a bucket is
    missed, and no table of all pairs arises.
    """
    shared = cut_lineage(buckets.select("bucket", "key").distinct())
    sized = shared.join(shared.groupBy("bucket").agg(F.count("*").alias("n")), "bucket")
    central = sized.groupBy("key").agg(F.sum("n").alias("company"))
    leaders = cut_lineage(shared.join(central, "key").groupBy("bucket").agg(
        F.max_by("key", F.struct("company", "key")).alias("a"), F.count("*").alias("n")))
    star = cut_lineage(shared.join(leaders, "bucket").where("key != a").select("a", F.col("key").alias("b")).distinct())
    keys = stored(star.select(F.col("a").alias("key")).unionByName(star.select(F.col("b").alias("key"))).distinct())
    found = cut_lineage(contents(keys).select("key", "content"))

    def measure(batches):
        for batch in batches:
            out, before, x = [], None, None
            for a, b in zip(batch.column(2), batch.column(3)):
                a = a.as_buffer()
                if before is None or not a.equals(before):
                    before, x = a, as_set(a)
                    order = np.argsort(x[0])
                    x = x[0][order], x[1][order]
                y = as_set(b.as_buffer())
                at = np.minimum(np.searchsorted(x[0], y[0]), len(x[0]) - 1)
                common = float(x[1][at[x[0][at] == y[0]]].sum(dtype=float))
                out.append(1 - common / (float(x[1].sum(dtype=float) + y[1].sum(dtype=float)) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.float64())],
                                             names=["a", "b", "distance"])

    measured = cut_lineage(
        star.join(found.select(F.col("key").alias("b"), F.col("content").alias("content_b")), "b")
            .join(found.select(F.col("key").alias("a"), F.col("content").alias("content_a")), "a")
            .select("a", "b", "content_a", "content_b").mapInArrow(measure, "a long, b long, distance double"))
    groups = cut_lineage(components(measured.where(F.col("distance") <= max_distance).select("a", "b")))

    # What is left: keys outside the group of their bucket's leader, and those they may link with.
    group_of = lambda key: groups.select(F.col("key").alias(key), F.col("group").alias(f"{key}_group"))
    members = (shared.join(leaders.where("n > 2"), "bucket").where("key != a")
                      .join(group_of("key"), "key", "left").join(group_of("a"), "a", "left")
                      .withColumn("group", F.coalesce("key_group", "key"))
                      .withColumn("outside", F.col("group") != F.coalesce("a_group", "a"))
                      .join(measured.withColumnRenamed("b", "key"), ["a", "key"])
                      .join(found.select("key", F.octet_length("content").alias("size")), "key")
                      .select("bucket", "key", "group", "outside", "distance", "size"))
    members = cut_lineage(members)
    nearest = members.where("outside").groupBy("bucket").agg(F.min("distance").alias("nearest"))
    others = cut_lineage(members.join(nearest, "bucket")
                                .where(F.col("outside") | (F.col("distance") >= F.col("nearest") - max_distance - 1e-6)))
    blocks = lambda which: F.ceil(F.greatest(F.count_if(which) / BLOCK_SETS,
                                             F.sum(F.when(which, F.col("size")).otherwise(0)) / BLOCK_BYTES))
    parts = (others.groupBy("bucket").agg(blocks(F.col("outside")).alias("n_out"), blocks(~F.col("outside")).alias("n_in"),
                                          F.count("*").alias("n")).where("n > 1").drop("n"))
    spread = lambda n: F.pmod(F.xxhash64("key"), F.greatest(n, F.lit(1)))
    block = F.when(F.col("outside"), spread(F.col("n_out"))).otherwise(F.col("n_out") + spread(F.col("n_in")))
    last = F.when(F.col("outside"), F.col("n_out") + F.col("n_in")).otherwise(F.col("n_out")) - 1
    tasks = (others.join(parts, "bucket").withColumn("block", block)
                   .withColumn("with", F.explode(F.sequence(F.lit(0).cast("long"), last)))
                   .select("bucket", F.least("block", "with").alias("low"), F.greatest("block", "with").alias("high"),
                           "block", "group", "key").join(found, "key").drop("key"))

    def compare(rows: pa.Table) -> pa.Table:
        block = rows["block"].to_numpy()
        names, of = np.unique(rows["group"].to_numpy(), return_inverse=True)
        left, right = (np.flatnonzero(block == rows[side][0].as_py()) for side in ("low", "high"))
        if len(names) > 1 and len(left) and len(right):
            sets = [as_set(x.as_buffer()) for x in rows["content"]]
            total, common = np.array([w.sum(dtype=float) for _, w in sets]), common_weights(sets, left, right)
            near = 1 - common / (total[left][:, None] + total[right] - common) <= max_distance
            i, j = np.nonzero(near & (of[left][:, None] != of[right]))
            low = lowest_reachable(len(names), of[left[i]], of[right[j]])
        else:
            low = np.arange(len(names))
        moved = np.flatnonzero(low != np.arange(len(names)))
        return pa.table({"a": names[moved], "b": names[low[moved]]})

    more = cut_lineage(tasks.groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long"))
    if more.isEmpty():
        return groups
    joined = components(more).select(F.col("key").alias("group"), F.col("group").alias("lowest"))
    alone = joined.select(F.col("group").alias("key"), "group").join(groups, "key", "left_anti")
    return (groups.unionByName(alone).join(joined, "group", "left")
                  .select("key", F.coalesce("lowest", "group").alias("group")))
