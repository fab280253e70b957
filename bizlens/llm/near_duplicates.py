"""Near-duplicate documents by consistent weighted sampling of their word shingles.

A document is the set of its runs of five words, each weighted by how often it occurs there
times how rare it is in the corpus, so that shared boilerplate counts little. Improved consistent
weighted sampling draws from such a set so that two documents draw the same with a chance equal
to their weighted Jaccard similarity. Draws are banded into buckets, and documents that share
a bucket are verified by their exact weighted similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import free_names, mix, table, words_of_rows
from bizlens.llm.matching import crowded_buckets, similar_groups
from bizlens.llm.repeated_passages import phrase_hashes
from bizlens.session import cut_lineage

SHINGLE = 5

#: 12 bands of 4 draws: two documents of similarity 0.8 share a bucket with a chance of 99.8 %,
#: of 0.9 with over 99.999 %.
BANDS, ROWS = 12, 4

#: Document frequencies are counted by shingle hash in so many places.
PLACES = 1 << 17


class WeightedSampler:
    """Improved consistent weighted sampling with tabulated random variables."""

    def __init__(self, draws: int, seed: int = 7):
        random = np.random.default_rng(seed)
        self.seeds = random.integers(0, 1 << 63, (draws, 1), dtype=np.uint64)
        self.odd = random.integers(0, 1 << 63, (draws, 1), dtype=np.uint64) | np.uint64(1)
        self.rate = random.gamma(2, 1, 4096).astype(np.float32)
        self.log_c = np.log(random.gamma(2, 1, 4096)).astype(np.float32)
        self.shift = random.random(4096).astype(np.float32)

    def __call__(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """One sample a draw; equal for equal sets, and as often as sets are similar."""
        best, chosen = None, None
        log_weights = np.log(weights).astype(np.float32)
        for at in range(0, len(features), 4096):
            part = features[at:at + 4096]
            bits = (part ^ self.seeds) * self.odd
            rate = self.rate[bits >> np.uint64(52)]
            shift = self.shift[(bits >> np.uint64(40)) & np.uint64(4095)]
            step = np.floor(log_weights[at:at + 4096] / rate + shift)
            score = self.log_c[(bits >> np.uint64(28)) & np.uint64(4095)] - rate * (step - shift + 1)
            place = score.argmin(axis=1)[:, None]
            low = np.take_along_axis(score, place, 1)[:, 0]
            drawn = mix(part[place[:, 0]] + np.take_along_axis(step, place, 1)[:, 0].astype(np.int64).view(np.uint64))
            if best is None:
                best, chosen = low, drawn
            else:
                better = low < best
                best, chosen = np.where(better, low, best), np.where(better, drawn, chosen)
        return chosen


def band_buckets(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One hash a band for a signature or each of several, different for different bands."""
    parts = signature.reshape(*signature.shape[:-1], bands, rows)
    out = np.arange(1, bands + 1, dtype=np.uint64)
    for i in range(rows):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + parts[..., i])
    return out.view(np.int64)


def shingles(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of a text and how often each occurs; a shorter text is one shingle."""
    return np.unique(phrase_hashes(words, min(SHINGLE, len(words))), return_counts=True)


def _texts(batch: pa.RecordBatch, column: int):
    for row, hashes, bounds in words_of_rows(batch.column(column), fold=True):
        for i in range(len(bounds) - 1):
            if bounds[i + 1] > bounds[i]:
                yield row + i, shingles(hashes[bounds[i]:bounds[i + 1]])


def rarity(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Inverse document frequency of each hash place, over all documents, from 1 to 2.

    The logarithm is scaled by its largest value. Unscaled, a few changed words would outweigh
    all that thousands of copies have in common, and the copies would not count as similar.

    Frequencies of shingles that share a place add up. Their number per place keeps in step
    with the number of documents, so the weights of a growing corpus stay the same.
    """
    def count(batches):
        seen, n = np.zeros(PLACES, np.int64), 0
        for batch in batches:
            for _, (features, _) in _texts(batch, 0):
                seen[np.unique(features % np.uint64(PLACES)).view(np.int64)] += 1
                n += 1
        places = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *places], pa.int32()), pa.array([n, *seen[places]], pa.int64())],
                                         names=["place", "n"])

    rows = docs.select(text).mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    found = np.zeros(PLACES + 1)
    found[rows["place"].to_numpy()] = rows["n"].to_numpy()
    n = found[-1]
    return (1 + np.log((1 + n) / (1 + found[:-1])) / np.log(2 + n)).astype(np.float32)


def near_duplicates(docs: DataFrame, min_similarity: float = 0.8, text: str = "text",
                    id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``text_key``, ``component_id``, ``component_size``, ``kept``.

    Documents are linked if the weighted Jaccard similarity of their shingles (case of A-Z
    ignored) is at least ``min_similarity``; ``component_id`` is the smallest id reachable by
    links, and ``kept`` marks the document that stands for the group (rows that repeat id and text
    share the mark). Equal texts are one text from
    the start, so large groups of copies cost one comparison. Null and wordless texts are
    groups of their own. Texts are told apart by 64-bit hashes. Other columns are ignored.
    """
    spark = docs.sparkSession
    weights = spark.sparkContext.broadcast(rarity(docs, text))

    def sample(batches):
        draw = WeightedSampler(BANDS * ROWS)
        for batch in batches:
            buckets = [None] * batch.num_rows
            for row, (features, times) in _texts(batch, 2):
                w = times * weights.value[features % np.uint64(PLACES)]
                buckets[row] = band_buckets(draw(features, w), BANDS, ROWS)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(buckets, pa.list_(pa.int64()))],
                                             names=["id", "key", "buckets"])

    kind = docs.schema[id_column].dataType.simpleString()
    keyed = docs.select(F.col(id_column).alias("id"), F.xxhash64(text).alias("key"), F.col(text).alias("text"))
    rows = cut_lineage(keyed.mapInArrow(sample, f"id {kind}, key long, buckets array<long>"))

    def pack_sets(batches):
        for batch in batches:
            out = [None] * batch.num_rows
            for row, (features, times) in _texts(batch, 1):
                # The second, third, ... time a shingle occurs counts as a feature of its own.
                again = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                w = np.repeat(weights.value[features % np.uint64(PLACES)], times)
                every = np.repeat(features, times)
                every[again > 0] = mix(every[again > 0] + again[again > 0].astype(np.uint64))
                out[row] = every.tobytes() + w.tobytes()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.binary())], names=["key", "content"])

    def contents(keys: DataFrame) -> DataFrame:
        return (keyed.select("key", "text").join(keys, "key").dropDuplicates(["key"])
                     .mapInArrow(pack_sets, "key long, content binary"))

    def hashed(batches):
        for batch in batches:
            yield np.repeat(batch.column(0).to_numpy(), BANDS), batch.column(1).flatten().to_numpy()

    worded = rows.where("buckets is not null")
    buckets = crowded_buckets(worded.select("key", "buckets"), hashed, worded.count() * BANDS)
    groups = similar_groups(buckets, contents, _unpack, 1 - min_similarity)
    worded = (worded.select("id", "key").join(groups, "key", "left")
                  .withColumn("group", F.coalesce("group", "key")))
    sizes = worded.groupBy("group").agg(F.min(F.struct("id", "key")).alias("first"), F.count("*").alias("n"))
    same = worded.join(sizes, "group").select(
        F.col("id").alias(id_column), F.col("key").alias("text_key"), F.col("first.id").alias("component_id"),
        F.col("n").alias("component_size"),
        (F.struct("id", "key") == F.col("first")).alias("kept"))
    alone = rows.where("buckets is null").select(
        F.col("id").alias(id_column), F.col("key").alias("text_key"), F.col("id").alias("component_id"),
        F.lit(1).cast("long").alias("component_size"), F.lit(True).alias("kept"))
    return same.unionByName(alone)


def _unpack(data: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    n = data.size // 12
    return np.frombuffer(data, np.uint64, n), np.frombuffer(data, np.float32, n, 8 * n)


def first_of_each_group(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """One document of each near-duplicate group, all columns unchanged; wordless ones stay."""
    found = near_duplicates(docs, min_similarity)
    id_, text, key = free_names(docs, 3)
    dropped = found.where("not kept").select(F.col("doc_id").alias(id_), F.col("text_key").alias(text)).distinct()
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col(id_)) & (F.col(key) == F.col(text))
    return keyed.join(dropped, same, "left_anti").dropDuplicates(["doc_id", key]).drop(key)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, data_dir, "documents")).drop("text_key")
