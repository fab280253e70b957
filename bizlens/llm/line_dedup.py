"""Keep one of each group of nearly equal lines in a corpus.

A line is the set of its runs of seven characters; a shorter one is a single run of its own, which
only its exact copies share. MinHash signatures of those sets are banded
into buckets, lines that share a bucket are verified by their exact Jaccard similarity, and
connected components give the groups. The first line of each group in document order stays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import free_names, mix, stored, table
from bizlens.llm.matching import crowded_buckets, similar_groups
from bizlens.llm.near_duplicates import band_buckets
from bizlens.session import cut_lineage

SHINGLE = 7

#: 14 bands of 4 hashes: lines of similarity 0.8 share a bucket with a chance of 99.9 %.
BANDS, ROWS = 14, 4

#: Characters hashed at once: few enough to stay in the cache of a core.
RUN_CHARS = 1 << 15

#: Lines that a task remembers, so that it hashes repeated ones once.
REMEMBERED = 1 << 18

_BASE = 0x9E3779B97F4A7C15
_SQUARE = np.uint64(_BASE * _BASE % (1 << 64))

_random = np.random.default_rng(11)
_ODD = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_MASK = _random.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)


def _shingle_hashes(chars: np.ndarray) -> np.ndarray:
    """Hashes of all runs of `SHINGLE` characters: polynomials, put together from shorter runs."""
    one = np.uint64(_BASE)
    two = chars[:-1] * one + chars[1:]
    four = two[:-2] * _SQUARE + two[2:]
    six = four[:-2] * _SQUARE + two[4:]
    return mix(six[:-1] * one + chars[6:])


def signatures(lines: list[str]) -> np.ndarray:
    """MinHash signature of each line; every line has at least `SHINGLE` characters."""
    out = np.full((BANDS * ROWS, len(lines)), 0xFFFFFFFF, np.uint32)
    at = 0
    while at < len(lines):
        end, size = at, 0
        while end < len(lines) and (end == at or size + len(lines[end]) <= RUN_CHARS):
            size += len(lines[end])
            end += 1
        chars = np.frombuffer("".join(lines[at:end]).encode("utf-32-le"), np.uint32)
        lengths = np.array([len(x) for x in lines[at:end]])
        # Runs that reach into the next line are dropped.
        starts = np.cumsum(lengths) - lengths
        for low in range(0, size, RUN_CHARS):
            hashes = (_shingle_hashes(chars[low:low + RUN_CHARS + SHINGLE - 1]) >> np.uint64(32)).astype(np.uint32)
            if end > at + 1:
                inside = np.ones(size, bool)
                for back in range(1, SHINGLE):
                    inside[starts + lengths - back] = False
                hashes = hashes[inside[:len(hashes)]]
                first = starts - np.arange(end - at) * (SHINGLE - 1)
            else:
                first = np.zeros(1, np.int64)
            if len(hashes):
                drawn = np.empty_like(hashes)
                for k in range(BANDS * ROWS):
                    np.multiply(np.bitwise_xor(hashes, _MASK[k], out=drawn), _ODD[k], out=drawn)
                    np.minimum(out[k, at:end], np.minimum.reduceat(drawn, first), out=out[k, at:end])
        at = end
    return out.T


def _plain(line: str) -> str:
    return " ".join(line.split())


def _text_check(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


def line_groups(docs: DataFrame, min_similarity: float = 0.8, text: str = "text",
                id_column: str = "doc_id") -> DataFrame:
    """``id``, ``check`` (CRC-32 of the text) and ``number`` of every line that has to go.

    Lines end at line feeds; white space is evened out before they are compared. Blank lines stay.
    """
    def split_lines(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                rows, numbers, lines = [], [], []
                for row, body in enumerate(part.column(2).to_pylist()):
                    for number, line in enumerate((body or "").split("\n")):
                        line = _plain(line)
                        if line:
                            rows.append(row)
                            numbers.append(number)
                            lines.append(line)
                if lines:
                    places = pa.array(rows, pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(places), part.column(1).take(places), pa.array(numbers, pa.int32()),
                         pa.array(lines, pa.string())], names=["id", "check", "number", "line"])

    def hashed(batches):
        seen = set()
        for batch in batches:
            keys, lines = [], []
            for key, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # Copies have the same key, so the buckets of one of them are enough.
                if len(line) >= SHINGLE and key not in seen:
                    seen.add(key)
                    keys.append(key)
                    lines.append(line)
            if len(seen) > REMEMBERED:
                seen.clear()
            if lines:
                yield (np.repeat(np.array(keys, np.int64), BANDS),
                       band_buckets(signatures(lines).astype(np.uint64), BANDS, ROWS).ravel())

    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(id_column, _text_check(text).alias("check"), text)
    split = (texts.mapInArrow(split_lines, f"id {kind}, check long, number int, line string")
                  .withColumn("key", F.xxhash64("line")))
    lines = cut_lineage(split.select("id", "check", "number", "key"))

    def contents(keys: DataFrame) -> DataFrame:
        # Texts of the lines in question, read again from one document each.
        home = stored(lines.join(keys, "key").groupBy("key").agg(F.min(F.struct("id", "check", "number")).alias("at"))
                           .groupBy(F.col("at.id").alias("_id"), F.col("at.check").alias("_check"))
                           .agg(F.collect_list(F.struct("key", F.col("at.number").alias("number"))).alias("wanted")))
        where = F.col(id_column).eqNullSafe(F.col("_id")) & (F.col("check") == F.col("_check"))
        return (texts.join(home, where).select(F.explode("wanted").alias("w"), F.split(text, "\n").alias("lines"))
                     .select(F.col("w.key").alias("key"), F.get("lines", F.col("w.number")).cast("binary").alias("content"))
                     .dropDuplicates(["key"]))

    buckets = crowded_buckets(split.select("key", "line"), hashed, lines.count() * BANDS)
    groups = similar_groups(buckets, contents, _shingle_set, 1 - min_similarity)
    placed = (lines.select("id", "check", "number", "key").join(groups, "key", "left")
                   .select("id", "check", "number", F.coalesce("group", "key").alias("group")))
    first = placed.groupBy("group").agg(F.min(F.struct("id", "check", "number")).alias("first"), F.count("*").alias("n"))
    return (placed.join(first.where("n > 1"), "group")
                  .where(F.struct("id", "check", "number") != F.col("first")).select("id", "check", "number"))


def _shingle_set(line: pa.Buffer) -> tuple[np.ndarray, np.ndarray]:
    """The distinct character shingles of a line, all of weight 1."""
    chars = np.frombuffer(_plain(line.to_pybytes().decode()).encode("utf-32-le"), np.uint32)
    shingles = np.sort(_shingle_hashes(chars))
    shingles = shingles[np.append(True, shingles[1:] != shingles[:-1])]
    return shingles, np.ones(len(shingles), np.float32)


def without_repeated_lines(docs: DataFrame, min_similarity: float = 0.8, text: str = "text",
                           id_column: str = "doc_id", removed: str = "lines_removed") -> DataFrame:
    """All rows and columns, with repeated lines taken from the text and counted in ``removed``.

    Of each group of similar lines the first stays, by document id, checksum and line number.
    Rows that repeat id and text count as one document and keep the same lines. Null and empty
    texts are unchanged; a text left with blank lines alone becomes empty.
    """
    id_, check, numbers_ = free_names(docs, 3)
    gone = stored(line_groups(docs, min_similarity, text, id_column)
                  .groupBy(F.col("id").alias(id_), F.col("check").alias(check))
                  .agg(F.sort_array(F.collect_set("number")).alias(numbers_)))
    same = F.col(id_column).eqNullSafe(F.col(id_)) & (_text_check(text) == F.col(check))

    def cut(texts: pa.Array, gone: pa.Array) -> pa.Array:
        out = []
        for body, numbers in zip(texts.to_pylist(), gone.to_pylist()):
            if numbers:
                numbers = set(numbers)
                body = "\n".join(x for i, x in enumerate(body.split("\n")) if i not in numbers)
                body = body if body.strip() else ""
            out.append(body)
        return pa.array(out, pa.string())

    cut.__annotations__ = {"texts": pa.Array, "gone": pa.Array, "return": pa.Array}
    return (docs.join(gone, same, "left")
                .withColumn(removed, F.coalesce(F.size(numbers_), F.lit(0)))
                .withColumn(text, F.when(F.col(numbers_).isNull(), F.col(text))
                                   .otherwise(F.arrow_udf(cut, "string")(F.col(text), F.col(numbers_))))
                .drop(id_, check, numbers_))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines left to it and the number of those removed."""
    return without_repeated_lines(table(spark, data_dir, "documents")).select("doc_id", "lines_removed", "text")
