"""Remove passages that occur more than once in a corpus, by suffix automata.

Two equal stretches of `WINDOW` words contain the same rarest-looking phrase (the one of
lowest hash), their anchor. Windows that share an anchor occurrence form a segment of at most
``2 * WINDOW`` words. Segments are brought together by anchor, and each anchor's distinct
segments, the references, become one suffix automaton with occurrence counts. Streaming a
segment through it gives, at every word, how often the window ending there occurs. As equal
windows always meet at the same anchor, this finds every repeat, while no task needs more than
the segments of one anchor; references grow with the corpus and could not be sent everywhere.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import mix, stored, table, words_of_rows

PHRASE = 8

#: Anchors with more distinct segments than this are settled by the hashes of their windows,
#: which spread over all tasks, instead of one automaton.
CROWDED = 2000

_SEGMENTS = "{id}, check long, anchor long, content long, first long, windows int"


def phrase_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of every run of ``length`` consecutive words."""
    n = len(words) - length + 1
    out = np.zeros(max(n, 0), np.uint64)
    for i in range(length if n > 0 else 0):
        out = out * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    return mix(out)


def segments(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, first window and number of windows of each segment of a text."""
    if len(words) < window:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
    phrases = phrase_hashes(words, PHRASE)
    span = window - PHRASE + 1
    where = np.empty(len(phrases) - span + 1, np.int64)
    for at in range(0, len(where), 65536):
        part = sliding_window_view(phrases[at:at + 65536 + span - 1], span)[:65536]
        where[at:at + len(part)] = part.argmin(axis=1) + np.arange(at, at + len(part))
    first = np.flatnonzero(np.diff(where, prepend=-1))
    return phrases[where[first]], first, np.diff(first, append=len(where))


def _content(words: np.ndarray, first: np.ndarray, count: np.ndarray, window: int) -> np.ndarray:
    """Hash of the words of each segment, from the hashes of its first and last window."""
    whole = phrase_hashes(words, window)
    return mix(whole[first] * np.uint64(31) + whole[first + count - 1] + count.astype(np.uint64))


def _text_check(text: str) -> Column:
    return F.crc32(F.coalesce(F.col(text), F.lit("")).cast("binary"))


class SuffixAutomaton:
    """Automaton of all substrings of several word sequences, with their occurrence counts."""

    def __init__(self):
        self.next, self.link, self.length, self.count = [{}], [-1], [0], [0]

    def _state(self, length: int, moves: dict, link: int) -> int:
        self.next.append(moves)
        self.link.append(link)
        self.length.append(length)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, at: int, word: int, target: int) -> int:
        """A state for the strings of ``target`` that are at most one longer than state ``at``."""
        copy = self._state(self.length[at] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while at >= 0 and self.next[at].get(word) == target:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def add(self, words: list[int], times: int) -> None:
        """Add a sequence that occurs ``times`` times."""
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is not None:
                if self.length[target] != self.length[last] + 1:
                    target = self._split(last, word, target)
                last = target
            else:
                new, at = self._state(self.length[last] + 1, {}, 0), last
                while at >= 0 and word not in self.next[at]:
                    self.next[at][word] = new
                    at = self.link[at]
                if at >= 0:
                    target = self.next[at][word]
                    if self.length[target] != self.length[at] + 1:
                        target = self._split(at, word, target)
                    self.link[new] = target
                last = new
            self.count[last] += times

    def finish(self) -> None:
        """Pass counts on from longer strings to the suffixes they end with."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def occurrences(self, words: list[int], window: int) -> list[int]:
        """How often each window of a sequence occurs, for windows in order; 0 if never."""
        state, matched, out = 0, 0, []
        for i, word in enumerate(words):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state, matched = self.next[state][word], matched + 1
            while self.length[self.link[state]] >= window if state else False:
                state = self.link[state]
                matched = self.length[state]
            if i >= window - 1:
                out.append(self.count[state] if matched >= window else 0)
        return out


def _find_segments(docs: DataFrame, window: int, text: str, id_column: str) -> DataFrame:
    """A narrow row for each segment of each document."""
    def find(batches):
        for batch in batches:
            for row, hashes, bounds in words_of_rows(batch.column(2)):
                rows, found = [], []
                for i in range(len(bounds) - 1):
                    words = hashes[bounds[i]:bounds[i + 1]]
                    anchor, first, count = segments(words, window)
                    if len(first):
                        rows.append(np.full(len(first), row + i))
                        found.append((anchor, _content(words, first, count, window), first, count))
                if rows:
                    places = pa.array(np.concatenate(rows))
                    anchor, content, first, count = (np.concatenate(x) for x in zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(places), batch.column(1).take(places),
                         pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                         pa.array(first), pa.array(count.astype(np.int32))],
                        names=[id_column, "check", "anchor", "content", "first", "windows"])

    kind = f"`{id_column}` {docs.schema[id_column].dataType.simpleString()}"
    return docs.select(id_column, _text_check(text).alias("check"), text).mapInArrow(
        find, _SEGMENTS.format(id=kind))


def _with_words(docs: DataFrame, wanted: DataFrame, window: int, text: str, id_column: str) -> DataFrame:
    """Add the word hashes of the wanted segments, fetched from the documents they stand in."""
    per_text = wanted.groupBy(F.col("at.id").alias("_id"), F.col("at.check").alias("_check")).agg(
        F.collect_list(F.struct("anchor", "content", "times", "crowded", F.col("at.first").alias("first"),
                                "windows")).alias("parts"))
    texts = docs.select(F.col(id_column).alias("id"), _text_check(text).alias("check"),
                        F.col(text).alias("text"))
    both = texts.join(per_text, F.col("id").eqNullSafe(F.col("_id")) & (F.col("check") == F.col("_check")))

    def fetch(batches):
        for batch in batches:
            for row, hashes, bounds in words_of_rows(batch.column(0)):
                out = []
                for i, parts in enumerate(batch.column(1).slice(row, len(bounds) - 1).to_pylist()):
                    words = hashes[bounds[i]:bounds[i + 1]]
                    out += [(p["anchor"], p["content"], p["times"], p["crowded"],
                             words[p["first"]:p["first"] + p["windows"] + window - 1].tobytes())
                            for p in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(),
                                                                pa.bool_(), pa.binary()))],
                    names=["anchor", "content", "times", "crowded", "words"])

    # Repeated rows hold the same segment; one of them is enough.
    return (both.select("text", "parts")
                .mapInArrow(fetch, "anchor long, content long, times long, crowded boolean, words binary")
                .dropDuplicates(["anchor", "content"]))


def repeated_windows(docs: DataFrame, window: int = 35, text: str = "text", id_column: str = "doc_id"
                     ) -> DataFrame:
    """Where windows start whose words occur elsewhere too: id, ``check``, ``first``, ``mask``.

    Bit i of ``mask`` stands for the window starting at word ``first + i``.
    """
    found = _find_segments(docs, window, text, id_column)
    distinct = found.groupBy("anchor", "content").agg(
        F.count("*").alias("times"), F.first("windows").alias("windows"),
        F.first(F.struct(F.col(id_column).alias("id"), "check", "first")).alias("at"))
    per_anchor = distinct.groupBy("anchor").agg(F.count("*").alias("kinds"), F.sum("times").alias("all"))
    shared = stored(distinct.join(per_anchor.where("all > 1"), "anchor")
                            .withColumn("crowded", F.col("kinds") > CROWDED))

    copies = shared.where("kinds = 1").select(
        "anchor", "content", F.expr("shiftleft(1L, windows) - 1").alias("mask"))
    mixed = stored(_with_words(docs, shared.where("kinds > 1"), window, text, id_column))

    def count(batches):
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        out = []
        for anchor, group in groupby(rows, key=lambda r: r[0]):
            automaton, references = SuffixAutomaton(), []
            for _, content, times, words in group:
                words = np.frombuffer(words, np.uint64).tolist()
                references.append((content, words))
                automaton.add(words, times)
            automaton.finish()
            for content, words in references:
                mask = sum(1 << i for i, n in enumerate(automaton.occurrences(words, window)) if n > 1)
                if mask:
                    out.append((anchor, content, mask))
            if len(out) > 5000:
                yield _masks(out)
                out = []
        if out:
            yield _masks(out)

    streamed = (mixed.where("not crowded").select("anchor", "content", "times", "words")
                     .repartition("anchor").sortWithinPartitions("anchor")
                     .mapInArrow(count, "anchor long, content long, mask long"))

    def spread(batches):
        for batch in batches:
            for anchor, content, times, words in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = phrase_hashes(np.frombuffer(words, np.uint64), window)
                n = len(hashes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * n, pa.int64()), pa.array([content] * n, pa.int64()),
                     pa.array([times] * n, pa.int64()), pa.array(range(n), pa.int32()),
                     pa.array(hashes.view(np.int64))],
                    names=["anchor", "content", "times", "place", "hash"])

    single = mixed.where("crowded").select("anchor", "content", "times", "words").mapInArrow(
        spread, "anchor long, content long, times long, place int, hash long")
    often = single.groupBy("hash").agg(F.sum("times").alias("n")).where("n > 1").select("hash")
    crowded = (single.join(often, "hash").groupBy("anchor", "content")
                     .agg(F.sum(F.expr("shiftleft(1L, place)")).alias("mask")))

    masks = stored(copies.unionByName(streamed).unionByName(crowded))
    return found.join(masks, ["anchor", "content"]).select(id_column, "check", "first", "mask")


def _masks(rows: list[tuple[int, int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)],
                                      names=["anchor", "content", "mask"])


def remove_repeats(docs: DataFrame, window: int = 35, text: str = "text", id_column: str = "doc_id"
                   ) -> DataFrame:
    """Drop every word covered by a window of ``window`` words that starts anywhere else too.

    Words are runs of bytes other than ASCII white space. Columns: the id, ``n_words``,
    ``n_removed`` and ``kept``, the remaining words joined by blanks. All copies of a passage
    go, also those in one document and in repeated rows; windows are judged on the input. A
    null text has no words; other columns are ignored.
    """
    spans = (repeated_windows(docs, window, text, id_column)
             .groupBy(F.col(id_column).alias("_id"), F.col("check").alias("_check"))
             .agg(F.collect_list(F.struct("first", "mask")).alias("spans")))
    texts = docs.select(F.col(id_column).alias("id"), _text_check(text).alias("check"),
                        F.col(text).alias("text"))
    both = texts.join(spans, F.col("id").eqNullSafe(F.col("_id")) & (F.col("check") == F.col("_check")), "left")

    def cut(batches):
        for batch in batches:
            total, removed, kept = [], [], []
            for body, marks in zip(batch.column(1).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
                words = (body or b"").split()
                total.append(len(words))
                if marks:
                    edges = np.zeros(len(words) + 1, np.int64)
                    for m in marks:
                        for i in range(m["mask"].bit_length()):
                            start = m["first"] + i
                            if m["mask"] >> i & 1 and start + window <= len(words):
                                edges[start] += 1
                                edges[start + window] -= 1
                    keep = np.cumsum(edges[:-1]) == 0
                    words = [w for w, k in zip(words, keep.tolist()) if k]
                removed.append(total[-1] - len(words))
                kept.append(b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(kept, pa.string())], names=[id_column, "n_words", "n_removed", "kept"])

    kind = docs.schema[id_column].dataType.simpleString()
    return both.select("id", "text", "spans").mapInArrow(
        cut, f"`{id_column}` {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how many words repeated passages cover, and a digest of the rest."""
    return remove_repeats(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
