"""Token counts of whole texts by byte-pair merging, without producing token ids.

Each pre-token starts as a linked list of symbols. A heap hands out the adjacent pair of
lowest rank; merging it removes one symbol. What is left when no pair merges is the count:
initial symbols minus merges. Words repeat, so each task remembers the counts of those it
has seen, up to `CACHED_WORDS` of them. Long words hardly repeat and are counted each time.
"""

from __future__ import annotations

import json
import os
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from bizlens.llm.common import table

#: Words whose counts a task remembers; forgetting them costs time, not correctness.
CACHED_WORDS = 800_000

#: Longest word or part of one, in characters, that is worth remembering.
CACHED_LENGTH = 40


class PairMerger:
    """Counts the tokens of words under a tokenizer definition with word-end symbols.

    The definition must drop white space between words, as the library does for it: the
    count of a text is then the sum over its words.
    """

    #: Pre-tokens of printable ASCII words, after lower-casing: contractions, letters, single
    #: digits, and runs of other signs.
    ASCII_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^a-z0-9]+")

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.library = Tokenizer.from_str(definition)
        self.suffix = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        self.pairs = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.pairs[self.ids[left], self.ids[right]] = rank, self.ids[left + right]
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.parts: dict[str, int] = {}

    def merged_length(self, symbols: list[int]) -> int:
        """Symbols left after all merges, lowest rank first and leftmost among equals."""
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        pairs, heap, merges = self.pairs, [], 0
        for i in range(n - 1):
            if found := pairs.get((symbols[i], symbols[i + 1])):
                heap.append((found[0], i, symbols[i], symbols[i + 1], found[1]))
        heapify(heap)
        while heap:
            _, i, left, right, merged = heappop(heap)
            j = after[i]
            if symbols[i] != left or j >= n or symbols[j] != right:
                continue
            merges += 1
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if found := pairs.get((merged, symbols[k])):
                    heappush(heap, (found[0], i, merged, symbols[k], found[1]))
            if (h := before[i]) >= 0 and (found := pairs.get((symbols[h], merged))):
                heappush(heap, (found[0], h, symbols[h], merged, found[1]))
        return n - merges

    def count_part(self, part: str) -> int:
        """Tokens of one pre-token, written in the byte alphabet of the vocabulary."""
        known = self.parts.get(part)
        if known is None:
            ids = self.ids
            symbols = [ids[c] for c in part[:-1]] + [ids[part[-1] + self.suffix]]
            known = self.merged_length(symbols)
            if len(part) <= CACHED_LENGTH:
                if len(self.parts) >= CACHED_WORDS:
                    self.parts.clear()
                self.parts[part] = known
        return known

    def count_word(self, word: str) -> int:
        """Tokens of a run of text without ASCII white space."""
        if self.added and self.added.search(word):
            found = len(self.added.findall(word))
            return found + sum(self.count_word(x) for x in self.added.split(word) if x)
        if word.isascii() and word.isprintable():
            return sum(map(self.count_part, self.ASCII_PARTS.findall(word.lower())))
        plain = self.library.normalizer.normalize_str(word)
        return sum(self.count_part(p) for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain))


class _WordCounts(dict):
    """Token counts by word, filled as words are first asked for."""

    def __init__(self, definition: str):
        super().__init__()
        self.merger = PairMerger(definition)

    def __missing__(self, word: bytes) -> int:
        n = self.merger.count_word(word.decode())
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = n
        return n


_loaded: dict[int, _WordCounts] = {}


def _counts_for(definition: str) -> _WordCounts:
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = _WordCounts(definition)
    return _loaded[key]


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 2048, text: str = "text",
                 id_column: str = "doc_id") -> DataFrame:
    """One row per document: id, ``n_bytes``, ``n_tokens``, and ``over_limit`` (above ``limit``).

    Counts equal those of the tokenizer library for whole texts without begin or end
    tokens. A null text counts as empty: no bytes, no tokens. Other columns are ignored,
    repeated rows are counted each. The tokenizer file is read once, where the job starts,
    and sent to the tasks, so executors need no copy of it.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def count(batches):
        counts = _counts_for(definition.value)
        for batch in batches:
            texts = batch.column(1).cast(pa.binary()).to_pylist()
            tokens = [sum(map(counts.__getitem__, t.split())) if t else 0 for t in texts]
            sizes = [len(t) if t else 0 for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(
        count, f"`{id_column}` {id_type}, n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents under the lower-casing word tokenizer."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table(spark, data_dir, "documents"), path)
