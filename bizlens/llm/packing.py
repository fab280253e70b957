"""Pack tokenized documents into training sequences by vector best fit.

A piece of n tokens asks for three things: n tokens, one document, and n squared of attention
cost. Pieces of equal length are alike, so the whole corpus packs as a histogram of lengths:
one row per length, whatever the number of documents. The histogram is packed longest first;
equal bins are filled together, which gives the bins that one-by-one placement would. The
result is a short list of placements ("pieces a to b of length n go to bins x to y"), and Spark
joins the pieces to it by their rank among pieces of their length.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bizlens.llm.common import table
from bizlens.session import cut_lineage

#: How a byte-level tokenizer cuts a text: contractions, and letters, digits, signs or blanks, each
#: with at most one blank before them.
_BYTE_LEVEL_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


@dataclass(frozen=True)
class Limits:
    """What one sequence can hold. By default only the tokens bind."""
    tokens: int = 1024
    documents: int | None = None
    attention: int | None = None

    def capacity(self) -> tuple[int, int, int]:
        return (self.tokens, self.documents or self.tokens, self.attention or self.tokens ** 2)


def place_lengths(counts: dict[int, int], limits: Limits, rule: str = "residual",
                  weights: tuple[float, float, float] = (1.0, 0.25, 0.25)) -> list[tuple]:
    """Placements ``(length, first_rank, last_rank, first_bin, per_bin, offset)`` of a histogram.

    Ranks and bins count from 0; ``per_bin`` pieces go to each bin, one after the other from
    ``offset``. A piece goes to a bin that can hold it in every respect: the one left with the
    smallest weighted residual norm (``residual``), or the one whose free room has the largest
    weighted dot product with the piece (``dot``); a new bin is opened if none can.
    """
    room = np.array(limits.capacity(), dtype=np.int64)
    scale = np.array(weights) / room.astype(float)
    free, bins = np.empty((0, 3), np.int64), []       # bins: [(first bin, how many), ...]
    placements, n_bins = [], 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], np.int64)
        if (need > room).any():
            raise ValueError(f"a piece of {length} tokens exceeds the limits of a sequence")
        left, rank = counts[length], 0
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1)) if len(free) else []
            if len(fits):
                if rule == "dot":
                    score = -(free[fits] * scale * (need * scale)).sum(axis=1)
                else:
                    score = (((free[fits] - need) * scale) ** 2).sum(axis=1)
                best = int(fits[np.argmin(score)])
                state, (first, many) = free[best].copy(), bins[best]
                free = np.delete(free, best, axis=0)
                bins.pop(best)
            else:
                per = int((room // need).min()) if rule == "residual" else 1
                many, first, state = -(-left // per), n_bins, room.copy()
                n_bins += many
            # The bin just used has less room than before and is the best fit again.
            per = min(int((state // need).min()), left) if rule == "residual" else 1
            used = min(many, left // per)
            placements.append((length, rank, rank + used * per - 1, first, per,
                               int(room[0] - state[0])))
            rank, left = rank + used * per, left - used * per
            groups = [(state - per * need, first, used), (state, first + used, many - used)]
            for rest, start, size in groups:
                if size and (rest > 0).all():
                    free, bins = np.vstack([free, rest]), [*bins, (start, size)]
    return placements


def _byte_alphabet() -> dict[str, int]:
    """The printable characters that stand for bytes in the vocabulary of a byte-level tokenizer."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Whole-text token ids under a tokenizer definition, equal to the ids of its own library.

    A plain byte-level definition is run by a faster merger, and nothing is remembered from one
    text to the next. Texts with special strings, and other definitions, go to the library.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(definition)
        spec = json.loads(definition)
        added = [t["content"] for t in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, added))) if added else None
        self.merger = self._merger(spec) if self._is_plain(spec) else None

    @staticmethod
    def _is_plain(spec: dict) -> bool:
        before, model = spec.get("pre_tokenizer") or {}, spec["model"]
        options = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "fuse_unk", "byte_fallback",
                   "ignore_merges")
        return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
                and not spec.get("normalizer") and model["type"] == "BPE" and not any(map(model.get, options)))

    def _merger(self, spec: dict) -> tiktoken.Encoding | None:
        alphabet, vocabulary = _byte_alphabet(), spec["model"]["vocab"]
        if not set(alphabet) <= set(vocabulary):
            return None
        single = sorted(alphabet, key=alphabet.get)
        ranks, ids = {bytes([alphabet[c]]): i for i, c in enumerate(single)}, [vocabulary[c] for c in single]
        for pair in spec["model"]["merges"]:
            merged = "".join(pair if isinstance(pair, list) else pair.split(" "))
            if ranks.setdefault(bytes(map(alphabet.get, merged)), len(ids)) == len(ids):
                ids.append(vocabulary[merged])
        self.ids = np.array(ids, "<u4")
        return tiktoken.Encoding("merges", pat_str=_BYTE_LEVEL_PARTS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids as little-endian 32-bit numbers."""
        if self.merger is None or (self.special and self.special.search(text)):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.ids[np.array(self.merger.encode_ordinary(text), np.int64)].tobytes()


_loaded: dict[int, TextEncoder] = {}


def _encoder_for(definition: str) -> TextEncoder:
    key = hash(definition)
    if key not in _loaded:
        _loaded.clear()
        _loaded[key] = TextEncoder(definition)
    return _loaded[key]


def tokenized_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, longest: int,
                     with_ids: bool = False, text: str = "text", id_column: str = "doc_id"
                     ) -> DataFrame:
    """Documents as pieces of at most ``longest`` tokens, each document closed by ``end_id``.

    Only longer documents are cut, so that all pieces but the first are full. Columns: the id,
    ``piece``, ``start``, ``length``, ``ids_crc32`` and, with ``with_ids``, the ids themselves.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end, full = np.array([end_id], "<u4").tobytes(), 4 * longest

    def cut(batches):
        encoder = _encoder_for(definition.value)
        for whole in batches:
            for at in range(0, whole.num_rows, 256):
                batch = whole.slice(at, 256)
                rows, pieces, starts, ids = [], [], [], []
                for row, text in enumerate(batch.column(1).to_pylist()):
                    body = encoder.encode(text or "") + end
                    begin, stop = 0, len(body) % full or full
                    while begin < len(body):
                        rows.append(row)
                        pieces.append(0 if not begin else pieces[-1] + 1)
                        starts.append(begin // 4)
                        ids.append(body[begin:stop])
                        begin, stop = stop, stop + full
                columns = {id_column: batch.column(0).take(pa.array(rows, pa.int64())),
                           "piece": pa.array(pieces, pa.int32()), "start": pa.array(starts, pa.int64()),
                           "length": pa.array([len(x) // 4 for x in ids], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(x) for x in ids], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(ids, pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    id_type = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, text).mapInArrow(
        cut, f"`{id_column}` {id_type}, piece int, start long, length long, ids_crc32 long"
             + (", ids binary" if with_ids else ""))


def pack_documents(docs: DataFrame, tokenizer_file: str, limits: Limits = Limits(),
                   end_id: int = 2, with_ids: bool = False, text: str = "text",
                   id_column: str = "doc_id") -> DataFrame:
    """All documents in as few sequences as best fit finds, one row per piece.

    Adds ``sequence_id`` and ``offset`` to the columns of `tokenized_pieces`; the pieces of a
    sequence follow each other from offset 0 without gaps. A null or empty text is a piece of
    the end token alone. Repeated rows are packed each; other columns are ignored.
    """
    spark = docs.sparkSession
    # Ranks must not change between the passes below, so the pieces are fixed first. Groups of
    # one length are ranked in parts, as many documents may share a length.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = cut_lineage(tokenized_pieces(docs, tokenizer_file, end_id, limits.tokens, with_ids,
                                          text, id_column)
                         .withColumn("_part", F.pmod(F.xxhash64(id_column, "piece", "ids_crc32"),
                                                     F.lit(parts)).cast("int")))
    sizes = pieces.groupBy("length", "_part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in
              sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # one row a length
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    plan = spark.createDataFrame(
        place_lengths(counts, limits),
        "length long, first_rank long, last_rank long, first_bin long, per_bin long, room_before long")
    order = Window.partitionBy("length", "_part").orderBy(id_column, "piece", "ids_crc32")
    ranked = (pieces.withColumn("_row", F.row_number().over(order) - 1)
                    .join(sizes, ["length", "_part"])
                    .withColumn("_rank", F.col("_before") + F.col("_row")))
    # The plan has a few rows per length, however many documents there are.
    step = F.col("_rank") - F.col("first_rank")
    return (ranked.join(F.broadcast(plan), "length")
                  .where(F.col("_rank").between(F.col("first_rank"), F.col("last_rank")))
                  .select(id_column, "piece", "start", "length", "ids_crc32",
                          *(["ids"] if with_ids else []),
                          (F.col("first_bin") + F.floor(step / F.col("per_bin"))).alias("sequence_id"),
                          (F.col("room_before") + step % F.col("per_bin") * F.col("length")).alias("offset")))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, data_dir, "documents"), path)
