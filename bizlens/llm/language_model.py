"""Score texts under an n-gram model kept in an Elias-Fano trie.

The model knows every word and every pair of words of the training texts. Their counts stay
spread over the cluster in shards, each of which holds its pairs in a trie: nested levels of
monotone numbers in a few bits each, with quantised smoothed log probabilities, mapped from a
file. Tokens are sent to the shard of their context. Contexts that are frequent words are split
over all shards, and their most frequent pairs, bounded in number, also go to every task, which
looks them up at once.
"""

from __future__ import annotations

import io
import tempfile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import mix, stored, table, words_of_rows
from bizlens.session import cut_lineage

#: Words with at least this share of all training tokens are frequent: 32768 words at most.
FREQUENT = 1 << 15

#: Pairs of frequent words with at least this share go to every task: two million pairs at most.
PAIRS = 1 << 21

#: The end of a text, a token of its own.
END = np.uint64(0x454E442D4F462D54)

#: The context of the first token of a text.
START = np.uint64(0x53544152542D4F46)

#: Training tokens for each shard of the counts.
SHARD_TOKENS = 1_500_000

#: Tokens that a task gathers before it deals them to the shards. Parts of single texts would be tiny where shards are many.
DEALT_TOKENS = 1_000_000

DISCOUNT, ADDED = 0.75, 0.1
LOWEST = -12.0


class MonotoneLevel:
    """Sorted whole numbers in Elias-Fano form: low 16 bits apart, high parts in unary."""

    def __init__(self, low: np.ndarray, high: np.ndarray):
        self.low, self.high = low, high
        zeros = np.bitwise_count(~high)
        self.zeros = np.concatenate([[0], np.cumsum(zeros, dtype=np.int64)])

    @staticmethod
    def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        high = (values >> 16).astype(np.int64)
        bits = np.zeros((int(high[-1]) if len(high) else 0) + len(values) + 65, np.uint8)
        bits[high + np.arange(len(values))] = 1
        bits = bits[:len(bits) // 64 * 64] if len(bits) % 64 == 0 else np.pad(bits, (0, -len(bits) % 64))
        return (values & 65535).astype(np.uint16), np.packbits(bits, bitorder="little").view("<u8")

    def _zero(self, rank: np.ndarray) -> np.ndarray:
        """Place of the zero of the given rank, from 0."""
        word = np.searchsorted(self.zeros, rank, side="right") - 1
        word = np.minimum(word, len(self.high) - 1)
        bits = np.unpackbits((~self.high[word]).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        inside = (np.cumsum(bits, axis=1, dtype=np.uint8) > (rank - self.zeros[word])[:, None]).argmax(axis=1)
        return word * 64 + inside

    def successor(self, values: np.ndarray) -> np.ndarray:
        """Index of the first number that is not below each value."""
        high = values >> 16
        last = int(self.zeros[-1]) - 1
        high = np.minimum(high, last)
        start = np.where(high > 0, self._zero(np.maximum(high - 1, 0)) - high + 1, 0)
        end, low = self._zero(high) - high, (values & 65535).astype(np.uint16)
        while (open_ := start < end).any():
            middle = (start + end) // 2
            below = self.low[np.minimum(middle, len(self.low) - 1)] < low
            start, end = np.where(open_ & below, middle + 1, start), np.where(open_ & ~below, middle, end)
        return start


class PairTrie:
    """Log probabilities of the next word given the last, both as places in lists of words."""

    FIELDS = ("low", "high", "pointer_low", "pointer_high", "values", "backoff", "single")

    def __init__(self, parts: dict[str, np.ndarray]):
        self.single, self.backoff, self.values = parts["single"], parts["backoff"], parts["values"]
        self.next = MonotoneLevel(parts["low"], parts["high"])
        self.pointers = MonotoneLevel(parts["pointer_low"], parts["pointer_high"])

    @staticmethod
    def build(last: np.ndarray, following: np.ndarray, times: np.ndarray, totals: np.ndarray,
              single: np.ndarray, left: np.ndarray | None = None) -> dict[str, np.ndarray]:
        """``totals``: how often each context occurs; ``single``: probability of each next word.

        ``left`` is the weight of ``single`` in each context, needed if some pairs are elsewhere.
        """
        order = np.lexsort((following, last))
        last, following, times = last[order], following[order], times[order]
        share = (times - DISCOUNT) / np.maximum(totals[last], 1)
        if left is None:
            left = np.maximum(1 - np.bincount(last, share, len(totals)), 1e-12)
        share = share + left[last] * single[following]
        low, high = MonotoneLevel.encode(last * len(single) + following)
        pointer_low, pointer_high = MonotoneLevel.encode(np.searchsorted(last, np.arange(len(totals) + 1)))
        quantised = np.round(np.log10(share) / LOWEST * 65535).clip(0, 65535).astype(np.uint16)
        return {"low": low, "high": high, "pointer_low": pointer_low, "pointer_high": pointer_high,
                "values": quantised, "backoff": np.log10(left).astype(np.float32),
                "single": np.log10(single).astype(np.float32)}

    @classmethod
    def mapped(cls, parts: dict[str, np.ndarray]) -> PairTrie:
        """The same trie with its levels in one memory-mapped file, which closes with it."""
        out = {}
        with tempfile.TemporaryFile() as file:
            for name in cls.FIELDS:
                if len(parts[name]):
                    file.seek(at := -(-file.seek(0, io.SEEK_END) // 8) * 8)
                    file.write(parts[name].tobytes())
                    file.flush()
                    out[name] = np.memmap(file, parts[name].dtype, "r", at, len(parts[name]))
                else:
                    out[name] = parts[name]
        return cls(out)

    def look_up(self, last: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of each pair, and whether the trie holds it."""
        pairs, back = np.unique(last * len(self.single) + following, return_inverse=True)
        context, word = pairs // len(self.single), pairs % len(self.single)
        out, hit = self.backoff[context] + self.single[word], np.zeros(len(pairs), bool)
        if len(self.values):
            place = self.next.successor(pairs)
            hit = self.next.successor(pairs + 1) > place
            out = np.where(hit, self.values[np.minimum(place, len(self.values) - 1)] * (LOWEST / 65535), out)
        return out[back], hit[back]

    def log10(self, last: np.ndarray, following: np.ndarray) -> np.ndarray:
        return self.look_up(last, following)[0]


def _tokens(batch: pa.RecordBatch, column: int):
    """Runs of rows with their token hashes, each text closed by END, and its bounds."""
    for row, hashes, bounds in words_of_rows(batch.column(column), fold=True):
        yield row, np.insert(hashes, bounds[1:], END), bounds + np.arange(len(bounds))


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    values, times = (np.concatenate(x) for x in zip(*parts))
    distinct, back = np.unique(values, return_inverse=True)
    return distinct, np.bincount(back, times, len(distinct)).astype(np.int64)


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    """``value`` and ``n`` of all tokens; tasks add up what they have before it is shuffled."""
    def count(batches):
        parts, size = [], 0
        for batch in batches:
            for _, tokens, _ in _tokens(batch, 0):
                parts.append(np.unique(tokens, return_counts=True))
                size += len(parts[-1][0])
            if size > 6_000_000:
                yield rows(*_summed(parts))
                parts, size = [], 0
        if parts:
            yield rows(*_summed(parts))

    def rows(values, times):
        return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(times)], names=["value", "n"])

    return docs.select(text).mapInArrow(count, "value long, n long").groupBy("value").agg(F.sum("n").alias("n"))


def _pair_counts(docs: DataFrame, text: str, frequent: np.ndarray) -> DataFrame:
    """``last``, ``value`` and ``n`` of all pairs of a token and its context, as codes."""
    def count(batches):
        parts, size = [], 0
        for batch in batches:
            for _, tokens, bounds in _tokens(batch, 0):
                parts.append(_codes(tokens, bounds, frequent))
                size += len(tokens)
                if size > 4_000_000:
                    yield rows(parts)
                    parts, size = [], 0
        if parts:
            yield rows(parts)

    def rows(parts):
        last, tokens = (np.concatenate(x) for x in zip(*parts))
        _, first, times = np.unique(mix(last + np.uint64(1)) + tokens, return_index=True, return_counts=True)
        # Rows in order take less space when shuffled.
        order = np.lexsort((tokens[first], last[first]))
        first, times = first[order], times[order]
        return pa.RecordBatch.from_arrays([pa.array(last[first].view(np.int64)), pa.array(tokens[first].view(np.int64)),
                                           pa.array(times)], names=["last", "value", "n"])

    return (docs.select(text).mapInArrow(count, "last long, value long, n long")
                .groupBy("last", "value").agg(F.sum("n").alias("n")))


def _places(tokens: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each token in the sorted words, or their number for other tokens."""
    if not len(words):
        return np.zeros(len(tokens), np.int64)
    at = np.searchsorted(words, tokens)
    return np.where(words[np.minimum(at, len(words) - 1)] == tokens, at, len(words))


def _codes(tokens: np.ndarray, bounds: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The context of each token, and the token: frequent ones by place, which packs well, others by hash."""
    places = _places(tokens, frequent)
    words = np.where(places < len(frequent), places.astype(np.uint64), tokens)
    last = np.empty_like(words)
    last[1:] = words[:-1]
    last[bounds[:-1]] = np.searchsorted(frequent, START)
    return last, words


def score_texts(docs: DataFrame, learned: str, text: str = "text", id_column: str = "doc_id") -> DataFrame:
    """Score every text under a model of the rows where the boolean column ``learned`` holds.

    Tokens are runs of bytes other than ASCII white space, A-Z lower-cased, and one end per
    text. Columns: the id, ``learned``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (add-0.1 unigram log10 probability) and ``score`` (log10
    probability under the model: discounted pair counts, interpolated with the unigrams). Null
    texts count as empty, which leaves their end. Without training rows all tokens are unknown
    and have probability 1. Repeated rows are scored each.
    """
    spark = docs.sparkSession
    counts = cut_lineage(_word_counts(docs.where(learned), text))
    n, v = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    all_tokens = n + ADDED * (v + 1)

    # Frequent words and the start of a text, with their counts and numbers of different followers.
    often = counts.where(F.col("n") * FREQUENT >= n).toArrow()
    frequent = np.append(often["value"].to_numpy().view(np.uint64), START)
    order = np.argsort(frequent)
    frequent, times = frequent[order], np.append(often["n"].to_numpy(), 0)[order]
    k = len(frequent)
    pairs = stored(_pair_counts(docs.where(learned), text, frequent).sortWithinPartitions("last", "value"))
    is_frequent = lambda name: F.col(name).between(0, k - 1)
    followed = pairs.where(is_frequent("last")).groupBy("last").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).toArrow()
    total, kinds = np.zeros(k + 1, np.int64), np.zeros(k + 1, np.int64)
    total[followed["last"].to_numpy()], kinds[followed["last"].to_numpy()] = followed["n"].to_numpy(), followed["kinds"].to_numpy()
    left = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
    single = np.append((times + ADDED) / all_tokens, 1.0)
    top = pairs.where((F.col("n") * PAIRS >= n) & is_frequent("last") & is_frequent("value")).toArrow()
    model = spark.sparkContext.broadcast((frequent, times, total, left, PairTrie.build(
        top["last"].to_numpy(), top["value"].to_numpy(), top["n"].to_numpy(), total, single, left)))
    shards = max(1, -(-n // SHARD_TOKENS))
    kind = docs.schema[id_column].dataType.simpleString()
    schema = f"row long, id {kind}, learned boolean, n_tokens long, n_known long, base double, score double"
    low_bits = np.uint64(0x7FFFFFFF)

    def look_up(batches):
        frequent, times, _, _, parts = model.value
        trie = PairTrie.mapped(parts)
        known = np.append(np.log10(times + ADDED) - np.log10(all_tokens), 0.0)
        held, size, start, kind = [], 0, 0, None
        for batch in batches:
            kind = batch.schema.field(1).type
            for row, tokens, bounds in _tokens(batch, 3):
                last, tokens = _codes(tokens, bounds, frequent)
                context, places = (np.minimum(x, np.uint64(k)).astype(np.int64) for x in (last, tokens))
                of = np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))
                rare = places == k
                gain, found = trie.look_up(context, places)
                gain = np.where(found, gain - trie.single[places], 0)
                rows, base = batch.slice(row, len(bounds) - 1), np.add.reduceat(known[places], bounds[:-1])
                m = len(base)
                yield pa.RecordBatch.from_pydict({
                    "shard": np.full(m, (row + rows.column(0)[0].as_py()) % shards, np.int32),
                    "row": rows.column(0), "id": rows.column(1), "learned": rows.column(2), "n_tokens": np.diff(bounds),
                    "n_known": np.add.reduceat((~rare).astype(np.int64), bounds[:-1]), "base": base,
                    "score": base + np.add.reduceat(gain, bounds[:-1]),
                    **{x: pa.nulls(m, pa.binary()) for x in ("of", "last", "words")}})
                first = rows.column(0)[0].as_py()
                start = start if held else first
                held.append((of + np.int32(first - start), last, tokens, context < k, rare, found))
                size += len(tokens)
                if size >= DEALT_TOKENS:
                    yield from deal(start, kind, *(np.concatenate(x) for x in zip(*held)))
                    held, size = [], 0
        if held:
            yield from deal(start, kind, *(np.concatenate(x) for x in zip(*held)))

    def deal(start, kind, of, last, tokens, often, rare, found):
        """What is left, by the shard that has the counts: rare words, and pairs not found in the model."""
        by = np.where(often, np.where(rare, tokens, last ^ tokens), last)
        for which, key, paired in ((rare, tokens, False), (~found, by, True)):
            offsets, context, words = of[which], last[which], tokens[which]
            shard = ((key[which] & low_bits) % np.uint64(shards)).astype(np.int32)
            order = np.lexsort((words, context, shard)) if paired else np.lexsort((words, shard))
            names, first = np.unique(shard[order], return_index=True)
            ends, m = [*first[1:], len(order)], len(names)

            def cut(x):
                x = x[order]
                return pa.array([x[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())

            yield pa.RecordBatch.from_pydict({
                "shard": names, "row": pa.array([start] * m, pa.int64()),
                "id": pa.nulls(m, kind), "learned": pa.nulls(m, pa.bool_()),
                **{x: pa.nulls(m, pa.int64()) for x in ("n_tokens", "n_known")},
                **{x: pa.nulls(m, pa.float64()) for x in ("base", "score")},
                "of": cut(offsets), "last": cut(context) if paired else pa.nulls(m, pa.binary()), "words": cut(words)})

    parts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                        F.col(learned).alias("learned"), text).mapInArrow(
                            look_up, f"shard int, {schema}, of binary, last binary, words binary")
    shard_of = lambda key: (key.bitwiseAND(F.lit(int(low_bits))) % shards).cast("int").alias("shard")
    rare_counts = counts.where(F.col("n") * FREQUENT < n).select(
        shard_of(F.col("value")), F.lit(None).cast("long").alias("last"), "value", "n", F.col("n").alias("times"))
    # Pairs go where the count of their rare word is. Only those of two rare words need one brought along.
    two_rare = ~is_frequent("last") & ~is_frequent("value")
    of_rare = pairs.where(two_rare).join(counts.withColumnRenamed("n", "times"), "value")
    of_frequent = pairs.where(~two_rare).withColumn("times", F.lit(None).cast("long"))
    pair_counts = of_rare.unionByName(of_frequent).select(
        shard_of(F.when(~is_frequent("last"), F.col("last")).when(~is_frequent("value"), F.col("value"))
                  .otherwise(F.col("last").bitwiseXOR(F.col("value")))),
        "last", "value", "n", "times")

    def finish(tokens: pa.Table, counts: pa.Table) -> pa.Table:
        asked = pa.compute.is_valid(tokens["words"])
        ready = tokens.filter(pa.compute.invert(asked)).select(["row", "id", "learned", "n_tokens", "n_known", "base", "score"])
        tokens = tokens.filter(asked)
        out = [ready]
        values, back = np.unique(counts["value"].to_numpy().view(np.uint64), return_inverse=True)
        given, times = counts["times"].fill_null(0).to_numpy(), np.zeros(len(values), np.int64)
        times[back[given > 0]] = given[given > 0]
        times = np.where(values < k, model.value[1][np.minimum(values, np.uint64(k - 1)).astype(np.int64)], times)
        pairs_here = pa.compute.is_valid(counts["last"])
        have, following = counts.filter(pairs_here), back[pairs_here.to_numpy()]
        for paired in (False, True):
            here = tokens.filter(pa.compute.is_valid(tokens["last"]) if paired else pa.compute.is_null(tokens["last"]))
            if not len(here):
                continue
            joined = lambda name, kind: np.frombuffer(b"".join(here[name].to_pylist()), kind)
            of, words = joined("of", np.int32), joined("words", np.uint64)
            row = np.repeat(here["row"].to_numpy(), [len(x) // 8 for x in here["words"].to_pylist()]) + of
            places = _places(words, values)
            if paired:
                score = _gains(joined("last", np.uint64), places, have, following, times)
                base, known = np.zeros(len(score)), np.zeros(len(score))
            else:
                seen = np.append(times, 0)[places]
                score = base = np.log10(seen + ADDED) - np.log10(all_tokens)
                known = seen > 0
            names, at = np.unique(row, return_inverse=True)
            add = lambda x: np.bincount(at, x, len(names))
            out.append(pa.table({"row": names, "id": pa.nulls(len(names), ready.schema.field("id").type),
                                 "learned": pa.nulls(len(names), pa.bool_()), "n_tokens": np.zeros(len(names), np.int64),
                                 "n_known": add(known).astype(np.int64), "base": add(base),
                                 "score": add(score)}).cast(ready.schema))
        return pa.concat_tables(out)

    def _gains(last, places, have, following, times):
        """What the context of each token adds to the log probability of its word."""
        _, _, all_total, all_left, _ = model.value
        contexts, context = np.unique(have["last"].to_numpy().view(np.uint64), return_inverse=True)
        n = have["n"].to_numpy()
        # Only contexts that are not split have all their pairs here.
        contexts_here = len(contexts)
        total = np.bincount(context, n, contexts_here)
        left = DISCOUNT * np.bincount(context, minlength=contexts_here) / np.maximum(total, 1)
        place = lambda codes: np.minimum(codes, np.uint64(k)).astype(np.int64)
        at = place(contexts)
        total = np.concatenate([np.where(at < k, all_total[at], total), all_total])
        left = np.concatenate([np.where(at < k, all_left[at], left), all_left])
        single = np.append((times + ADDED) / all_tokens, 1.0)
        trie = PairTrie.mapped(PairTrie.build(context, following, n, total, single, left))
        asked = _places(last, contexts)
        asked = np.where(asked < contexts_here, asked, contexts_here + place(last))
        return trie.log10(asked, places) - trie.single[places]

    scored = parts.groupBy("shard").cogroup(rare_counts.unionByName(pair_counts).groupBy("shard")).applyInArrow(finish, schema)
    return scored.groupBy("row").agg(
        F.max("id").alias(id_column), F.max("learned").alias(learned), F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.lit(n).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row")


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model scores of all documents; one in ten, by the CRC-32 of the id, is held out."""
    learned = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0, F.lit(True))
    scores = score_texts(table(spark, data_dir, "documents").withColumn("_learned", learned), "_learned")
    return scores.select("doc_id", (~F.col("_learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
