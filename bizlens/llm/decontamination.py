"""Find benchmark passages in documents, edited ones included, by spaced seeds.

A seed hashes the words at fixed places of a short stretch and ignores the rest, so a changed
word between those places does not hide a match. `MASKS` was chosen so that any 13 words with
at most two of them replaced share a seed with the original. Shorter items have seeds over their
whole length. Documents are joined with the benchmark on seeds, and each hit is verified word by
word along its alignment.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizlens.llm.common import document_key, free_names, let, table
from bizlens.session import cut_lineage

#: Word offsets that each seed hashes.
MASKS = ((0, 1, 2, 4, 7, 8), (0, 3, 4, 5, 7, 9))

#: Shortest window, and most replaced words in it, for which `MASKS` misses nothing.
MASKS_WINDOW, MASKS_REPLACED = 13, 2

#: Seeds broadcast at once, about 40 MB; a larger benchmark is searched for in several blocks.
BLOCK_SEEDS = 1_000_000

#: Most bytes of hits that are sent to all documents; more are joined by shuffling both.
BROADCAST_BYTES = 64 << 20


def plain_words(text: str) -> Column:
    """Lower-case words of letters and digits; a null text has none."""
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))),
                                  r"[^\p{L}\p{N}]+"), "")


def whole_masks(length: int, replaced: int) -> list[tuple[int, ...]]:
    """Offsets in ``length`` words such that any ``replaced`` of them leave one mask untouched."""
    parts = replaced + 2 if replaced else 1
    return [tuple(o for o in range(length) if o % parts not in left_out)
            for left_out in combinations(range(parts), replaced)]


def _seeds(rows: DataFrame, words: str, key: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """A row for each place in ``words`` and mask: ``key``, ``at`` and ``seed``, never the words."""
    shortest = min(mask[-1] for mask in masks) + 1

    def here(at: Column) -> Column:
        seeds = []
        for mask in masks:
            seed = F.xxhash64(*[F.get(F.col(words), at + o) for o in mask])
            seeds.append(seed if mask[-1] < shortest else F.when(at < F.size(words) - mask[-1], seed))
        return F.struct(at.alias("at"), F.array(*seeds).alias("seeds"))

    places = F.sequence(F.lit(0), F.size(words) - shortest)
    return (rows.where(F.size(words) >= shortest).select(key, F.inline(F.transform(places, here)))
                .select(key, "at", F.explode("seeds").alias("seed")).where("seed is not null"))


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 13,
                       max_replaced: int = 2, text: str = "text", doc_id: str = "doc_id",
                       item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that share a passage.

    A pair qualifies if ``window`` aligned words of both (all words of a shorter item) agree
    but for ``max_replaced`` at most. Case and punctuation are ignored. Columns: ``doc_key``
    (see `document_key`), ``doc_id``, ``item_id``, ``item_words``, ``matched_words`` (equal
    words in the best alignment) and ``first_word`` (where the item starts in the document;
    negative if its beginning is missing). Repeated rows give one pair. Null and wordless texts
    match nothing. An item of a few words is found wherever they stand, be it by chance.
    """
    items = benchmark.select(F.col(item_id).alias("item_id"), plain_words(item_text).alias("item"),
                             F.xxhash64(item_id, item_text).alias("item_key")).distinct()
    spaced = window >= MASKS_WINDOW and max_replaced <= MASKS_REPLACED
    masks = list(MASKS) if spaced else whole_masks(window, max_replaced)
    size = F.size("item")
    seeds = _seeds(items.where(size >= window), "item", "item_key", masks)
    lengths = items.where(size.between(1, window - 1)).select(size.alias("n")).distinct().collect()
    for n, in lengths:
        whole = whole_masks(n, n * max_replaced // window)
        seeds = seeds.unionByName(_seeds(items.where(size == n), "item", "item_key", whole).where("at = 0"))
        masks += [mask for mask in whole if mask not in masks]
    seeds = seeds.withColumnRenamed("at", "item_at")
    blocks = max(1, math.ceil(seeds.count() / BLOCK_SEEDS))
    keyed = docs.select(document_key(doc_id, text).alias("doc_key"), F.col(doc_id).alias("doc_id"),
                        F.col(text).alias("text"))
    texts = keyed.select("doc_key", plain_words("text").alias("words"))
    found = None
    for block in range(blocks):
        mine = F.pmod(F.col("item_key"), F.lit(blocks)) == block
        # The size of both sides is bounded by BLOCK_SEEDS. Only keys and places pass through
        # the join; a document's words are fetched once per item that it may contain.
        hits = cut_lineage(
            _seeds(texts, "words", "doc_key", masks).join(F.broadcast(seeds.where(mine)), "seed")
            .groupBy("doc_key", "item_key").agg(F.collect_set(F.col("at") - F.col("item_at")).alias("starts")))
        size = hits.agg(F.sum(F.size("starts") * 4 + 64)).first()[0] or 0
        found_in = keyed.join(F.broadcast(hits) if size <= BROADCAST_BYTES else hits, "doc_key")
        pairs = _verified(found_in.withColumn("words", plain_words("text")).join(F.broadcast(items.where(mine)), "item_key"),
                          window, max_replaced)
        found = pairs if found is None else found.unionByName(pairs)
    return found


def _verified(hits: DataFrame, window: int, max_replaced: int) -> DataFrame:
    """Pairs with an alignment that holds a window of nearly equal words, and the best one."""
    words, item = F.col("words"), F.col("item")
    length = F.least(F.lit(window), F.size(item))
    least = length - F.floor(length * max_replaced / window)
    total = lambda a: F.aggregate(a, F.lit(0), lambda x, y: x + y)

    def fit(start: Column) -> Column:
        low, high = F.greatest(F.lit(0), -start), F.least(F.size(item), F.size(words) - start)
        equal = F.transform(F.sequence(low, high - 1), lambda i: F.when(
            F.get(words, i + start) == F.get(item, i), 1).otherwise(0))

        def judged(equal: Column) -> Column:
            near = F.exists(F.sequence(F.lit(1), F.size(equal) - length + 1),
                            lambda s: total(F.slice(equal, s, length)) >= least)
            return F.when(near, F.struct(total(equal).alias("matched_words"), F.size(item).alias("item_words"),
                                         start.alias("first_word")))

        return F.when(high - low >= length, let(equal, judged))

    best = hits.select("doc_key", "doc_id", "item_id", F.array_max(F.transform("starts", fit)).alias("fit"))
    return (best.where("fit is not null").groupBy("doc_key", "doc_id", "item_id").agg(F.max("fit").alias("fit"))
                .select("doc_key", "doc_id", "item_id", "fit.item_words", "fit.matched_words",
                        "fit.first_word"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that share no passage with the benchmark, all columns unchanged."""
    leaked = benchmark_overlaps(docs, benchmark).select("doc_key").distinct()
    key, = free_names(docs, 1)
    return (docs.withColumn(key, document_key())
                .join(leaked.withColumnRenamed("doc_key", key), key, "left_anti").drop(key))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item found in it."""
    return benchmark_overlaps(table(spark, data_dir, "documents"),
                              table(spark, data_dir, "benchmark")).drop("doc_key")
