"""Corpus operators against brute force, exact round trips and held-out accuracy on small rows.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import (decontamination, language_id, language_model, line_dedup, matching, near_duplicates, packing,
                         repeated_passages, shards, token_counts, vector_links)

SCHEMA = "doc_id long, text string, lang string, id string, key string, _id string, _0 string, lines_removed string"
ODD = ["", None, " \n\t ", "x", "Zoë isn't héré — 42 times!", "a" * 5000, "你好 世界", "word " * 3000, "x", "x"]

needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def words(seed: int, n: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(n)]


def documents(spark, texts: list):
    """Rows with extra columns whose names operators use inside."""
    return spark.createDataFrame([(i, t, "en", *["clash"] * 5) for i, t in enumerate(texts)], SCHEMA)


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


@needs_tokenizers
def test_token_counts_equal_the_tokenizer_library(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    got = by_id(token_counts.count_tokens(documents(spark, ODD), path))
    for i, text in enumerate(ODD):
        assert got[i]["n_tokens"] == len(library.encode(text or "", add_special_tokens=False).ids)
        assert got[i]["n_bytes"] == len((text or "").encode())


def test_shards_are_contiguous_and_balanced(spark):
    texts = ODD + ["t" * (i % 50) for i in range(400)]
    rows = shards.balanced_shards(documents(spark, texts), 4).orderBy("doc_id").collect()
    assert [r["size"] for r in rows] == [len((t or "").encode()) + 1 for t in texts]
    assert [r["shard"] for r in rows] == sorted(r["shard"] for r in rows)
    for shard in range(4):
        slots = [r["slot"] for r in rows if r["shard"] == shard]
        assert slots == list(range(len(slots)))
    assert shards.balanced_shards(documents(spark, ODD).limit(0), 4).count() == 0


def test_vector_links_equal_brute_force(spark):
    random_ = np.random.default_rng(3)
    centres = random_.normal(size=(12, 8))
    data = centres[random_.integers(0, 12, 300)] + random_.normal(size=(300, 8)) * 0.25
    data[5] = data[6] = data[7]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(data)]
    rows += [(300, None), (301, [0.0] * 8), (302, [math.nan] + [1.0] * 7), (303, [None] + [1.0] * 7)]
    got = {r["vec_id"]: r for r in vector_links.vector_groups(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(300)
    while (lower := np.array([group[near].min() for near in linked])).tolist() != group.tolist():
        group = lower
    for i in range(300):
        assert (got[i]["n_links"], got[i]["component_id"]) == (linked[i].sum() - 1, group[i])
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(300, 304))


def test_vector_blocks_are_compared_without_a_shuffle_for_each_pair(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "BLOCK_ROWS", 16)
    test_vector_links_equal_brute_force(spark)
    data = np.random.default_rng(4).normal(size=(300, 8))
    vectors = spark.createDataFrame([(i, 1, [float(x) for x in v]) for i, v in enumerate(data)],
                                    "key long, copies long, vector array<double>")
    pairs = vector_links._links(spark, vectors, 8, 300, 0.9)
    assert "partitioning" not in pairs._jdf.queryExecution().executedPlan().toString()
    unit = data / np.linalg.norm(data, axis=1, keepdims=True)
    assert sum(r["links"] for r in pairs.collect()) == (unit @ unit.T >= 0.9).sum() - 300


def test_scores_do_not_depend_on_the_number_of_shards(spark, monkeypatch):
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(3000)]
    texts = [" ".join(draw.choices(vocabulary, [1 / (i + 1) for i in range(3000)], k=60)) for _ in range(200)]
    docs = documents(spark, [*texts, None]).withColumn("learned", F.col("doc_id") % 5 != 0)
    monkeypatch.setattr(language_model, "FREQUENT", 500)
    runs = []
    for tokens, dealt in ((10 ** 6, 10 ** 6), (500, 1000)):
        monkeypatch.setattr(language_model, "SHARD_TOKENS", tokens)
        monkeypatch.setattr(language_model, "DEALT_TOKENS", dealt)
        rows = language_model.score_texts(docs, "learned").orderBy("doc_id").collect()
        runs.append([(r["n_tokens"], r["n_known"], r["base_score"], r["score"]) for r in rows])
    assert len(runs[0]) == 201
    np.testing.assert_allclose(runs[0], runs[1], atol=0.02)


def test_language_of_held_out_texts(spark):
    draw = random.Random(1)
    vocabularies = {name: ["".join(draw.choices(letters, k=5)) for _ in range(200)]
                    for name, letters in (("aa", "aeioutrs"), ("bb", "eijnkzvw"), ("cc", "абвгдежз"))}
    rows = [(i, " ".join(draw.choices(vocabularies[name], k=30)), name) for i in range(200) for name in vocabularies]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.train(docs.where("doc_id < 120"))
    found = language_id.predict(docs.where("doc_id >= 120"), model).collect()
    assert np.mean([r["language"]["lang"] == r["lang"] for r in found]) > 0.97
    odd = language_id.predict(documents(spark, ["", None, "12 34 !"]), model).collect()
    assert {(r["language"]["lang"], r["language"]["score"]) for r in odd} == {("und", 0.0)}


@needs_tokenizers
def test_packing_is_a_round_trip(spark):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, limit = Tokenizer.from_file(path), 64
    texts = ODD + [" ".join(words(i, i % 25)) for i in range(60)]
    rows = packing.pack_documents(documents(spark, texts), path, packing.Limits(limit), with_ids=True).collect()
    bodies, places = {}, {}
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        bodies[r["doc_id"]] = bodies.get(r["doc_id"], b"") + bytes(r["ids"])
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(bodies[i], "<u4").tolist() == want
    for pieces in places.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= limit


def test_every_limit_of_a_sequence_binds():
    plan = packing.place_lengths({10: 7, 3: 20}, packing.Limits(32, documents=4, attention=250))
    bins: dict[int, list[int]] = {}
    for length, first, last, start, per, _ in plan:
        for rank in range(last - first + 1):
            bins.setdefault(start + rank // per, []).append(length)
    assert Counter(n for b in bins.values() for n in b) == {10: 7, 3: 20}
    assert all(sum(b) <= 32 and len(b) <= 4 and sum(n * n for n in b) <= 250 for b in bins.values())


def test_near_duplicates_are_grouped(spark):
    base = [words(i, 200) for i in range(20)]
    edited = [b[:100] + ["changed"] + b[101:] for b in base[:10]]
    texts = [" ".join(b) for b in base] + [" ".join(b) for b in edited] + [" ".join(base[0])] * 5 + ["", None, "x"]
    docs = documents(spark, texts)
    got = by_id(near_duplicates.near_duplicates(docs))
    assert len(got) == len(texts)
    for i in range(10):
        assert got[20 + i]["component_id"] == i and not got[20 + i]["kept"]
    assert all(got[i]["component_id"] == 0 for i in range(30, 35))
    assert all(got[i]["kept"] for i in [*range(20), 35, 36, 37])
    left = near_duplicates.first_of_each_group(docs)
    assert left.columns == docs.columns and left.count() == 23


def test_similar_lines_stay_once(spark):
    line = " ".join(words(1, 12))
    other = " ".join(words(2, 12))
    texts = [f"{line}\nshort\n{other}", f"{line[:-1]}z\nshort", line, None, "", "short"]
    got = by_id(line_dedup.without_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(6)] == [texts[0], "", "", None, "", ""]
    assert [got[i]["lines_removed"] for i in range(6)] == [0, 2, 1, 0, 0, 1]


def test_short_lines_stay_once(spark):
    texts = ["- a\n\nTerms of use apply here\n- b", "- a\n\n  Terms of  use apply here", "- c\n\n- b\nabcdefg\nabcdefh"]
    got = by_id(line_dedup.without_repeated_lines(documents(spark, texts)))
    assert [got[i]["text"] for i in range(3)] == [texts[0], "", "- c\n\nabcdefg\nabcdefh"]
    assert [got[i]["lines_removed"] for i in range(3)] == [0, 2, 1]


def test_unigram_scores_equal_their_formula(spark):
    texts = ["The cat sat", "the cat ran", "a dog ran", "", None, "unseen words here", "The the THE"] * 3
    docs = documents(spark, texts).withColumn("learned", F.col("doc_id") % 7 != 5)
    got = by_id(language_model.score_texts(docs, "learned"))
    tokens = {i: [*(t or "").lower().split(), "\0"] for i, t in enumerate(texts)}
    times = Counter(x for i, t in tokens.items() if i % 7 != 5 for x in t)
    n, v = sum(times.values()), len(times)
    for i, t in tokens.items():
        base = sum(math.log10((times[x] + 0.1) / (n + 0.1 * (v + 1))) for x in t)
        assert got[i]["base_score"] == pytest.approx(base)
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(t), sum(times[x] > 0 for x in t))
        assert got[i]["score"] < 0 and got[i]["train_tokens"] == n


def test_rare_pairs_count_in_their_context(spark, monkeypatch):
    """Scores equal the formula over all pairs, whether they are looked up in the task or in a shard."""
    draw = random.Random(3)
    texts = [" ".join(draw.choices(words(5, 40), range(1, 41), k=30)) for _ in range(30)] + ["", None]
    docs = documents(spark, texts).withColumn("learned", F.col("doc_id") % 5 != 4)
    tokens = [[*(t or "").split(), "\0"] for t in texts]
    single = Counter(x for i, t in enumerate(tokens) if i % 5 != 4 for x in t)
    pairs = Counter(p for i, t in enumerate(tokens) if i % 5 != 4 for p in zip(["\1", *t], t))
    total, kinds = Counter(), Counter(a for a, _ in pairs)
    for (a, _), n in pairs.items():
        total[a] += n
    n, v = sum(single.values()), len(single)

    def chance(a, b):
        alone = (single[b] + 0.1) / (n + 0.1 * (v + 1))
        return max(pairs[a, b] - 0.75, 0) / total[a] + 0.75 * kinds[a] / total[a] * alone if total[a] else alone

    monkeypatch.setattr(language_model, "SHARD_TOKENS", 200)
    for frequent, top in ((1 << 15, 1 << 21), (30, 300), (1, 1)):
        monkeypatch.setattr(language_model, "FREQUENT", frequent)
        monkeypatch.setattr(language_model, "PAIRS", top)
        got = by_id(language_model.score_texts(docs, "learned"))
        for i, t in enumerate(tokens):
            assert got[i]["score"] == pytest.approx(sum(math.log10(chance(*p)) for p in zip(["\1", *t], t)), abs=0.01)


def test_trie_gives_a_distribution_for_every_context():
    draw = np.random.default_rng(4)
    k = 30
    pairs, n = np.unique(draw.integers(0, k + 2, 900) * (k + 1) + draw.integers(0, k + 1, 900), return_counts=True)
    pairs, n = pairs[n > 1], n[n > 1]
    last, following = pairs // (k + 1), pairs % (k + 1)
    single = draw.dirichlet(np.ones(k + 1))
    totals = np.bincount(last, n, k + 2).astype(np.int64) + 5
    trie = language_model.PairTrie.mapped(language_model.PairTrie.build(last, following, n, totals, single))
    for context in range(k + 2):
        chance = 10 ** trie.log10(np.full(k + 1, context), np.arange(k + 1))
        assert chance.sum() == pytest.approx(1, abs=1e-3)


@pytest.mark.parametrize("crowded", [repeated_passages.CROWDED, 1])
def test_repeated_passages_equal_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    window, shared = 35, words(7, 60)
    texts = [" ".join(words(i, 50) + shared[i % 3:] + words(i + 100, 20)) for i in range(6)]
    texts += [" ".join(shared[:34]), "again " * 80, " ".join(words(50, 90)), "", None, texts[0]]
    got = by_id(repeated_passages.remove_repeats(documents(spark, texts), window))
    split = [(t or "").split() for t in texts]
    starts = Counter(tuple(t[i:i + window]) for t in split for i in range(len(t) - window + 1))
    for row, t in enumerate(split):
        gone = {j for i in range(len(t) - window + 1) if starts[tuple(t[i:i + window])] > 1
                for j in range(i, i + window)}
        assert got[row]["n_removed"] == len(gone)
        assert got[row]["kept"] == " ".join(x for j, x in enumerate(t) if j not in gone)


def test_benchmark_passages_are_found_with_replaced_words(spark):
    item = words(9, 20)
    changed = item[:8] + ["other"] + item[9:]
    texts = [" ".join(words(1, 30) + changed + words(2, 30)), " ".join(words(3, 80)), "", None, " ".join(item[:9])]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, None), (3, "")], "item_id long, text string")
    docs = documents(spark, texts)
    assert [r["doc_id"] for r in decontamination.benchmark_overlaps(docs, benchmark).collect()] == [0]
    assert sorted(r["doc_id"] for r in decontamination.without_benchmark(docs, benchmark).collect()) == [1, 2, 3, 4]


def test_masks_leave_no_gap():
    """However two of 13 words are replaced, or the allowed number of a short item, a seed is untouched."""
    for gone in combinations(range(13), 2):
        assert any(not {at + o for o in mask} & {*gone} for mask in decontamination.MASKS for at in range(13 - mask[-1]))
    for length in range(1, 20):
        for replaced in range(min(length, 4)):
            masks = decontamination.whole_masks(length, replaced)
            assert all(any(mask and not {*mask} & {*gone} for mask in masks)
                       for gone in combinations(range(length), replaced))


def test_benchmark_items_of_any_length_are_found(spark):
    item = words(21, 13)
    texts = [" ".join(words(1, 5) + [x if i not in gone else "other" for i, x in enumerate(item)] + words(2, 5))
             for gone in combinations(range(13), 2)]
    short = [words(30 + n, n) for n in range(1, 13)]
    texts += [" ".join(["start"] * (n % 2) + x) for n, x in enumerate(short)]
    replaced = [(n, at) for n in range(1, 13) for at in range(n)]
    texts += [" ".join(short[n - 1][:at] + ["other"] + short[n - 1][at + 1:] + ["end"]) for n, at in replaced]
    benchmark = spark.createDataFrame([(n, " ".join(x)) for n, x in enumerate([item, *short])], "item_id long, text string")
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    expected = [(i, 0) for i in range(78)] + [(78 + i, i + 1) for i in range(12)]
    expected += [(90 + i, n) for i, (n, _) in enumerate(replaced) if n >= 7]
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == expected


@pytest.mark.parametrize("operator", [
    lambda d: near_duplicates.near_duplicates(d), lambda d: line_dedup.without_repeated_lines(d),
    lambda d: repeated_passages.remove_repeats(d), lambda d: language_id.predict(d, language_id.train(d)),
    lambda d: language_model.score_texts(d.withColumn("learned", F.lit(True)), "learned")])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0


def test_groups_of_a_crowded_bucket_equal_brute_force(spark, monkeypatch):
    """One bucket holds everything; blocks are small, so that many are compared."""
    monkeypatch.setattr(matching, "BLOCK_SETS", 7)
    draw = np.random.default_rng(5)
    centres = [draw.choice(300, 30, replace=False) for _ in range(6)]
    sets = [np.unique(np.concatenate([draw.permutation(centres[i % 6])[:28], draw.integers(0, 300, 1 + i % 4)]))
            .astype(np.uint64) for i in range(80)]
    rows = spark.createDataFrame([(i, bytearray(s.tobytes())) for i, s in enumerate(sets)], "key long, content binary")
    as_set = lambda data: (np.frombuffer(data, np.uint64), np.ones(data.size // 8, np.float32))
    found = matching.similar_groups(rows.select(F.lit(1).cast("long").alias("bucket"), "key"),
                                    lambda keys: rows.join(keys, "key"), as_set, 0.2)
    near = np.array([[1 - len(np.intersect1d(x, y)) / len(np.union1d(x, y)) <= 0.2 for y in sets] for x in sets])
    group = np.arange(80)
    while (lower := np.array([group[n].min() for n in near])).tolist() != group.tolist():
        group = lower
    got = {r["key"]: r["group"] for r in found.collect()}
    assert [got.get(i, i) for i in range(80)] == group.tolist()
    assert 6 <= len(set(group.tolist())) < 80


def test_crowded_buckets_are_found_whole(spark):
    """Buckets of one key alone stay out; a large one is dealt over several places."""
    draw = np.random.default_rng(3)
    held = [(int(k), [int(b) << 16 for b in draw.integers(0, 1 << 46, 3)] + [(int(k) % 400) << 40, 5 << 50])
            for k in draw.integers(-1 << 62, 1 << 62, 600)]
    rows = spark.createDataFrame(held + held[:50], "key long, buckets array<long>").repartition(3)

    def hashed(batches):
        for batch in batches:
            yield np.repeat(batch.column(0).to_numpy(), 5), batch.column(1).flatten().to_numpy()

    found = matching.crowded_buckets(rows, hashed, 7 * matching.DEALT_ENTRIES)
    by_bucket = {}
    for key, buckets in held:
        for bucket in buckets:
            by_bucket.setdefault(bucket >> 16, set()).add(key)
    expected = {(b, k) for b, keys in by_bucket.items() if len(keys) > 1 for k in keys}
    assert {(r["bucket"], r["key"]) for r in found.collect()} == expected and len(expected) > 1000


def test_common_weights_equal_brute_force():
    draw = np.random.default_rng(4)
    weight = draw.random(3000).astype(np.float32)
    sets = [np.unique(np.append(draw.integers(0, 3000, 90), np.arange(20))).astype(np.uint64) for _ in range(60)]
    left, right = np.arange(25), np.arange(25, 60)
    got = matching.common_weights([(x, weight[x.astype(int)]) for x in sets], left, right)
    expected = [[weight[np.intersect1d(sets[i], sets[j]).astype(int)].sum() for j in right] for i in left]
    assert np.allclose(got, expected, atol=1e-4)


@needs_tokenizers
def test_packed_ids_equal_the_tokenizer_library():
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    encoder, library = packing.TextEncoder(definition), Tokenizer.from_str(definition)
    draw = random.Random(7)
    signs = ["", " ", "  ", "\n", "\t ", "'s", "'", "é", "ß", "你好", "\u00a0", "🙂", "1", "42", "—", "<|endoftext|>", "\x00"]
    texts = [t or "" for t in ODD] + ["".join(draw.choice(signs) + draw.choice(words(i, 9)) for _ in range(30)) for i in range(300)]
    for text in texts:
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == want


def test_a_benchmark_item_repeated_thousands_of_times_is_found(spark):
    item = words(11, 36)
    long = " ".join(item * 5000)
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    got = decontamination.benchmark_overlaps(documents(spark, [long, "nothing of it"]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["matched_words"]) for r in got] == [(0, 1, 36)]


def test_overlaps_equal_brute_force(spark):
    draw = random.Random(5)
    items = [words(50 + i, draw.choice([3, 9, 13, 20, 40])) for i in range(12)]
    texts = []
    for i in range(60):
        body, item = words(900 + i, 60), list(draw.choice(items))
        for _ in range(draw.randrange(5)):
            item[draw.randrange(len(item))] = "changed"
        start, end = sorted(draw.sample(range(len(item) + 1), 2))
        texts.append(" ".join(body[:30] + (item[start:end] if i % 3 else item) + body[30:]))

    def share_passage(text: list[str], item: list[str]) -> bool:
        n = min(13, len(item))
        return any(sum(a != b for a, b in zip(text[i:i + n], item[j:j + n])) <= n * 2 // 13
                   for i in range(len(text) - n + 1) for j in range(len(item) - n + 1))

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items) if share_passage(t.split(), item)}
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()}
    assert got == want and len(want) > 10


@needs_tokenizers
def test_pipeline_keeps_clean_documents_and_drops_the_rest(spark, tmp_path):
    import corpus_pipeline
    texts = [" ".join(words(i, 80)) for i in range(30)]
    item = words(77, 30)
    rows = texts + [texts[0], " ".join(texts[1].split()[:79] + ["other"]), "12 34", " ".join(words(99, 40) + item), None]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r["doc_id"] for r in packed} == set(range(30))
    documents(spark, rows).limit(0).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "none" / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path / "none")).count() == 0
