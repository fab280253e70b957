"""Fingerprint likeness against exact Jaccard similarity. All texts are made up for these tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from bizlens.llm import fingerprints as fp


def runs(text: str) -> set:
    words = text.split()
    return {tuple(words[i:i + fp.SHINGLE_WORDS]) for i in range(max(1, len(words) - fp.SHINGLE_WORDS + 1))}


def compared(spark, pairs: list[tuple]) -> list:
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    both = df.select("i", fp.fingerprint("a").alias("fa"), fp.fingerprint("b").alias("fb"))
    return [r["l"] for r in both.select("i", fp.likeness("fa", "fb").alias("l")).orderBy("i").collect()]


def test_likeness_follows_exact_similarity(spark):
    draw = random.Random(2)

    def words(n: int) -> list[str]:
        return [str(draw.randrange(10 ** 6)) for _ in range(n)]

    pairs = []
    for n in (1, 5, 9, 20, 60, 250, 2000):
        for share in (0, 0.5, 0.9, 1):
            for _ in range(12):
                a = words(n)
                pairs.append((" ".join(a), " ".join(a[:int(n * share)] + words(n - int(n * share)))))
    exact = [len(runs(a) & runs(b)) / len(runs(a) | runs(b)) for a, b in pairs]
    errors = [got - want for got, want in zip(compared(spark, pairs), exact)]
    assert max(map(abs, errors)) < 0.17
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 < 0.035
    assert abs(sum(errors) / len(errors)) < 0.01


def test_equal_empty_and_odd_texts(spark):
    text = "Zoë isn't  héré\n— 42 times! 你好"
    got = compared(spark, [(text, text), ("", None), (" \n", ""), ("", "one two three four five six"), ("x", "x"),
                           ("word " * 5000, "word " * 50), ("a b c d e f", "a\tb\nc d  e f ")])
    assert [got[i] for i in (0, 1, 2, 4, 5, 6)] == [1.0] * 6 and got[3] < 0.05


def test_extra_columns_stay_and_fingerprints_are_stable_text(spark):
    df = spark.createDataFrame([(1, "a b", 5), (1, "a b", 5)], "doc_id long, text string, x long")
    rows = fp.with_fingerprints(df).withColumn("fingerprint", fp.fingerprint_text("fingerprint")).collect()
    assert rows[0] == rows[1] and rows[0]["x"] == 5
    assert len(rows[0]["fingerprint"]) == fp.BINS * fp.BITS // 4
    assert fp.with_fingerprints(df.filter(F.lit(False))).count() == 0
