"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizlens.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<double>, label int, id string, vector string"


def frame(spark, rows: list[tuple]):
    """Vectors with extra columns whose names the operator uses inside."""
    return spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA)


def brute_force(rows: list[tuple], every: int, positives=5, negatives=10, low=30, high=90) -> set:
    fine = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = set()
    for anchor, v, label in fine:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, other == label) for i, w, other in fine if i != anchor)
        for minus, positive, _ in [s for s in scored if s[2]][:positives]:
            inside = [s for s in scored if not s[2] and low * -minus <= 100 * -s[0] <= high * -minus][:negatives]
            out |= {(anchor, positive, rank, s[1], -minus, -s[0]) for rank, s in enumerate(inside, 1)}
    return out


def mined(spark, rows: list[tuple], every: int, **options) -> list[tuple]:
    return [tuple(r) for r in hn.mine_hard_negatives(frame(spark, rows), F.col("vec_id") % every == 0, **options).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]


@pytest.mark.parametrize("block_bytes", [1 << 24, 2000])
def test_negatives_equal_brute_force(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(hn, "BLOCK_BYTES", block_bytes)
    draw = np.random.default_rng(4)
    data = draw.normal(size=(500, 6)) * 0.3 + draw.normal(size=6) * 0.3
    data[100:200] = data[100]
    rows = [(i, [float(x) for x in v], int(draw.integers(0, 4))) for i, v in enumerate(data)]
    rows += [(500, None, 1), (510, [math.nan] + [0.1] * 5, 1), (520, [None] + [0.1] * 5, 1), (530, [0.3] * 6, None),
             (540, [], 1), (550, [0.0] * 6, 2), (560, [0.5] * 3, 2), (570, [math.inf] * 6, 1), (580, [1e30] * 6, 1)]
    got = mined(spark, rows, 10)
    assert len(got) == len(set(got))
    # Vectors too long for 64-bit scores take no part.
    assert set(got) == brute_force([r for r in rows if r[0] != 580], 10)


def test_long_vectors_are_compared_exactly(spark):
    rows = [(i, [300_000.0 + i, 7.0 * i], i % 2) for i in range(40)]
    assert set(mined(spark, rows, 10, high=100)) == brute_force(rows, 10, high=100)


def test_repeated_rows_and_empty_tables(spark):
    rows = [(i, [1.0 + i / 50, 0.5], i % 3) for i in range(30)]
    assert set(mined(spark, rows + rows, 10)) == brute_force(rows, 10)
    assert len(mined(spark, rows + rows, 10)) == len(brute_force(rows, 10))
    assert mined(spark, rows[:1], 10) == []
    empty = frame(spark, rows).limit(0)
    assert hn.mine_hard_negatives(empty, F.col("vec_id") % 10 == 0).count() == 0
