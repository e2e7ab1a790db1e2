"""Hard negatives against brute force over all pairs of vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargaze.llm import hard_negatives
from tests.conftest import assert_same_rows


def mined(rows: list[tuple], is_anchor) -> list[tuple]:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) by comparing every pair."""
    found = []
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted(
            (-sum(a * b for a, b in zip(vector, other)), i, l) for i, l, other in rows if i != anchor
        )
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -p <= 100 * -r[0] <= 95 * -p]
            found += [(anchor, positive, k, i, -p, -n) for k, (n, i, _) in enumerate(fits[:3], 1)]
    return found


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_embeddings_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    rows = []
    for row in spark.read.parquet(f"{tables_dir}/embeddings.parquet").collect():
        vector = row["embedding"]
        if row["label"] is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            label = (row["label"] + 1) % 10 if row["vec_id"] % 7 == 0 else row["label"]
            rows.append((row["vec_id"], label, [math.floor(256 * x) for x in vector]))
    expected = mined(rows, lambda i: i % 50 == 0)
    assert expected
    assert_same_rows(hard_negatives.mine_embeddings(spark, tables_dir), expected)


def clustered(rows: int, seed: int = 3) -> list[tuple]:
    """Made-up vectors around six directions, with copies and zero vectors."""
    random = np.random.default_rng(seed)
    centres = random.normal(size=(6, 8)) * 40
    near = centres[random.integers(0, 6, rows)] + random.normal(size=(rows, 8)) * 6
    near[::17] = near[0]
    near[5::101] = 0
    return [(k, int(label), [int(x) for x in v]) for k, (v, label) in enumerate(zip(near, random.integers(0, 3, rows)))]


@pytest.mark.parametrize("clusters", [2, 6])
def test_lists_in_small_blocks_lose_nothing(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "BLOCK_REQUESTS", 7)
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 150)
    monkeypatch.setattr(hard_negatives, "SAMPLED_ROWS", 100)
    rows = clustered(600)
    frame = spark.createDataFrame(rows, "id bigint, label int, vector array<int>")
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 20 == 0, clusters=clusters)
    assert_same_rows(found, mined(rows, lambda i: i % 20 == 0))


def test_lists_are_left_early(spark, monkeypatch):
    """Anchors of tight clusters don't look at rows of other directions."""
    clusters = hard_negatives.Clusters(np.eye(2), np.array([0.1, 0.1]))
    bounds = clusters.bounds(np.array([[5.0, 0.0], [0.0, 5.0], [0.0, 0.0]]))
    assert bounds[0, 0] == pytest.approx(5, rel=1e-5) and bounds[0, 1] == pytest.approx(5 * math.sin(0.1), rel=1e-3)
    assert not bounds[2].any()


def test_odd_rows(spark):
    schema = "id bigint, label int, vector array<bigint>, anchor_id string, slot string, bound string"
    odd = [
        (None, 1, [1, 1]), (1, None, [1, 1]), (2, 1, None), (3, 1, [1, None]), (4, 1, []), (5, 1, [1, 2, 3]),
        (20, 1, [3, 4]), (20, 1, [3, 4]), (21, 1, [3, 4]), (22, 2, [2, 3]), (23, 2, [2, 3]), (24, 2, [3, 4]),
        (40, 3, [1 << 29, 1]), (41, 3, [1 << 29, 7]), (42, 4, [(1 << 29) - (1 << 26), 1]),
    ]
    frame = spark.createDataFrame([(*row, "x", "y", "z") for row in odd], schema)
    rows = list({row[0]: row for row in odd[6:]}.values())
    found = hard_negatives.mine_hard_negatives(frame, F.col("id") % 20 == 0)
    assert_same_rows(found, mined(rows, lambda i: i % 20 == 0))
    assert hard_negatives.mine_hard_negatives(frame.limit(0), F.col("id") > 0).count() == 0
    assert hard_negatives.mine_hard_negatives(frame, F.lit(False)).count() == 0
    zeros = [(k, k % 2, [0, 0]) for k in range(30)]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(zeros, "id int, label int, vector array<int>"), F.col("id") == 3)
    assert_same_rows(found, mined(zeros, lambda i: i == 3))
