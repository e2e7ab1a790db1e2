"""Calibration curves against brute force, and what they promise."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from stargaze.operators import calibration
from stargaze.plans import evaluation
from tests.conftest import assert_same_rows

SCHEMA = "candidate_id int, review_id string, label double, probability double"


def levels(rows: list[tuple[float, float]]) -> dict[float, float]:
    """Level of every distinct probability: the largest mean from any lower start to the least end above."""
    counts = defaultdict(lambda: [0, 0])
    for probability, label in rows:
        counts[probability][0] += 1
        counts[probability][1] += label == 1.0
    points = sorted(counts)
    before = [(0, 0)]
    for p in points:
        before.append((before[-1][0] + counts[p][0], before[-1][1] + counts[p][1]))
    mean = lambda a, b: (before[b][1] - before[a][1]) / (before[b][0] - before[a][0])
    n = len(points)
    found, lowest = {}, [[0.0] * n for _ in range(n)]
    for a in range(n):  # the least mean of points a to any end at or above k
        least = float("inf")
        for k in reversed(range(a, n)):
            least = min(least, mean(a, k + 1))
            lowest[a][k] = least
    for k, p in enumerate(points):
        found[p] = max(lowest[a][k] for a in range(k + 1))
    return found


def applied(curve: dict[float, float], probability: float) -> float | None:
    points = sorted(curve)
    if not points:
        return None
    at = bisect.bisect_right(points, probability)
    if at == 0:
        return curve[points[0]]
    low = points[at - 1]
    if at == len(points) or low == probability:
        return curve[low]
    high = points[at]
    return curve[low] + (curve[high] - curve[low]) * (probability - low) / (high - low)


def expected(rows: list[tuple], validation: list[tuple]) -> list[tuple]:
    learned = defaultdict(list)
    for candidate, _, label, probability in validation:
        learned[candidate].append((probability, label))
    curves = {candidate: levels(known) for candidate, known in learned.items()}
    return [(*row, applied(curves.get(row[0], {}), row[3])) for row in rows]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_candidates_match_brute_force(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    scored = spark.read.parquet(f"{tables_dir}/scored_reviews.parquet")
    rows = lambda split: [tuple(r) for r in scored.where(f"split = '{split}'").select(*[c.split()[0] for c in SCHEMA.split(", ")]).collect()]
    assert_same_rows(evaluation.calibrate_candidates(spark, tables_dir), expected(rows("test"), rows("validation")))


def test_pools_cross_slices_and_odd_curves(spark):
    falling = [(1, "v", float(k < 300), k / 600) for k in range(600)]  # one pool over all slices
    flat = [(2, "v", float(k % 3 == 0), 0.5) for k in range(9)]
    rising = [(3, "v", float(k % 10 < k // 30), k / 300) for k in range(300)]
    test = [(c, f"t{k}", 0.0, k / 20) for c in (1, 2, 3, 4) for k in range(21)] * 2
    curves = calibration.calibration_curves(spark.createDataFrame(falling + flat + rising, SCHEMA).repartition(7))
    result = calibration.calibrate(spark.createDataFrame(test, SCHEMA), curves)
    assert_same_rows(result, expected(test, falling + flat + rising))
    nothing = spark.createDataFrame([], SCHEMA)
    assert calibration.calibration_curves(nothing).count() == 0
    assert {r["calibrated"] for r in calibration.calibrate(spark.createDataFrame(test, SCHEMA), curves.limit(0)).collect()} == {None}
