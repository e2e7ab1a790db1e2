"""Drift of landing files against a plain comparison with all earlier files."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stargaze.operators.drift import landing_drift

SCHEMA = "source_file string, landed_at timestamp, x int"


def plain(files: list[list]) -> list[tuple]:
    found, earlier = [], []
    for name, values in enumerate(files):
        own = [v for v in values if v is not None]
        if name:
            share = lambda side, x: sum(v <= x for v in side) / len(side)
            gap = max(abs(share(own, x) - share(earlier, x)) for x in own + earlier) if own and earlier else None
            found.append((f"f{name:02d}", len(own), len(earlier), gap))
        earlier += own
    return found


@pytest.mark.parametrize("count", [1, 2, 13, 16, 21])
def test_many_files(spark, count):
    random.seed(count)
    files = [[random.choice([None, *range(k % 5, 12 + k % 3)]) for _ in range(random.randint(1, 30))] for k in range(count)]
    files[count // 2] = [None, None]
    day = dt.datetime(2020, 1, 1)
    rows = [(f"f{k:02d}", day + dt.timedelta(days=k // 2), v) for k, values in enumerate(files) for v in values]
    random.shuffle(rows)
    drift = landing_drift(spark.createDataFrame(rows, SCHEMA), {"x": F.col("x")})
    found = sorted((r["source_file"], r["file_values"], r["earlier_values"], r["drift"]) for r in drift.collect())
    assert found == [pytest.approx(row) if row[3] is not None else row for row in plain(files)]


def test_no_files(spark):
    assert landing_drift(spark.createDataFrame([], SCHEMA), {"x": F.col("x")}).count() == 0
