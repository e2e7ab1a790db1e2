"""Profiles, quartiles, summaries and the TSV reader on small rows."""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from stargaze.operators import profiling, sampling
from stargaze.schema import LANDING_FIELDS
from stargaze.sources.landing import read_tsv


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (10, "c"), (None, "d")], "x int, t string")
    prof = {r["column_name"]: r for r in profiling.profile_table(df).collect()}
    x = prof["x"]
    assert (x["q1"], x["median"], x["q3"]) == (1.75, 2.5, 4.75)
    assert x["mean"] == 4.0 and x["stddev"] == pytest.approx(math.sqrt(50.0 / 3.0))
    assert (x["min"], x["max"], x["non_null"], x["missing"]) == (1.0, 10.0, 4, 1)
    assert prof["t"]["mean"] is None and prof["t"]["missing"] == 1
    assert {r["rows_with_nulls"] for r in prof.values()} == {2}
    assert [r["position"] for r in sorted(prof.values(), key=lambda r: r["position"])] == [1, 2]


def test_float_columns_have_statistics(spark):
    df = spark.createDataFrame([(0.5, 1), (1.5, None), (float("nan"), 3), (None, 4)], "x double, y int")
    prof = {r["column_name"]: r for r in profiling.profile_table(df).collect()}
    x = prof["x"]
    assert (x["mean"], x["min"], x["median"], x["max"], x["non_null"], x["missing"]) == (1.0, 0.5, 1.0, 1.5, 2, 2)
    assert x["is_float"] and x["rows_with_nulls"] == 3


def test_profile_of_an_empty_table(spark):
    prof = profiling.profile_table(spark.createDataFrame([], "x int, t string")).collect()
    assert {(r["column_name"], r["row_count"], r["missing"], r["mean"]) for r in prof} == {("x", 0, 0, None), ("t", 0, 0, None)}


def test_profile_per_file_sums_to_whole(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/product_reviews.parquet")
    whole = {r["column_name"]: r["non_null"] for r in profiling.profile_table(df).collect()}
    per_file = profiling.profile_table(df, group_cols=["source_file"])
    summed = {r["column_name"]: r["n"] for r in per_file.groupBy("column_name").agg(F.sum("non_null").alias("n")).collect()}
    assert summed == {k: v for k, v in whole.items() if k != "source_file"}


def test_sketch_quartiles_are_within_rank_error(spark):
    values = list(range(1, 20_001)) + [7] * 5000
    df = spark.createDataFrame([(v,) for v in values], "x bigint")
    row = profiling.approx_quartiles(df, ["x"]).first()
    ordered = sorted(values)
    n = len(values)
    for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        ranks = [i + 1 for i, v in enumerate(ordered) if v == row[name]]
        target = math.ceil(p * n)
        assert min(abs(r - target) for r in ranks) <= 0.001 * n
    assert (row["min"], row["max"], row["non_null"]) == (1, 20_000, n)


def test_missing_counts_and_min_max(spark):
    df = spark.createDataFrame([("b", 1.0), ("aa", float("nan")), (None, None)], "t string, x double")
    assert {r["column_name"]: r["missing"] for r in profiling.missing_counts(df).collect()} == {"t": 1, "x": 2}
    summary = {r["summary"]: r["t"] for r in profiling.min_max_summary(df, ["t"]).collect()}
    assert summary == {"count": "2", "min": "aa", "max": "b"}


def test_keyed_and_unkeyed_samples(spark):
    df = spark.range(2000).select(F.col("id").cast("string").alias("review_id"))
    a = sampling.sample_rows(df, 0.1, key="review_id")
    b = sampling.sample_rows(df.repartition(5), 0.1, key="review_id")
    assert sorted(r[0] for r in a.collect()) == sorted(r[0] for r in b.collect())
    assert 100 < sampling.sample_rows(df, 0.1).count() < 300
    first, second = sampling.split_rows(df, key="review_id")
    assert first.count() + second.count() == 2000


def test_tsv_reader_with_schema(spark):
    folder = tempfile.mkdtemp(prefix="tsv-")
    # Made-up delivery: a good line, a short line and a line with a stray quote.
    good = ["US", "1", "R1", "P1", "2", "T", "Apparel", "5", "0", "1", "N", "Y", "H", "B", "2015-08-29"]
    lines = ["\t".join(LANDING_FIELDS), "\t".join(good), "\t".join(good[:8]), "\t".join(good[:13] + ['"quoted', "2015-01-01"])]
    with open(os.path.join(folder, "a.tsv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = read_tsv(spark, folder).collect()
    assert len(rows) == 3
    assert rows[0]["star_rating"] == 5 and rows[1]["helpful_votes"] is None and rows[2]["review_body"] == '"quoted'


def test_profile_of_an_empty_table_lists_every_column(spark):
    df = spark.createDataFrame([], "x int, t string")
    rows = {r["column_name"]: r for r in profiling.profile_table(df).collect()}
    assert set(rows) == {"x", "t"}
    assert all(r["row_count"] == 0 and r["missing"] == 0 and r["mean"] is None for r in rows.values())


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_sketch_quartiles_rank_error_on_landed_reviews(spark, request, folder):
    from stargaze.schema import INTEGER_COLUMNS

    df = spark.read.parquet(f"{request.getfixturevalue(folder)}/product_reviews.parquet")
    got = {r["column_name"]: r for r in profiling.approx_quartiles(df, INTEGER_COLUMNS).collect()}
    for c in INTEGER_COLUMNS:
        values = sorted(r[0] for r in df.select(c).collect() if r[0] is not None)
        n = len(values)
        assert got[c]["non_null"] == n and got[c]["min"] == values[0] and got[c]["max"] == values[-1]
        for name, p in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[c][name]]
            assert ranks and min(abs(r - math.ceil(p * n)) for r in ranks) <= 0.001 * n


def test_whole_and_per_file_profiles_share_one_pass(spark):
    rows = [(1, 0.5, "a"), (None, float("nan"), "a"), (3, 2.5, "b"), (3, None, None)]
    df = spark.createDataFrame(rows, "x int, y double, source_file string")
    whole, files = profiling.profile_table_and_files(df)
    same = lambda a, b: sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert same(whole, profiling.profile_table(df))
    assert same(files, profiling.profile_table(df, ["source_file"]))
    assert {r["column_name"]: r["rows_with_nulls"] for r in whole.collect()} == {"x": 2, "y": 2, "source_file": 2}
    assert {(r["source_file"], r["rows_with_nulls"]) for r in files.collect()} == {("a", 1), ("b", 0), (None, 1)}
