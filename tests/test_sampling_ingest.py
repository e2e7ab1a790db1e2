"""Repeatable splits, resumable ingest and upserts."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from stargaze.operators import sampling
from stargaze.operators.cleaning import drop_missing


def test_split_is_disjoint_complete_and_partition_free(spark, small_dir):
    df = drop_missing(spark.read.parquet(f"{small_dir}/product_reviews.parquet"))
    a = sampling.assign_split(df).select("review_id", "source_file", "split", "fold")
    b = sampling.assign_split(df.repartition(7, "review_date").orderBy(F.rand(3))).select(
        "review_id", "source_file", "split", "fold"
    )
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    train, test = sampling.train_test(df)
    assert train.count() + test.count() == df.count()
    assert train.join(test, "review_id", "left_semi").count() == 0
    per_key = a.groupBy("review_id").agg(F.countDistinct("split", F.coalesce("fold", F.lit(0))).alias("n"))
    assert per_key.where("n > 1").count() == 0
    assert {r[0] for r in train.select("fold").distinct().collect()} == {1, 2, 3}


def _delivery(spark, rows):
    schema = (
        "review_id string, star_rating int, review_headline string, review_body string, "
        "source_file string, landed_at timestamp, total_votes int"
    )
    return spark.createDataFrame(rows, schema)


def test_clean_table_refuses_to_overwrite(spark, small_dir):
    import pytest

    from stargaze.plans.cleaning import clean_table

    out = tempfile.mkdtemp(prefix="clean-") + "/cleaned.parquet"
    audit = clean_table(spark, f"{small_dir}/product_reviews.parquet", out)
    assert audit["after"]["missing_star_rating"] == 0 and audit["after"]["missing_review_body"] == 0
    assert audit["after"]["count_clean_review_body"] <= spark.read.parquet(out).count()
    with pytest.raises(Exception):
        clean_table(spark, f"{small_dir}/product_reviews.parquet", out)
