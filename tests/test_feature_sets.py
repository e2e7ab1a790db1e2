"""Comparison of feature sets: exact row counts, plausible gains, missing labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from stargaze.operators import modeling
from stargaze.plans import models
from tests.conftest import duck


def test_every_set_is_tested_on_the_same_reviews(spark, medium_dir):
    rows = {r["feature_set"]: r for r in models.compare_feature_sets(spark, medium_dir).collect()}
    assert list(rows) == ["text", "metadata", "text+metadata", "text+metadata+history"]
    usable = duck(medium_dir).execute(
        "SELECT count(*) FROM product_reviews WHERE star_rating IS NOT NULL AND review_body IS NOT NULL"
    ).fetchone()[0]
    train, test = models.labelled_split(spark.read.parquet(f"{medium_dir}/product_reviews.parquet"))
    assert {(r["train_rows"], r["test_rows"]) for r in rows.values()} == {(train.count(), test.count())}
    assert train.count() + test.count() == usable
    assert all(0 <= r["test_auc"] <= 1 for r in rows.values())
    assert min(r["test_auc"] for name, r in rows.items() if "text" in name) >= 0.75
    assert rows["text+metadata"]["gain"] == 0 and rows["metadata"]["gain"] < 0


def test_missing_labels_give_no_area(spark, small_dir):
    train, test = models.labelled_split(spark.read.parquet(f"{small_dir}/product_reviews.parquet"))
    rows = modeling.counted_inputs(train.drop("fold").unionByName(test.where("label = 1.0")), "split")
    compared = modeling.compare_feature_sets(rows, {"text": modeling.TEXT}).first()
    assert compared["test_auc"] is None and compared["test_rows"] == test.where("label = 1.0").count()
    assert modeling.compare_feature_sets(rows.where(F.lit(False)), {"text": modeling.TEXT}).first()["train_rows"] == 0
