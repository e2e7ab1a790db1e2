"""Model inputs: each column read from itself, statistics from training rows,
named slots, and missing values that never stop scoring."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from stargaze.functions.text import word_count
from stargaze.operators import correlation, features, modeling
from stargaze.operators.cleaning import drop_missing, select_model_inputs
from stargaze.plans.models import labelled_split


def test_vote_columns_are_read_from_themselves(spark, small_dir):
    df = spark.read.parquet(f"{small_dir}/product_reviews.parquet")
    got = select_model_inputs(df).select("review_id", "helpful_votes", "total_votes").collect()
    want = drop_missing(df).select("review_id", F.col("helpful_votes").cast("double"), F.col("total_votes").cast("double")).collect()
    key = lambda r: (r[0], -1.0 if r[1] is None else r[1], -1.0 if r[2] is None else r[2])
    assert sorted(map(tuple, got), key=key) == sorted(map(tuple, want), key=key)
    assert any(r["helpful_votes"] != r["total_votes"] for r in got)


def test_category_order_comes_from_training_rows_only(spark, small_dir):
    train, test = labelled_split(spark.read.parquet(f"{small_dir}/product_reviews.parquet"))
    fitted = features.feature_pipeline().fit(train)
    indexer = [s for s in fitted.stages if hasattr(s, "labelsArray")][0]
    expected = features.category_frequencies(train).where("value IS NOT NULL").orderBy("column_name", "category_index")
    by_col = {}
    for r in expected.collect():
        by_col.setdefault(r["column_name"], []).append(r["value"])
    assert [[v.removeprefix(features.CATEGORY_MARK) for v in x] for x in indexer.labelsArray] == [by_col[c] for c in ("product_category", "vine", "verified_purchase")]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_slot_correlations_match_numpy(spark, request, folder):
    tables_dir = request.getfixturevalue(folder)
    usable = drop_missing(spark.read.parquet(f"{tables_dir}/product_reviews.parquet"))
    slots = correlation.category_slots(usable)
    numeric = {"total_votes": F.coalesce(F.col("total_votes"), F.lit(0)), "word_count": word_count("review_body")}
    got = correlation.slot_correlation_matrix(usable, slots, numeric).collect()
    names = [n for _, _, n in slots] + list(numeric)
    assert [r["slot_a"] for r in got if r["pos_b"] == 0] == names
    local = usable.select("product_category", "vine", "verified_purchase", "total_votes", "review_body").collect()
    cols = []
    for c, v, _ in slots:
        cols.append([1.0 if (r[c] is None if v is None else r[c] == v) else 0.0 for r in local])
    cols.append([float(r["total_votes"] or 0) for r in local])
    cols.append([float(len(r["review_body"].split(" "))) for r in local])
    m = np.array(cols)
    for r in got:
        a, b = m[r["pos_a"]], m[r["pos_b"]]
        if a.std() == 0 or b.std() == 0:
            assert r["corr"] is None
        else:
            assert r["corr"] == pytest.approx(float(np.corrcoef(a, b)[0, 1]), abs=1e-9)


def test_scoring_survives_missing_inputs(spark, small_dir):
    train, _ = labelled_split(spark.read.parquet(f"{small_dir}/product_reviews.parquet"))
    model = modeling.fit_model(train, modeling.Candidate(0.4, 0.0))
    # Made-up rows with missing votes, categories and text, and an unseen category.
    odd = spark.createDataFrame(
        [("X1", None, None, None, None, "", 5), ("X2", 3, "Hats", "y", None, "日本語のみ", 1), ("X3", 0, None, "N", "N", None, 4)],
        "review_id string, total_votes int, product_category string, vine string, verified_purchase string, "
        "review_body string, star_rating int",
    )
    rows = modeling.score(model, odd, ["review_id"]).collect()
    assert len(rows) == 3 and all(0.0 <= r["probability"] <= 1.0 and not math.isnan(r["raw_margin"]) for r in rows)
