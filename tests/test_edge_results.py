"""Results on rows at the edge of what the tables hold; all rows are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from stargaze import streaming
from stargaze.operators import correlation, features, metrics, modeling

REVIEW = (
    "review_id string, star_rating int, review_headline string, review_body string, total_votes int, helpful_votes int, "
    "product_category string, vine string, verified_purchase string, source_file string, landed_at timestamp, label double"
)


def reviews(spark, categories, source_file="f1"):
    day = dt.datetime(2015, 1, 1)
    rows = [
        (f"R{i}", 1 + i % 5, "head", "good fit" if i % 2 else "bad size", i, 0, c, "Y" if i % 3 else None, "N", source_file, day, float(i % 2))
        for i, c in enumerate(categories)
    ]
    return spark.createDataFrame(rows, REVIEW)


@pytest.mark.parametrize("rows", [[(3, 1), (3, 2), (3, 5)], [(3, 1)]])
def test_constant_columns_have_no_correlation(spark, rows):
    df = spark.createDataFrame(rows, "a int, b int")
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation.correlation_matrix(df, {"a": F.col("a"), "b": F.col("b")}).collect()}
    assert found["a", "b"] is None and found["b", "a"] is None and found["a", "a"] is None


def test_slots_of_equal_names_stay_apart(spark):
    df = reviews(spark, ["", "__unknown", None, "Shoes", "", "Shoes"])
    slots = correlation.category_slots(df, ["product_category"])
    found = correlation.slot_correlation_matrix(df, slots, {"total_votes": F.col("total_votes")}).collect()
    assert len(slots) == 4 and len(found) == 25
    is_shoes = F.coalesce((F.col("product_category") == "Shoes").cast("int"), F.lit(0))
    expected = df.select(F.corr(is_shoes, "total_votes")).first()[0]
    shoes = [v for _, v, _ in slots].index("Shoes")
    assert next(r["corr"] for r in found if (r["pos_a"], r["pos_b"]) == (shoes, 4)) == pytest.approx(expected)


def test_empty_category_gets_a_slot_of_its_own(spark):
    df = reviews(spark, ["", "__unknown", None, "Shoes"] * 6)
    model = modeling.fit_model(df, modeling.Candidate(max_iter=3))
    names = modeling.slot_names(model, df)
    assert sum(n.startswith("product_categoryVector_") for n in names) == 4
    width = features.feature_pipeline().fit(df).transform(df).select("product_categoryVector").first()[0].size
    assert width == 4


def test_fitting_keeps_the_callers_cache(spark):
    df = reviews(spark, ["Shoes", "Watches"] * 6).cache()
    try:
        df.count()
        modeling.fit_model(df, modeling.Candidate(max_iter=2))
        assert df.storageLevel.useMemory
    finally:
        df.unpersist()


def test_thresholds_with_ties_and_missing_classes(spark):
    rows = [
        # Thresholds 0.2 and 0.6 both give F1 2/3 for candidate 1: the larger wins.
        (1, "validation", 0.9, 1.0), (1, "validation", 0.6, 0.0), (1, "validation", 0.6, 0.0),
        (1, "validation", 0.2, 1.0), (1, "test", 0.7, 1.0), (1, "test", 0.3, 0.0),
        # All rows share one probability, so only zero predicts any positive; there are no test rows.
        (2, "validation", 0.4, 1.0), (2, "validation", 0.4, 0.0),
        (3, "validation", 0.4, 0.0),
    ]
    scored = spark.createDataFrame(rows, "candidate_id int, split string, probability double, label double")
    got = {r["candidate_id"]: tuple(r)[1:] for r in metrics.decision_thresholds(scored).collect()}
    assert got.keys() == {1, 2}
    assert got[1][0] == 0.6 and abs(got[1][1] - 2 / 3) < 1e-12 and got[1][2:] == (1.0, 1.0, 1.0, 1.0)
    assert got[2][0] == 0.0 and abs(got[2][1] - 2 / 3) < 1e-12 and got[2][2:] == (None,) * 4


def test_separated_scores_have_an_exact_binned_area(spark):
    rows = [(1, "test", float(i), float(i < 500)) for i in range(1000)]
    scored = spark.createDataFrame(rows, "candidate_id int, split string, raw_margin double, label double")
    assert metrics.area_under_roc_binned(scored, bins=8).first()["auc"] == 0.0
    inverted = scored.withColumn("raw_margin", -F.col("raw_margin"))
    assert metrics.area_under_roc_binned(inverted, bins=8).first()["auc"] == 1.0


def test_late_deliveries_count_in_daily_landings(spark, tmp_path):
    land, out, checkpoint = (str(tmp_path / name) for name in ("land", "out", "checkpoint"))
    first = reviews(spark, ["Shoes"] * 3)
    for days in (40, 0):  # the second delivery is registered forty days late
        first.withColumn("landed_at", F.col("landed_at") + F.make_dt_interval(F.lit(days))).coalesce(1).write.mode("append").parquet(land)
        stream = streaming.landing_stream(spark, land, first.schema)
        streaming.start_daily_landings_stream(stream, out, checkpoint).awaitTermination(120)
    assert [r["reviews"] for r in streaming.daily_landings_snapshot(spark, out).collect()] == [3, 3]
