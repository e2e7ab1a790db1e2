"""Hashing, IDF, category indexing and vector layout on small rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from stargaze.operators import features


def _docs(spark, bodies):
    return spark.createDataFrame(
        [(f"R{i}", "f", b, 0) for i, b in enumerate(bodies)], "review_id string, source_file string, review_body string, total_votes int"
    )


def test_hashed_buckets_match_known_values(spark):
    df = _docs(spark, ["a", "fit", "size", "great", "love"])
    rows = features.hashed_term_counts(df, ["review_id"]).orderBy("review_id").collect()
    assert [r["bucket"] for r in rows] == [611, 4988, 3448, 7918, 6256]


def test_term_counts_add_up_to_token_counts(spark):
    df = _docs(spark, ["love love it", "", "Great fit, great price"])
    rows = features.hashed_term_counts(df, ["review_id"]).collect()
    per_doc = {}
    for r in rows:
        per_doc[r["review_id"]] = per_doc.get(r["review_id"], 0) + r["term_count"]
    assert per_doc == {"R0": 3, "R2": 4}


def test_document_frequencies_follow_the_idf_rule(spark):
    # Ten made-up documents: 'common' in all, 'often' in six, 'rare' in two.
    bodies = ["common often rare"] * 2 + ["common often"] * 4 + ["common"] * 4
    df = _docs(spark, bodies)
    freq = {r["bucket"]: (r["doc_freq"], r["idf"]) for r in features.document_frequencies(df).collect()}
    terms = {r["review_id"]: r["bucket"] for r in features.hashed_term_counts(_docs(spark, ["common", "often", "rare"]), ["review_id"]).collect()}
    n = len(bodies)
    assert freq[terms["R0"]] == (10, pytest.approx(math.log((n + 1) / 11)))
    assert freq[terms["R1"]] == (6, pytest.approx(math.log((n + 1) / 7)))
    assert freq[terms["R2"]] == (2, 0.0)
    counted = features.term_count_model().transform(df)
    idf_model = features.idf_stage().fit(counted)
    weights = features.tf_idf_weights(counted, idf_model, ["review_id"]).collect()
    assert {r["bucket"] for r in weights} == {terms["R1"]}


def test_category_index_and_one_hot(spark):
    df = spark.createDataFrame(
        [("N",), ("Y",), (None,), ("Y",), ("N",), (" N",)], "vine string"
    ).withColumns({"product_category": F.lit("Apparel"), "verified_purchase": F.lit("Y"), "review_id": F.lit("R")})
    freq = features.category_frequencies(df, ["vine"]).orderBy("category_index").collect()
    assert [(r["value"], r["row_count"], r["category_index"]) for r in freq] == [
        ("N", 2, 0),
        ("Y", 2, 1),
        (" N", 1, 2),
        (None, 1, 3),
    ]
    indexer = features.category_stages()[0].fit(df)
    slots = features.one_hot_slots(indexer, df, ["vine"]).collect()
    assert [r["vine_slot"] for r in slots] == [0, 1, 3, 1, 0, 2]
    assert {r["vine_width"] for r in slots} == {4}
    assert {r["category_width"] for r in slots} == {2}


def test_assembled_layout(spark):
    df = spark.createDataFrame(
        [("R1", "f", "love it", 3, "Apparel", "N", "Y"), ("R2", "f", "love", None, "Shoes", None, "N")],
        "review_id string, source_file string, review_body string, total_votes int, product_category string, vine string, verified_purchase string",
    )
    fitted = features.feature_pipeline().fit(df)
    rows = features.assembled_slots(fitted, df, ["review_id"]).collect()
    widths = {r["width"] for r in rows}
    # category 2 + 1, vine 1 + 1, verified 2 + 1, votes, word count, 8,192 text slots
    assert widths == {3 + 2 + 3 + 2 + 8192}
    r1 = {r["slot"]: r["value"] for r in rows if r["review_id"] == "R1"}
    assert r1[0] == 1.0 and r1[3] == 1.0 and r1[6] == 1.0 and r1[8] == 3.0 and r1[9] == 2.0
    r2 = {r["slot"]: r["value"] for r in rows if r["review_id"] == "R2"}
    assert r2[1] == 1.0 and r2[4] == 1.0 and r2[5] == 1.0 and 8 not in r2 and r2[9] == 1.0


def test_trusted_features_hold_the_expected_values(spark, medium_dir):
    """Every slot of the stored vectors against SQL over the sampled reviews alone."""
    from stargaze.plans.cleaning import SAMPLE_REVIEWS_SQL
    from stargaze.plans.features import ASSEMBLE_FEATURE_VECTORS_SQL, featurize_reviews
    from tests.conftest import duck

    con = duck(medium_dir)
    con.execute(f"CREATE TABLE sampled AS SELECT * FROM product_reviews WHERE review_id IN (SELECT review_id FROM ({SAMPLE_REVIEWS_SQL}))")
    con.execute("CREATE OR REPLACE VIEW product_reviews AS SELECT * FROM sampled")
    want = {}
    for review, file, slot, value, width in con.execute(ASSEMBLE_FEATURE_VECTORS_SQL).fetchall():
        want.setdefault((review, file), {"width": width})[slot] = value
    usable = "star_rating IS NOT NULL AND review_body IS NOT NULL"
    rows = featurize_reviews(spark, medium_dir).collect()
    assert len(rows) == con.execute(f"SELECT count(*) FROM sampled WHERE {usable}").fetchone()[0] > 100
    ratings = con.execute(f"SELECT review_id, source_file, star_rating FROM sampled WHERE {usable}").fetchall()
    labels = {(review, file): float(rating >= 4) for review, file, rating in ratings}
    assert {(r["review_id"], r["source_file"]) for r in rows} == set(want)
    for r in rows:
        vector = r["features"].toArray()
        slots = want[r["review_id"], r["source_file"]]
        assert len(vector) == slots["width"] == r["width"]
        assert {int(i): vector[i] for i in vector.nonzero()[0]} == pytest.approx({k: v for k, v in slots.items() if k != "width"})
        assert r["label"] == labels[r["review_id"], r["source_file"]]
