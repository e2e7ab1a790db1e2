"""The classifier on the landed reviews: held-out quality, persistence, tuning."""

from __future__ import annotations

import math
import tempfile

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from stargaze.operators import metrics, modeling
from stargaze.plans.models import labelled_split


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    df = spark.read.parquet(f"{medium_dir}/product_reviews.parquet")
    train, test = labelled_split(df)
    return train.cache(), test.cache()


@pytest.fixture(scope="module")
def fitted(split):
    train, _ = split
    return modeling.fit_model(train)


def test_held_out_auc_and_score_laws(fitted, split):
    _, test = split
    scored = modeling.score(fitted, test, ["review_id", "label"])
    rows = scored.collect()
    for r in rows:
        m = r["raw_margin"]
        logistic = 1 / (1 + math.exp(-m)) if m >= 0 else math.exp(m) / (1 + math.exp(m))
        assert r["probability"] == pytest.approx(logistic, rel=1e-12, abs=1e-300)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    auc = metrics.area_under_roc(scored.withColumn("candidate_id", F.lit(0)).withColumn("split", F.lit("test"))).first()
    assert auc["auc"] >= 0.75


def test_save_and_reload_gives_identical_scores(spark, fitted, split):
    _, test = split
    path = tempfile.mkdtemp(prefix="model-") + "/m"
    modeling.save_model(fitted, path)
    modeling.save_model(fitted, path)
    loaded = modeling.load_model(path)
    a = {r["review_id"]: r["raw_margin"] for r in modeling.score(fitted, test, ["review_id"]).collect()}
    b = {r["review_id"]: r["raw_margin"] for r in modeling.score(loaded, test, ["review_id"]).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k], rel=1e-12) for k in a)


def test_saved_model_scores_usable_reviews_by_its_weights(spark, fitted, medium_dir):
    from stargaze.plans.models import score_with_saved_model

    path = tempfile.mkdtemp(prefix="model-") + "/m"
    modeling.save_model(fitted, path)
    reviews = spark.read.parquet(f"{medium_dir}/product_reviews.parquet")
    usable = reviews.where("star_rating IS NOT NULL AND review_body IS NOT NULL")
    scored = score_with_saved_model(path, reviews)
    assert scored.count() == usable.count()
    features = usable
    for stage in fitted.stages[:-1]:
        features = stage.transform(features)
    classifier = fitted.stages[-1]
    weights = classifier.coefficients.toArray()
    margin = {
        (r["review_id"], r["source_file"]): classifier.intercept + float(r["features"].toArray() @ weights)
        for r in features.select("review_id", "source_file", "features").collect()
    }
    for r in scored.collect():
        want = margin[r["review_id"], r["source_file"]]
        assert r["raw_margin"] == pytest.approx(want, rel=1e-9, abs=1e-9)
        assert r["prediction"] == float(want > 0)


def test_coefficients_name_every_slot(fitted, split):
    train, _ = split
    coef = modeling.coefficients(fitted, train).collect()
    names = [r["name"] for r in coef]
    assert names[0] == "intercept" and len(names) == len(set(names))
    assert any(n.startswith("product_categoryVector_") for n in names)
    assert any(n.endswith("___unknown") for n in names)


def test_cross_validation_covers_training_rows(split):
    train, _ = split
    folds = modeling.cross_validate(train, [modeling.Candidate()]).collect()
    assert sorted(r["fold"] for r in folds) == [1, 2, 3]
    assert sum(r["rows"] for r in folds) == train.count()
    assert all(r["auc"] >= 0.75 for r in folds)


def test_fits_get_vectors_without_slot_names(spark, small_dir, monkeypatch):
    """The names of thousands of slots would go to every task of every iteration."""
    given, fit = [], LogisticRegression.fit

    def recorded(self, rows, *params):
        given.append(rows.schema["features"].metadata)
        return fit(self, rows, *params)

    monkeypatch.setattr(LogisticRegression, "fit", recorded)
    train, _ = labelled_split(spark.read.parquet(f"{small_dir}/product_reviews.parquet"))
    _, model = modeling.validate_and_fit(train, modeling.Candidate(max_iter=2))
    assert given == [{}] * 4
    assert len(modeling.slot_names(model, train)) == model.stages[-1].numFeatures


def test_tuning_picks_the_best_mean_and_refits(split):
    train, test = split
    candidates = [modeling.Candidate(0.4, 0.0), modeling.Candidate(0.8, 1.0)]
    result = modeling.tune(train, test, candidates, parallelism=2)
    report = result.report.collect()
    best = [r for r in report if r["is_best"]]
    assert len(best) == 1
    assert best[0]["mean_cv_auc"] == max(r["mean_cv_auc"] for r in report if r["mean_cv_auc"] is not None)
    assert result.model.stages[-1].getRegParam() == candidates[result.best_index].reg_param
    assert 0.0 <= best[0]["test_auc"] <= 1.0 and 0.0 <= best[0]["train_auc"] <= 1.0


def test_end_to_end_run_fills_every_zone(spark, small_dir):
    from stargaze.plans.models import MODEL_NAME, end_to_end
    from stargaze.sources.zones import Zones

    zones = Zones(tempfile.mkdtemp(prefix="zones-"))
    report = end_to_end(spark, f"{small_dir}/product_reviews.parquet", zones, parallelism=4).collect()
    assert len(report) == 8 and sum(r["is_best"] for r in report) == 1
    cleaned = spark.read.parquet(zones.cleaned_table("product_reviews"))
    assert cleaned.where("star_rating IS NULL OR review_body IS NULL").count() == 0
    trusted = spark.read.parquet(zones.trusted_table("product_reviews"))
    assert {"features", "clean_review_words", "label"} <= set(trusted.columns)
    reloaded = modeling.load_model(zones.model(MODEL_NAME))
    assert modeling.score(reloaded, cleaned, ["review_id"]).count() == cleaned.count()


def test_train_and_evaluate_writes_its_report(spark, small_dir):
    from stargaze.plans.models import train_and_evaluate
    from stargaze.sources.zones import Zones

    zones = Zones(tempfile.mkdtemp(prefix="train-"))
    df = spark.read.parquet(f"{small_dir}/product_reviews.parquet")
    result = train_and_evaluate(spark, df, zones)
    report = result["report"].collect()
    assert len(report) == 1
    r = report[0]
    assert r["tp"] + r["fp"] + r["tn"] + r["fn"] == result["scored"].count()
    assert 0.0 <= r["auc"] <= 1.0 and 0.0 <= r["mean_cv_auc"] <= 1.0
    assert spark.read.parquet(zones.trusted_table("product_reviews")).count() > 0


def test_model_parameters_list_the_defaults(fitted):
    params = {r["param"]: r["value"] for r in modeling.model_params(fitted).collect()}
    assert params["regParam"] == "0.0" and params["elasticNetParam"] == "0.0"
    assert params["maxIter"] == "100" and params["threshold"] == "0.5" and params["fitIntercept"] == "True"


def test_forward_test_trains_on_earlier_years_only(spark, medium_dir):
    from stargaze.plans.models import forward_test_classifier
    from tests.conftest import duck

    expected = duck(medium_dir).execute("""
        WITH u AS (SELECT review_id, year(landed_at) AS y, star_rating >= 4 AS positive FROM product_reviews
                   WHERE star_rating IS NOT NULL AND review_body IS NOT NULL),
        years AS (SELECT DISTINCT y FROM u)
        SELECT y, (SELECT count(*) FROM u WHERE u.y < years.y) AS train, count(*) AS test,
               count(*) FILTER (WHERE positive)
        FROM years JOIN u AS t USING (y)
        WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.review_id = t.review_id AND u.y < years.y)
        GROUP BY y HAVING train > 0 ORDER BY y""").fetchall()
    got = sorted(forward_test_classifier(spark, medium_dir).collect())
    assert [tuple(r)[:4] for r in got] == expected
    assert all(r["auc"] >= 0.75 for r in got if min(r["train_rows"], r["test_rows"]) >= 1000)


def test_forward_test_without_both_labels_has_no_area(spark):
    row = lambda i, year, label: (f"r{i}", f"{year}-06-01 00:00:00", "good", "Shoes", "N", "Y", 1, label)
    rows = [row(1, 2014, 1.0), row(2, 2014, 1.0), row(1, 2015, 0.0), row(3, 2015, 1.0), row(3, 2016, 1.0)]
    df = spark.createDataFrame(rows, "review_id string, landed_at string, review_body string, product_category string, "
                               "vine string, verified_purchase string, total_votes int, label double")
    df = df.withColumn("landed_at", F.to_timestamp("landed_at"))
    assert [tuple(r) for r in modeling.forward_test(df).collect()] == [(2015, 2, 1, 1, None)]
