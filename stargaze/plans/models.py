"""Model jobs: train, cross-validate, tune, save, reload and score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label
from stargaze.operators import cleaning, history, metrics, modeling, sampling
from stargaze.plans.reports import landed_reviews
from stargaze.sources.zones import Zones, session_workspace

MODEL_NAME = "review_logistic_regression"


def labelled_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Usable reviews with their label, split about 70/30 by review_id hash."""
    usable = cleaning.drop_missing(df).withColumn("label", binary_label("star_rating"))
    return sampling.train_test(usable)


def _split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return labelled_split(landed_reviews(spark, tables_dir))


def train_and_evaluate(spark: SparkSession, df: DataFrame, zones: Zones, parallelism: int = 4) -> dict:
    """Fit the default classifier on training rows and evaluate it.

    Cross-validates on the training rows (3 folds, statistics fitted per
    fold), fits on all training rows, scores the test rows, and writes two
    outputs: the feature table of the training and test rows to the trusted
    zone, and a one-row evaluation report (mean fold AUC, test confusion
    counts, accuracy, precision, recall, F1 and AUC) beside the models.
    Returns the model, the scored test rows and the report.
    """
    train, test = labelled_split(df)
    folds, model = modeling.validate_and_fit(train, parallelism=parallelism)
    keep = ["review_id", "source_file", "label"]
    scored = modeling.score(model, test, keep)
    table = model.transform(train.unionByName(test.withColumn("fold", F.lit(None).cast("int")), allowMissingColumns=True))
    table.drop("rawPrediction", "probability", "prediction").write.mode("errorifexists").parquet(
        zones.trusted_table("product_reviews")
    )
    evaluated = scored.withColumn("split", F.lit("test")).withColumn("candidate_id", F.lit(0))
    report = (
        metrics.classification_metrics(evaluated)
        .join(metrics.area_under_roc(evaluated).select("candidate_id", "split", "auc"), ["candidate_id", "split"])
        .withColumn("mean_cv_auc", F.lit(folds.agg(F.avg("auc")).first()[0]).cast("double"))
        .drop("candidate_id")
    )
    report_path = f"{zones.models}/{MODEL_NAME}_evaluation"
    report.write.mode("overwrite").parquet(report_path)
    return {
        "model": model,
        "scored": scored,
        "fold_auc": folds,
        "report": spark.read.parquet(report_path),
        "confusion": metrics.confusion_matrix(evaluated),
    }


def train_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored test rows of the default classifier fitted on training rows."""
    result = train_and_evaluate(spark, landed_reviews(spark, tables_dir), session_workspace(spark, "train"))
    return result["scored"].select("review_id", "label", "probability", "prediction")


def cross_validate_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-fold and mean AUC of the unpenalised classifier on the training rows."""
    train, _ = _split(spark, tables_dir)
    folds = modeling.cross_validate(train, [modeling.Candidate()]).select("fold", "rows", "auc")
    overall = folds.agg(F.lit(None).cast("int").alias("fold"), F.sum("rows").alias("rows"), F.avg("auc").alias("auc"))
    return folds.unionByName(overall)


def tune_review_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid search by 3-fold AUC, refit and save the winner, report test AUC."""
    train, test = _split(spark, tables_dir)
    result = modeling.tune(train, test)
    zones = session_workspace(spark, "tune")
    modeling.save_model(result.model, zones.model(MODEL_NAME))
    # The full report, with training AUC beside test AUC, is kept with the model.
    result.report.write.mode("overwrite").parquet(f"{zones.models}/{MODEL_NAME}_tuning")
    return result.report.select("reg_param", "elastic_net_param", "mean_cv_auc", "is_best", "test_auc")


def save_and_reload_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of the test rows from the fitted model and from its saved copy."""
    train, test = _split(spark, tables_dir)
    model = modeling.fit_model(train)
    path = session_workspace(spark, "models").model(MODEL_NAME)
    modeling.save_model(model, path)
    loaded = modeling.load_model(path)
    first = modeling.score(model, test, test.columns).withColumnsRenamed(
        {"probability": "probability_saved", "prediction": "prediction_saved"}
    ).drop("raw_margin")
    both = modeling.score(loaded, first, ["review_id", "label", "probability_saved", "prediction_saved"])
    return both.select(
        "review_id",
        "label",
        "probability_saved",
        F.col("probability").alias("probability_loaded"),
        "prediction_saved",
        F.col("prediction").alias("prediction_loaded"),
    )


def model_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weight of every named feature slot of the default classifier."""
    train, _ = _split(spark, tables_dir)
    return modeling.coefficients(modeling.fit_model(train), train)


def model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective parameters of the default classifier fitted on the training rows."""
    train, _ = _split(spark, tables_dir)
    return modeling.model_params(modeling.fit_model(train))


def fit_penalised_logistic(
    spark: SparkSession, tables_dir: str, reg_param: float = 0.4, elastic_net_param: float = 0.0
) -> DataFrame:
    """Weights of a ridge (mixing 0) or lasso (mixing 1) fit run to convergence.

    ``converged`` is false if the fit stopped at its limit of iterations.
    """
    train, _ = _split(spark, tables_dir)
    candidate = modeling.Candidate(reg_param, elastic_net_param, max_iter=1000)
    model = modeling.fit_model(train, candidate)
    summary = model.stages[-1].summary
    return modeling.coefficients(model, train).select(
        "*",
        F.lit(reg_param).alias("reg_param"),
        F.lit(elastic_net_param).alias("elastic_net_param"),
        F.lit(summary.totalIterations).alias("iterations"),
        F.lit(summary.totalIterations < candidate.max_iter).alias("converged"),
    )


def forward_test_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing year: AUC on its new reviews after training on all earlier years."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    return modeling.forward_test(usable.withColumn("label", binary_label("star_rating")))


def compare_feature_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What text, metadata and rating history each add to the classifier's test AUC."""
    landed = landed_reviews(spark, tables_dir)
    train, test = labelled_split(landed)
    counted = modeling.counted_inputs(train.drop("fold").unionByName(test), "review_id", "split")
    known = history.rating_history(landed).drop("landed_at")
    numbers = [c for c in known.columns if c != "review_id"]
    reviews = counted.join(known, "review_id", "left").withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in numbers})
    both = modeling.METADATA + modeling.TEXT
    sets = {"text": modeling.TEXT, "metadata": modeling.METADATA, "text+metadata": both, "text+metadata+history": both + numbers}
    compared = modeling.compare_feature_sets(reviews.drop("review_id"), sets)
    default = compared.where("feature_set = 'text+metadata'").first()["test_auc"]
    return compared.withColumn("gain", F.col("test_auc") - F.lit(default).cast("double"))


def score_test_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Margin, probability and prediction of each test row."""
    train, test = _split(spark, tables_dir)
    model = modeling.fit_model(train)
    return modeling.score(model, test, ["review_id", "label"])


def score_with_saved_model(model_path: str, reviews: DataFrame) -> DataFrame:
    """Score the usable rows of a landed or cleaned review table with a saved model.

    The saved pipeline derives every model input from the review columns, so
    no feature step is needed here. Columns: review_id, source_file,
    raw_margin, probability, prediction.
    """
    model = modeling.load_model(model_path)
    return modeling.score(model, cleaning.drop_missing(reviews), ["review_id", "source_file"])


def batch_score_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the saved model with its feature stages and score every usable review."""
    df = landed_reviews(spark, tables_dir)
    train, _ = labelled_split(df)
    path = session_workspace(spark, "models").model(MODEL_NAME)
    modeling.save_model(modeling.fit_model(train), path)
    return score_with_saved_model(path, cleaning.clean_reviews(df))


def end_to_end(spark: SparkSession, landing_path: str, zones: Zones, parallelism: int = 4) -> DataFrame:
    """Landing table to cleaned zone, trusted features and a tuned, saved model.

    Every location is an argument. Returns the tuning report with the
    winner's labelled training and test AUC.
    """
    from stargaze.plans.cleaning import clean_table
    from stargaze.plans.features import featurize

    cleaned_path = zones.cleaned_table("product_reviews")
    clean_table(spark, landing_path, cleaned_path)
    cleaned = spark.read.parquet(cleaned_path)
    featurize(spark, cleaned, zones.trusted_table("product_reviews"))
    train, test = labelled_split(cleaned)
    result = modeling.tune(train, test, parallelism=parallelism)
    model_path = zones.model(MODEL_NAME)
    modeling.save_model(result.model, model_path)
    return result.report.withColumn("model_path", F.lit(model_path))


def end_to_end_review_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the whole review job from the landed table into fresh zones."""
    zones = session_workspace(spark, "end-to-end")
    return end_to_end(spark, f"{tables_dir.rstrip('/')}/product_reviews.parquet", zones)
