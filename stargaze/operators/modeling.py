"""Training, tuning, scoring and persisting the review classifier.

The classifier is MLlib's binary ``LogisticRegression`` at the end of the
feature pipeline, so one ``PipelineModel`` holds every fitted statistic
and is saved, reloaded and applied as a unit. Tuning fits the feature
stages once per fold on that fold's training rows (never on held-out rows),
then fits every candidate's classifier on the cached fold features, a few
at a time. Fold and test AUCs use the exact, distributed AUC operator.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.functions.dates import utc_day
from stargaze.operators import features as feat
from stargaze.operators.metrics import area_under_roc
from stargaze.schema import CATEGORY_COLUMNS
from stargaze.sources.storage import stored

# The penalty grid searched by tuning: strength (outer) by mixing (inner).
GRID = [(reg, mix) for reg in (0.2, 0.4, 0.6, 0.8) for mix in (0.0, 1.0)]


@dataclass(frozen=True)
class Candidate:
    """One classifier setting; 0 for both penalties is the unpenalised fit."""

    reg_param: float = 0.0
    elastic_net_param: float = 0.0
    max_iter: int = 100
    tol: float = 1e-6
    threshold: float = 0.5


def logistic(c: Candidate = Candidate()) -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol="label",
        regParam=c.reg_param,
        elasticNetParam=c.elastic_net_param,
        maxIter=c.max_iter,
        tol=c.tol,
        threshold=c.threshold,
    )


@dataclass(frozen=True)
class Fitting:
    """How the work of a fit is laid out; results differ in their last digits at most.

    Each optimiser iteration is one aggregation over the cached training rows.
    These are written as a table first, so that Spark cuts them into tasks by
    their size; ``partitions`` merges them into fewer. ``depth`` is the
    depth of the tree that adds up the partitions' gradients: 3 relieves the
    driver where there are thousands.
    """

    partitions: int | None = None
    depth: int = 2


def _cached(df: DataFrame, fitting: Fitting) -> DataFrame:
    """Training rows in memory; a lost executor's share is read again, not computed again."""
    table = stored(df, "training-rows")
    sized = table.coalesce(fitting.partitions) if fitting.partitions else table
    return sized.persist(StorageLevel.MEMORY_AND_DISK)


def _vectors(prepared: DataFrame, *keep: str) -> DataFrame:
    """Feature vectors and the columns ``keep`` in memory, without the names of the vectors' slots.

    Those names are metadata of the column, which every task of every
    optimiser iteration would receive and read: thousands of names, many times.
    """
    unnamed = F.col("features").alias("features", metadata={})
    return prepared.select(unnamed, *keep).persist(StorageLevel.MEMORY_AND_DISK)


def counted_inputs(df: DataFrame, *more: str) -> DataFrame:
    """Inputs of the learned stages with label and ``more``, cached apart from ``df``."""
    return feat.counted_inputs(df, "label", *more)


def fit_model(train: DataFrame, c: Candidate = Candidate(), fitting: Fitting = Fitting()) -> PipelineModel:
    """Fit features and classifier on the training rows only.

    The feature stages are fitted first; the classifier then iterates over
    cached feature rows. Returns one ``PipelineModel`` with every feature
    stage followed by the classifier.
    """
    counted = _cached(counted_inputs(train), fitting)
    try:
        return _with_text_stages(_fit_counted(counted, c, fitting))
    finally:
        counted.unpersist()


def _fit_counted(counted: DataFrame, c: Candidate, fitting: Fitting) -> PipelineModel:
    """Learned stages and classifier, for rows whose terms are counted."""
    features = Pipeline(stages=feat.learned_stages()).fit(counted)
    x = _vectors(features.transform(counted), "label")
    try:
        classifier = logistic(c).setAggregationDepth(fitting.depth).fit(x)
    finally:
        x.unpersist()
    return PipelineModel(stages=[*features.stages, classifier])


def _with_text_stages(model: PipelineModel) -> PipelineModel:
    """The same model for rows with text."""
    return PipelineModel(stages=[*feat.term_count_model().stages, *model.stages])


def score(model: PipelineModel, df: DataFrame, keep: list[str], threshold: float = 0.5) -> DataFrame:
    """Score rows: raw_margin (class-1 log-odds), probability and prediction.

    The probability is the logistic of the margin and the prediction is 1.0
    when the probability exceeds ``threshold``.
    """
    out = model.transform(df)
    margin = vector_to_array(F.col("rawPrediction"))[1]
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))
    return out.select(
        *keep,
        margin.alias("raw_margin"),
        prob.alias("probability"),
        F.when(prob > threshold, F.lit(1.0)).otherwise(F.lit(0.0)).alias("prediction"),
    )


def save_model(model: PipelineModel, path: str) -> None:
    """Save features and classifier together, replacing an earlier save."""
    model.write().overwrite().save(path)


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def slot_names(model: PipelineModel, sample: DataFrame) -> list[str]:
    """Names of the assembled feature slots, from the vector's attribute metadata."""
    # transform is lazy: only the output schema (with its metadata) is built here.
    meta = model.transform(sample).schema["features"].metadata.get("ml_attr", {})
    size = meta.get("num_attrs", 0)
    names = [f"slot_{i}" for i in range(size)]
    for group in meta.get("attrs", {}).values():
        for a in group:
            names[a["idx"]] = a.get("name", names[a["idx"]]).replace(f"Vector_{feat.CATEGORY_MARK}", "Vector_", 1)
    return names


def coefficients(model: PipelineModel, sample: DataFrame) -> DataFrame:
    """Intercept and weights as rows (slot, name, weight); the intercept has slot NULL.

    The weight vector has one entry per feature slot: model-sized.
    """
    spark = sample.sparkSession
    lr = model.stages[-1]
    names = slot_names(model, sample)
    weights = lr.coefficients.toArray().tolist()
    if len(names) != len(weights):
        raise ValueError(f"{len(names)} slot names for {len(weights)} weights: the model was fitted on other features")
    rows = [(None, "intercept", float(lr.intercept))] + [(i, names[i], float(w)) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "slot int, name string, weight double")


def model_params(model: PipelineModel) -> DataFrame:
    """Effective parameters of the fitted classifier as (param, value) rows."""
    from pyspark.sql import SparkSession

    classifier = model.stages[-1]
    rows = sorted((p.name, str(v)) for p, v in classifier.extractParamMap().items())
    return SparkSession.active().createDataFrame(rows, "param string, value string")


def _fold_scores(features: DataFrame, models: list, fold: int, keep: list[str]) -> DataFrame:
    """Margins of all models from one pass over the rows; candidate_id is the model's index."""
    scored, margins = features, []
    for cid, lr_model in enumerate(models):
        raw = f"_raw_{cid}"
        scored = lr_model.transform(scored, {lr_model.rawPredictionCol: raw}).drop("probability", "prediction")
        margins.append(vector_to_array(F.col(raw))[1])
    return scored.select(*keep, F.lit(fold).alias("fold"), F.posexplode(F.array(*margins)).alias("candidate_id", "raw_margin"))


def cross_validate(
    train: DataFrame,
    candidates: list[Candidate],
    fold_col: str = "fold",
    parallelism: int = 4,
    fitting: Fitting = Fitting(),
) -> DataFrame:
    """Exact AUC per (candidate index, fold) with per-fold feature statistics.

    ``train`` carries each row's fold (1..k). For each fold the feature
    stages are fitted on the other folds, both parts are transformed once
    and cached, and every candidate is fitted and scored on them. Returns a
    small table: candidate_id (index into ``candidates``), fold, rows, auc.
    """
    counted = _cached(counted_inputs(train, fold_col), fitting)
    try:
        return _cross_validate_counted(counted, candidates, fold_col, parallelism, fitting)
    finally:
        counted.unpersist()


def validate_and_fit(
    train: DataFrame, c: Candidate = Candidate(), fold_col: str = "fold", parallelism: int = 4, fitting: Fitting = Fitting()
) -> tuple[DataFrame, PipelineModel]:
    """Fold AUCs of one candidate and its model fitted on all rows; terms are counted once for both."""
    counted = _cached(counted_inputs(train, fold_col), fitting)
    try:
        folds = _cross_validate_counted(counted, [c], fold_col, parallelism, fitting)
        return folds, _with_text_stages(_fit_counted(counted, c, fitting))
    finally:
        counted.unpersist()


def _cross_validate_counted(
    train: DataFrame, candidates: list[Candidate], fold_col: str, parallelism: int, fitting: Fitting
) -> DataFrame:
    spark = train.sparkSession
    folds = sorted(r[0] for r in train.select(fold_col).distinct().collect())
    results = []
    for f in folds:
        fit_part = train.where(F.col(fold_col) != f)
        held_out = train.where(F.col(fold_col) == f)
        features = Pipeline(stages=feat.learned_stages()).fit(fit_part)
        fit_x = _vectors(features.transform(fit_part), "label")
        held_x = _vectors(features.transform(held_out), "label")
        try:
            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                models = list(pool.map(lambda c: logistic(c).setAggregationDepth(fitting.depth).fit(fit_x), candidates))
            scored = _fold_scores(held_x, models, f, ["label"])
            auc = area_under_roc(scored, ["candidate_id", "fold"], "raw_margin", "label")
            rows = held_x.count()
            results += [(r["candidate_id"], r["fold"], rows, r["auc"]) for r in auc.collect()]
        finally:
            fit_x.unpersist()
            held_x.unpersist()
    return spark.createDataFrame(results, "candidate_id int, fold int, rows bigint, auc double")


#: Assembled inputs by what they come from.
TEXT = ["clean_review_features"]
METADATA = [*[c + feat.VECTOR_SUFFIX for c in CATEGORY_COLUMNS], "model_total_votes", "model_word_count"]


def compare_feature_sets(
    reviews: DataFrame, sets: dict[str, list[str]], parallelism: int = 2, fitting: Fitting = Fitting()
) -> DataFrame:
    """Test AUC of the classifier on each of several sets of features.

    ``reviews`` holds rows with ``split`` ('train' or 'test'), their label, the
    inputs of the learned stages and any further numbers without nulls that
    ``sets`` names. Statistics are fitted once, on the training rows, and every
    set gets a classifier without penalty. Returns feature_set, train_rows,
    test_rows and test_auc, which is NULL where either split lacks a label.
    """
    spark = reviews.sparkSession
    counted = _cached(reviews, fitting)
    cached = []
    try:
        rows = {(r["split"], r["label"]): r["count"] for r in counted.groupBy("split", "label").count().collect()}
        total = {split: sum(n for (s, _), n in rows.items() if s == split) for split in ("train", "test")}
        auc = {}
        if all(rows.get((split, label)) for split in total for label in (0.0, 1.0)):
            prepared = Pipeline(stages=feat.learned_stages()[:-1]).fit(counted.where("split = 'train'")).transform(counted)

            def scored(name: str) -> DataFrame:
                assembler = VectorAssembler(inputCols=sets[name], outputCol="features")
                x = _vectors(assembler.transform(prepared), "split", "label")
                cached.append(x)
                model = logistic().setAggregationDepth(fitting.depth).fit(x.where("split = 'train'"))
                margin = vector_to_array(F.col("rawPrediction"))[1]
                return model.transform(x.where("split = 'test'")).select(F.lit(name).alias("feature_set"), "label", margin.alias("raw_margin"))

            with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
                scores = reduce(DataFrame.unionByName, pool.map(scored, sets))
            auc = {r["feature_set"]: r["auc"] for r in area_under_roc(scores, ["feature_set"]).collect()}
    finally:
        for x in [*cached, counted]:
            x.unpersist()
    result = [(name, total["train"], total["test"], auc.get(name)) for name in sets]
    return spark.createDataFrame(result, "feature_set string, train_rows bigint, test_rows bigint, test_auc double")


def forward_test(reviews: DataFrame, c: Candidate = Candidate(), fitting: Fitting = Fitting()) -> DataFrame:
    """Test the classifier on the future, one landing year after the other.

    ``reviews`` are usable rows with their label. For every UTC landing year but
    the first, the model learns all statistics and weights from the rows of
    earlier years and scores the year's rows whose review had not landed
    before. One row per year with such rows: landing_year, train_rows,
    test_rows, positives and auc, which is NULL where training or test rows
    lack either label.
    """
    dated = reviews.withColumn("landing_year", F.year(utc_day("landed_at")))
    years = dated.groupBy("review_id").agg(F.min("landing_year").alias("first_year"), F.max("landing_year").alias("_last"))
    # Few reviews land again in another year, so this table is small beside the reviews.
    again = stored(years.where("first_year < _last").drop("_last"), "relanded-reviews")
    dated = dated.join(again, "review_id", "left")
    new = F.coalesce(F.col("first_year") == F.col("landing_year"), F.lit(True))
    counted = _cached(counted_inputs(dated.withColumn("new", new), "landing_year", "new"), fitting)
    try:
        counts = counted.groupBy("landing_year").agg(
            *[F.count_if(F.col("label") == v).alias(f"all_{int(v)}") for v in (0.0, 1.0)],
            *[F.count_if(F.col("new") & (F.col("label") == v)).alias(f"new_{int(v)}") for v in (0.0, 1.0)],
        )
        rows, scored, negatives, positives = [], [], 0, 0
        for year in sorted(counts.collect(), key=lambda r: r["landing_year"]):
            tested = year["new_0"] + year["new_1"]
            if negatives + positives and tested:
                rows.append((year["landing_year"], negatives + positives, tested, year["new_1"]))
                if negatives and positives and year["new_0"] and year["new_1"]:
                    model = _fit_counted(counted.where(F.col("landing_year") < year["landing_year"]), c, fitting)
                    test = counted.where((F.col("landing_year") == year["landing_year"]) & F.col("new"))
                    scored.append(score(model, test, ["landing_year", "label"]))
            negatives, positives = negatives + year["all_0"], positives + year["all_1"]
        schema = "landing_year int, train_rows bigint, test_rows bigint, positives bigint"
        report = reviews.sparkSession.createDataFrame(rows, schema)
        if not scored:
            return report.withColumn("auc", F.lit(None).cast("double"))
        auc = area_under_roc(reduce(DataFrame.unionByName, scored), ["landing_year"])
        return report.join(auc.select("landing_year", "auc"), "landing_year", "left")
    finally:
        counted.unpersist()


@dataclass
class TuningResult:
    model: PipelineModel
    best_index: int
    report: DataFrame
    fold_metrics: DataFrame


def tune(
    train: DataFrame,
    test: DataFrame,
    candidates: list[Candidate] | None = None,
    fold_col: str = "fold",
    parallelism: int = 4,
    fitting: Fitting = Fitting(),
) -> TuningResult:
    """Grid search by mean fold AUC, refit the winner on all training rows.

    The highest mean wins, the earlier candidate on ties. The report has one
    row per candidate: reg_param, elastic_net_param, mean_cv_auc, is_best,
    and the winner's train_auc and test_auc (same on every row).
    """
    spark = train.sparkSession
    candidates = list(candidates or [Candidate(r, m) for r, m in GRID])
    counted = _cached(counted_inputs(train, fold_col), fitting)
    try:
        folds = _cross_validate_counted(counted, candidates, fold_col, parallelism, fitting)
        by_candidate: dict[int, list[float]] = {}
        # Summed in fold order, so that equal folds give equal means.
        for r in sorted(folds.collect(), key=lambda r: r["fold"]):
            if r["auc"] is not None:
                by_candidate.setdefault(r["candidate_id"], []).append(r["auc"])
        means = {i: sum(aucs) / len(aucs) for i, aucs in by_candidate.items()}
        ordered = [(means.get(i), i) for i in range(len(candidates))]
        best = min(ordered, key=lambda t: (t[0] is None, -(t[0] or 0.0), t[1]))[1]
        learned = _fit_counted(counted, candidates[best], fitting)
        model = _with_text_stages(learned)
        both = score(learned, counted.withColumn("_part", F.lit("train")), ["label", "_part"]).unionByName(
            score(model, test.withColumn("_part", F.lit("test")), ["label", "_part"])
        )
        aucs = {r["_part"]: r["auc"] for r in area_under_roc(both, ["_part"], "raw_margin", "label").collect()}
    finally:
        counted.unpersist()
    rows = [
        (c.reg_param, c.elastic_net_param, means.get(i), i == best, aucs.get("train"), aucs.get("test"))
        for i, c in enumerate(candidates)
    ]
    report = spark.createDataFrame(
        rows,
        "reg_param double, elastic_net_param double, mean_cv_auc double, is_best boolean, train_auc double, test_auc double",
    )
    return TuningResult(model=model, best_index=best, report=report, fold_metrics=folds)
