"""Evaluation of scored reviews: confusion counts, ratios, AUC and ROC.

Every metric is computed for all groups at once (for example each
(candidate, split) pair of a tuning run) in a few aggregations. Counting is
by value, never by position, and ratios with a zero denominator are NULL.
Exact AUC and ROC use ``running_totals``, so a group holding most of the
rows is still spread over many tasks.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargaze.operators.ranking import join_on, running_totals
from stargaze.sources.storage import stored

GROUP = ["candidate_id", "split"]


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def confusion_counts(scored: DataFrame, group_cols=GROUP, label="label", prediction="prediction") -> DataFrame:
    """tp, fp, tn, fn and rows per group, counting (label, prediction) by value."""
    lab, pred = F.col(label), F.col(prediction)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("fn"),
    )


def confusion_matrix(scored: DataFrame, group_cols=GROUP, label="label", prediction="prediction") -> DataFrame:
    """Label-by-prediction counts: one row per group and label (0.0 and 1.0).

    Both label rows are present even when a label has no rows, and a
    prediction never made counts 0 rather than dropping a column.
    """
    counts = confusion_counts(scored, group_cols, label, prediction)
    rows = F.array(
        F.struct(F.lit(0.0).alias("label"), F.col("tn").alias("pred_0"), F.col("fp").alias("pred_1")),
        F.struct(F.lit(1.0).alias("label"), F.col("fn").alias("pred_0"), F.col("tp").alias("pred_1")),
    )
    return counts.select(*group_cols, F.explode(rows).alias("m")).select(*group_cols, "m.*")


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 of the positive class."""
    tp, fp, tn, fn = (F.col(c) for c in ("tp", "fp", "tn", "fn"))
    out = counts.withColumns(
        {
            "accuracy": _ratio(tp + tn, tp + fp + tn + fn),
            "precision": _ratio(tp, tp + fp),
            "recall": _ratio(tp, tp + fn),
        }
    )
    p, r = F.col("precision"), F.col("recall")
    return out.withColumn("f1", F.when((p + r) != 0, 2 * p * r / (p + r)))


def classification_metrics(scored: DataFrame, group_cols=GROUP, label="label", prediction="prediction") -> DataFrame:
    """Confusion counts with accuracy, precision, recall and F1 per group."""
    counts = confusion_counts(scored, group_cols, label, prediction)
    return with_ratios(counts).select(
        *group_cols, "tp", "fp", "tn", "fn", "accuracy", "precision", "recall", "f1"
    )


def label_prediction_fit(scored: DataFrame, group_cols=GROUP, label="label", prediction="prediction") -> DataFrame:
    """Maximum-likelihood logistic curve of prediction on label, per group.

    With one binary regressor the fit is closed-form: intercept ln(fp/tn)
    and slope ln(tp/fn) minus the intercept. NULL when a count is 0.
    """
    counts = confusion_counts(scored, group_cols, label, prediction)
    ok = (F.col("tn") > 0) & (F.col("fp") > 0) & (F.col("fn") > 0) & (F.col("tp") > 0)
    intercept = F.log(F.col("fp") / F.col("tn"))
    slope = F.log(F.col("tp") / F.col("fn")) - intercept
    return counts.select(*group_cols, F.when(ok, intercept).alias("intercept"), F.when(ok, slope).alias("slope"))


def score_label_counts(scored: DataFrame, group_cols=GROUP, score="raw_margin", label="label") -> DataFrame:
    """Positive and negative rows per group and distinct score (partial aggregation first)."""
    lab = F.col(label)
    return scored.groupBy(*group_cols, score).agg(
        F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg")
    )


def ranked_score_counts(scored: DataFrame, group_cols=GROUP, score="raw_margin", label="label") -> DataFrame:
    """Per group and distinct score: pos, neg and the counts at lower scores."""
    counts = score_label_counts(scored, group_cols, score, label)
    return running_totals(counts, list(group_cols), score, ["pos", "neg"])


def _auc_from_ranked(ranked: DataFrame, group_cols) -> DataFrame:
    # Each positive beats the negatives below it and ties half of those level with it.
    wins = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + 0.5 * F.col("neg").cast("double"))
    agg = ranked.groupBy(*group_cols).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum(wins).alias("_wins")
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.select(*group_cols, "positives", "negatives", F.when(pairs > 0, F.col("_wins") / pairs).alias("auc"))


def area_under_roc(scored: DataFrame, group_cols=GROUP, score="raw_margin", label="label") -> DataFrame:
    """Exact AUC per group: P(random positive scores above random negative), ties half.

    NULL when a group lacks either class; equal scores everywhere give 0.5.
    """
    group_cols = list(group_cols)
    return _auc_from_ranked(ranked_score_counts(scored, group_cols, score, label), group_cols)


def roc_curve(scored: DataFrame, group_cols=GROUP, score="raw_margin", label="label") -> DataFrame:
    """ROC points per group: one row per distinct score t with the rates of
    rows scoring at least t, plus a row with NULL threshold at (0, 0).

    Group totals are summed from the per-score counts, so the scores are read
    once.
    """
    group_cols = list(group_cols)
    ranked = ranked_score_counts(scored, group_cols, score, label)
    totals = ranked.groupBy(*group_cols).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    # One row per group; of known size, so that small totals are broadcast.
    totals = stored(totals, "roc-totals")
    joined = join_on(ranked, totals, group_cols)
    points = joined.select(
        *group_cols,
        F.col(score).cast("double").alias("threshold"),
        _ratio(F.col("_N") - F.col("neg_before"), F.col("_N")).alias("fpr"),
        _ratio(F.col("_P") - F.col("pos_before"), F.col("_P")).alias("tpr"),
    )
    origin = totals.select(
        *group_cols,
        F.lit(None).cast("double").alias("threshold"),
        _ratio(F.lit(0), F.col("_N")).alias("fpr"),
        _ratio(F.lit(0), F.col("_P")).alias("tpr"),
    )
    return points.unionByName(origin)


#: Scores below this are told apart by steps of equal width, larger ones by steps of equal ratio.
_FINEST = 1e-3


def area_under_roc_binned(
    scored: DataFrame, group_cols=GROUP, score="raw_margin", label="label", bins: int = 256, tolerance: float = 0.005
) -> DataFrame:
    """AUC per group within ``tolerance`` of the exact one, from counts per bin of scores.

    Bins follow from the score alone (``bins`` for every factor e), so one pass
    counts them and no row moves. Where positive and negative scores overlap
    within a bin, its pairs count one half. Where they could matter more than
    ``tolerance``, relative to the result, the group is counted again in bins 64
    times finer, and what is still unclear then by distinct score. Positive and
    negative counts are exact.
    """
    group_cols = list(group_cols)
    lab, s = F.col(label), F.col(score).cast("double")
    results, rest = [], scored
    for fineness in (bins, 64 * bins):
        steps = F.floor(F.least((F.ln(F.abs(s) + _FINEST) - F.lit(math.log(_FINEST))) * fineness, F.lit(1e15)))
        ends = [f(F.when(lab == c, s)).alias(f"_{side}_{name}") for name, c in (("pos", 1.0), ("neg", 0.0)) for side, f in (("low", F.min), ("high", F.max))]
        per_bin = rest.groupBy(*group_cols, F.when(s < 0, -steps - 1).otherwise(steps).alias("_bin")).agg(
            F.count_if(lab == 1.0).alias("pos"), F.count_if(lab == 0.0).alias("neg"), *ends
        )
        # The number of bins does not depend on that of rows, so a window per group is cheap here.
        earlier = Window.partitionBy(*group_cols).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
        below = F.coalesce(F.sum("neg").over(earlier), F.lit(0)).cast("double")
        level = F.greatest("_high_pos", "_high_neg") == F.least("_low_pos", "_low_neg")
        won = F.when(F.col("_low_pos") > F.col("_high_neg"), 1.0).when(F.col("_high_pos") < F.col("_low_neg"), 0.0).otherwise(0.5)
        pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
        counted = per_bin.withColumns({"_wins": pos * (below + won * neg), "_doubt": F.when((won == 0.5) & ~level, pos * neg / 2).otherwise(0.0)})
        summed = counted.groupBy(*group_cols).agg(
            F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_wins").alias("_wins"), F.sum("_doubt").alias("_doubt")
        )
        # Relative to the least that the result can be.
        clear = F.col("_doubt") <= tolerance * (F.col("_wins") - F.col("_doubt"))
        auc = F.try_divide("_wins", F.col("positives").cast("double") * F.col("negatives"))
        summed = stored(summed.select(*group_cols, "positives", "negatives", auc.alias("auc"), clear.alias("_clear")), "binned-auc")
        results.append(summed.where("_clear").drop("_clear"))
        unclear = summed.where("NOT _clear").select(*group_cols)
        if unclear.isEmpty():
            break
        rest = join_on(rest, unclear, group_cols)
    else:
        results.append(area_under_roc(rest, group_cols, score, label))
    return reduce(DataFrame.unionByName, results)


def decision_thresholds(scored: DataFrame, default: float = 0.5) -> DataFrame:
    """Per candidate, the probability threshold with the best F1 on its validation rows.

    A row is predicted positive when its probability exceeds the threshold.
    Zero and every validation probability are tried; the largest wins ties.
    The test rows show what the choice gives, beside ``default``. Candidates
    without a positive validation row have no F1 and are left out. Ratios with
    a zero denominator are NULL. The scores are read once: both splits use
    the same counts per distinct probability.
    """
    used = scored.where(F.col("split").isin("validation", "test"))
    ranked = ranked_score_counts(used, GROUP, "probability")
    totals = stored(ranked.groupBy(*GROUP).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N")), "threshold-totals")

    validation = totals.where("split = 'validation' AND _P > 0").drop("split")
    tried = ranked.where("split = 'validation'").join(validation, "candidate_id").select(
        "candidate_id", "_P", F.col("probability").alias("threshold"),
        (F.col("_P") - F.col("pos_before") - F.col("pos")).alias("tp"),
        (F.col("_N") - F.col("neg_before") - F.col("neg")).alias("fp"),
    )
    # Below every probability, zero predicts all rows positive; elsewhere another threshold does the same.
    everything = validation.select("candidate_id", "_P", F.lit(0.0).alias("threshold"), F.col("_P").alias("tp"), F.col("_N").alias("fp"))
    lowest = tried.groupBy("candidate_id").agg(F.min("threshold").alias("_low")).where("_low > 0")
    tried = tried.unionByName(everything.join(lowest, "candidate_id", "left_semi"))
    f1 = 2 * F.col("tp") / (F.col("tp") + F.col("fp") + F.col("_P"))
    best = tried.groupBy("candidate_id").agg(F.max(F.struct(f1.alias("f1"), "threshold")).alias("best"))
    best = stored(best.select("candidate_id", "best.threshold", F.col("best.f1").alias("validation_f1")), "thresholds")

    above = lambda count, threshold: F.sum(F.when(F.col("probability") > threshold, F.col(count)).otherwise(0))
    test = ranked.where("split = 'test'").join(best, "candidate_id").groupBy("candidate_id").agg(
        F.sum("pos").alias("_P"),
        above("pos", F.col("threshold")).alias("tp"), above("neg", F.col("threshold")).alias("fp"),
        above("pos", default).alias("_tp"), above("neg", default).alias("_fp"),
    )
    tp, fp, positives = F.col("tp"), F.col("fp"), F.col("_P")
    return best.join(test, "candidate_id", "left").select(
        "candidate_id",
        "threshold",
        "validation_f1",
        _ratio(tp, tp + fp).alias("test_precision"),
        _ratio(tp, positives).alias("test_recall"),
        _ratio(2 * tp, tp + fp + positives).alias("test_f1"),
        _ratio(2 * F.col("_tp"), F.col("_tp") + F.col("_fp") + positives).alias("default_test_f1"),
    )


def auc_by_fold(scored: DataFrame, score="raw_margin", label="label") -> DataFrame:
    """Rows and exact AUC per (candidate_id, fold) of the validation scores.

    Validation rows without a fold form their own group (fold NULL). One
    pass: rows and AUC come from the same aggregation.
    """
    validation = scored.where(F.col("split") == "validation")
    summary = group_summary(validation, ["candidate_id", "fold"], score, label)
    return summary.select("candidate_id", "fold", "rows", "auc")


def candidate_aucs(scored: DataFrame, score="raw_margin", label="label") -> DataFrame:
    """Per candidate: mean fold AUC over validation rows, training and test AUC.

    One summary per (candidate, split, validation fold) in a single pass
    over the scores, then folded per candidate with conditional aggregates,
    so no split filter splits the plan into several scans.
    """
    keyed = scored.withColumn("_fold", F.when(F.col("split") == "validation", F.col("fold")))
    summary = group_summary(keyed, ["candidate_id", "split", "_fold"], score, label)
    # Summed in fold order, so that candidates with equal folds tie exactly.
    folds = F.array_sort(F.collect_list(F.when((F.col("split") == "validation") & F.col("auc").isNotNull(), F.struct("_fold", "auc"))))
    total = F.aggregate(folds, F.lit(0.0), lambda acc, f: acc + f["auc"])
    return summary.groupBy("candidate_id").agg(
        F.when(F.size(folds) > 0, total / F.size(folds)).alias("mean_cv_auc"),
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("train_auc"),
        F.max(F.when(F.col("split") == "test", F.col("auc"))).alias("test_auc"),
    )


def _ranked_grid(scored: DataFrame, candidates: DataFrame, score: str, label: str) -> DataFrame:
    aucs = candidate_aucs(scored, score, label)
    grid = candidates.where(F.col("stage") == "grid")
    ranked = grid.join(aucs, "candidate_id", "left")
    # One row per grid setting: ordering this small table in one task is fine.
    order = Window.orderBy(F.col("mean_cv_auc").desc_nulls_last(), F.col("candidate_id").asc())
    return ranked.withColumn("rank", F.row_number().over(order).cast("int"))


def grid_ranking(scored: DataFrame, candidates: DataFrame, score="raw_margin", label="label") -> DataFrame:
    """Grid candidates ranked by mean cross-validated AUC, earlier id winning ties.

    A candidate's mean is over its non-null fold AUCs; a NULL mean ranks
    after all others. The candidate table is small (one row per setting).
    """
    return _ranked_grid(scored, candidates, score, label).select(
        "candidate_id", "reg_param", "elastic_net_param", "mean_cv_auc", "rank"
    )


def best_candidate(scored: DataFrame, candidates: DataFrame, score="raw_margin", label="label") -> DataFrame:
    """The winning grid candidate with its parameters and labelled AUCs."""
    return _ranked_grid(scored, candidates, score, label).where(F.col("rank") == 1).select(
        "candidate_id",
        "reg_param",
        "elastic_net_param",
        "max_iter",
        "tol",
        "threshold",
        "mean_cv_auc",
        "train_auc",
        "test_auc",
    )


def group_summary(
    scored: DataFrame, group_cols=GROUP, score="raw_margin", label="label", prediction="prediction"
) -> DataFrame:
    """Rows, confusion counts and exact AUC per group from one pass over the scores.

    The confusion counts ride along in the per-score aggregation and are
    summed in the same final step as the AUC, so the scored rows are read once.
    """
    group_cols = list(group_cols)
    lab, pred = F.col(label), F.col(prediction)
    per_score = scored.groupBy(*group_cols, score).agg(
        F.count_if(lab == 1.0).alias("pos"),
        F.count_if(lab == 0.0).alias("neg"),
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((lab == 1.0) & (pred == 1.0)).alias("_tp"),
        F.count_if((lab == 0.0) & (pred == 1.0)).alias("_fp"),
        F.count_if((lab == 0.0) & (pred == 0.0)).alias("_tn"),
        F.count_if((lab == 1.0) & (pred == 0.0)).alias("_fn"),
    )
    ranked = running_totals(per_score, group_cols, score, ["pos", "neg"])
    wins = F.col("pos").cast("double") * (F.col("neg_before").cast("double") + 0.5 * F.col("neg").cast("double"))
    agg = ranked.groupBy(*group_cols).agg(
        F.sum("_rows").alias("rows"),
        F.sum("_tp").alias("tp"),
        F.sum("_fp").alias("fp"),
        F.sum("_tn").alias("tn"),
        F.sum("_fn").alias("fn"),
        F.sum("pos").alias("positives"),
        F.sum("neg").alias("negatives"),
        F.sum(wins).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("negatives").cast("double")
    return agg.withColumn("auc", F.when(pairs > 0, F.col("_wins") / pairs)).drop("_wins")


def candidate_scorecard(scored: DataFrame, candidates: DataFrame, score="raw_margin", label="label") -> DataFrame:
    """Parameters, confusion counts, ratios and exact AUC per (candidate, split)."""
    summary = with_ratios(group_summary(scored, GROUP, score, label, "prediction"))
    params = candidates.select("candidate_id", "reg_param", "elastic_net_param")
    return summary.join(params, "candidate_id", "left").select(
        *GROUP,
        "reg_param",
        "elastic_net_param",
        "rows",
        "tp",
        "fp",
        "tn",
        "fn",
        "accuracy",
        "precision",
        "recall",
        "f1",
        "auc",
    )
