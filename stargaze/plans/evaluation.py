"""Evaluation jobs over ``scored_reviews`` (and ``grid_candidates``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stargaze.operators import calibration, comparison, errors, metrics, profiling
from stargaze.plans.sqlparts import USABLE, clean
from stargaze.sources.tables import read_table
from stargaze.sources.zones import session_workspace

SCORED = "scored_reviews"
CANDIDATES = "grid_candidates"


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, SCORED)


def _candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CANDIDATES)


def calibrate_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test scores as calibrated probabilities, by curves learned on validation rows and saved with the models."""
    scored = _scored(spark, tables_dir)
    path = session_workspace(spark, "calibration").model("calibration_curves")
    calibration.calibration_curves(scored.where("split = 'validation'")).write.parquet(path)
    test = scored.where("split = 'test'").select("candidate_id", "review_id", "label", "probability")
    return calibration.calibrate(test, spark.read.parquet(path))


def compare_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test AUC of every candidate and its difference from the baseline, with confidence intervals."""
    return comparison.compare_with_baseline(_scored(spark, tables_dir).where("split = 'test'"))



def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-by-prediction counts per candidate and split."""
    return metrics.confusion_matrix(_scored(spark, tables_dir))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 per candidate and split."""
    return metrics.classification_metrics(_scored(spark, tables_dir))


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUC per candidate and split."""
    return metrics.area_under_roc(_scored(spark, tables_dir))


def area_under_roc_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate AUC per candidate and split from score bins."""
    return metrics.area_under_roc_binned(_scored(spark, tables_dir))


def roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC points per candidate and split."""
    return metrics.roc_curve(_scored(spark, tables_dir))


def label_prediction_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic fit of prediction on label per candidate and split."""
    return metrics.label_prediction_fit(_scored(spark, tables_dir))


def cross_validation_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AUC per candidate and validation fold."""
    return metrics.auc_by_fold(_scored(spark, tables_dir))


def grid_search_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid candidates ranked by mean cross-validated AUC."""
    return metrics.grid_ranking(_scored(spark, tables_dir), _candidates(spark, tables_dir))


def best_candidate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning grid candidate with labelled CV, training and test AUC."""
    return metrics.best_candidate(_scored(spark, tables_dir), _candidates(spark, tables_dir))


def candidate_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All candidates on every split: parameters, counts, ratios and AUC."""
    return metrics.candidate_scorecard(_scored(spark, tables_dir), _candidates(spark, tables_dir))


def choose_decision_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each candidate's best threshold by validation F1, and what it gives on test rows."""
    return metrics.decision_thresholds(_scored(spark, tables_dir))


def misclassified_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test reviews that each candidate got wrong, with their category, flags and text."""
    return errors.misclassified(_scored(spark, tables_dir), read_table(spark, tables_dir, "product_reviews"))


def profile_scored_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per column of the scored reviews."""
    return profiling.profile_table(_scored(spark, tables_dir))


# Expected results as SQL (DuckDB) for the jobs above. AUC is the rank-sum statistic:
# (sum of average ranks of positives - P(P+1)/2) / (P N).

_COUNTS = """
  SELECT candidate_id, split, count(*) AS rows,
         count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
  FROM scored_reviews GROUP BY candidate_id, split
"""

_RATIOS = """
  SELECT *, CASE WHEN precision + recall <> 0 THEN 2 * precision * recall / (precision + recall) END AS f1
  FROM (SELECT *, CASE WHEN tp + fp + tn + fn > 0 THEN (tp + tn) / (tp + fp + tn + fn) END AS accuracy,
               CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
        FROM ({counts}))
"""


def _auc(group: str, where: str = "TRUE") -> str:
    return f"""
  SELECT {group}, P AS positives, N AS negatives,
         CASE WHEN P > 0 AND N > 0 THEN (R - P * (P + 1) / 2.0) / (P * N) END AS auc
  FROM (SELECT {group}, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
               sum(CASE WHEN label = 1 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS R
        FROM (SELECT *, rank() OVER (PARTITION BY {group} ORDER BY raw_margin) AS lo,
                     count(*) OVER (PARTITION BY {group}, raw_margin) AS ties
              FROM scored_reviews WHERE {where})
        GROUP BY {group})
"""


CONFUSION_MATRIX_SQL = f"""
SELECT candidate_id, split, 0.0 AS label, tn AS pred_0, fp AS pred_1 FROM ({_COUNTS})
UNION ALL SELECT candidate_id, split, 1.0, fn, tp FROM ({_COUNTS})
"""

CLASSIFICATION_METRICS_SQL = f"""
SELECT candidate_id, split, tp, fp, tn, fn, accuracy, precision, recall, f1
FROM ({_RATIOS.format(counts=_COUNTS)})
"""

AREA_UNDER_ROC_SQL = _auc("candidate_id, split")

ROC_CURVE_SQL = """
WITH c AS (SELECT candidate_id, split, raw_margin AS t, count(*) FILTER (WHERE label = 1) AS pos,
                  count(*) FILTER (WHERE label = 0) AS neg FROM scored_reviews GROUP BY ALL),
tot AS (SELECT candidate_id, split, sum(pos) AS P, sum(neg) AS N FROM c GROUP BY ALL),
cum AS (SELECT *, sum(pos) OVER w AS pos_ge, sum(neg) OVER w AS neg_ge FROM c
        WINDOW w AS (PARTITION BY candidate_id, split ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT candidate_id, split, t AS threshold, CASE WHEN N > 0 THEN neg_ge / N END AS fpr,
       CASE WHEN P > 0 THEN pos_ge / P END AS tpr
FROM cum JOIN tot USING (candidate_id, split)
UNION ALL
SELECT candidate_id, split, NULL, CASE WHEN N > 0 THEN 0.0 END, CASE WHEN P > 0 THEN 0.0 END FROM tot
"""

LABEL_PREDICTION_FIT_SQL = f"""
SELECT candidate_id, split,
       CASE WHEN tn > 0 AND fp > 0 AND fn > 0 AND tp > 0 THEN ln(fp / tn) END AS intercept,
       CASE WHEN tn > 0 AND fp > 0 AND fn > 0 AND tp > 0 THEN ln(tp / fn) - ln(fp / tn) END AS slope
FROM ({_COUNTS})
"""

CROSS_VALIDATION_METRICS_SQL = f"""
SELECT a.candidate_id, a.fold, r.rows, a.auc
FROM ({_auc("candidate_id, fold", "split = 'validation'")}) AS a
JOIN (SELECT candidate_id, fold, count(*) AS rows FROM scored_reviews WHERE split = 'validation' GROUP BY ALL) AS r
ON a.candidate_id = r.candidate_id AND a.fold IS NOT DISTINCT FROM r.fold
"""

_MEANS = f"""
  SELECT g.candidate_id, g.reg_param, g.elastic_net_param, g.max_iter, g.tol, g.threshold, m.mean_cv_auc
  FROM grid_candidates AS g
  LEFT JOIN (SELECT candidate_id, avg(auc) AS mean_cv_auc
             FROM ({_auc("candidate_id, fold", "split = 'validation'")}) GROUP BY candidate_id) AS m
  USING (candidate_id)
  WHERE g.stage = 'grid'
"""

GRID_SEARCH_RANKING_SQL = f"""
SELECT candidate_id, reg_param, elastic_net_param, mean_cv_auc,
       CAST(row_number() OVER (ORDER BY mean_cv_auc DESC NULLS LAST, candidate_id) AS INTEGER) AS rank
FROM ({_MEANS})
"""

BEST_CANDIDATE_REPORT_SQL = f"""
WITH w AS (SELECT * FROM ({_MEANS}) ORDER BY mean_cv_auc DESC NULLS LAST, candidate_id LIMIT 1),
a AS ({_auc("candidate_id, split", "split IN ('train', 'test')")})
SELECT w.candidate_id, w.reg_param, w.elastic_net_param, w.max_iter, w.tol, w.threshold, w.mean_cv_auc,
       (SELECT auc FROM a WHERE a.candidate_id = w.candidate_id AND a.split = 'train') AS train_auc,
       (SELECT auc FROM a WHERE a.candidate_id = w.candidate_id AND a.split = 'test') AS test_auc
FROM w
"""

CANDIDATE_SCORECARD_SQL = f"""
SELECT m.candidate_id, m.split, g.reg_param, g.elastic_net_param, m.rows, m.tp, m.fp, m.tn, m.fn,
       m.accuracy, m.precision, m.recall, m.f1, a.auc
FROM ({_RATIOS.format(counts=_COUNTS)}) AS m
JOIN ({_auc("candidate_id, split")}) AS a USING (candidate_id, split)
LEFT JOIN grid_candidates AS g ON g.candidate_id = m.candidate_id
"""

CHOOSE_DECISION_THRESHOLD_SQL = """
WITH v AS (SELECT candidate_id, probability AS p, label FROM scored_reviews WHERE split = 'validation'),
c AS (SELECT candidate_id, p, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM v GROUP BY ALL UNION ALL SELECT DISTINCT candidate_id, 0.0, 0, 0 FROM v),
s AS (SELECT candidate_id, p, sum(pos) AS pos, sum(neg) AS neg FROM c GROUP BY ALL),
t AS (SELECT candidate_id, p, sum(pos) OVER (PARTITION BY candidate_id) AS positives,
             coalesce(sum(pos) OVER w, 0) AS tp, coalesce(sum(neg) OVER w, 0) AS fp
      FROM s WINDOW w AS (PARTITION BY candidate_id ORDER BY p DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
best AS (SELECT candidate_id, p AS threshold, 2 * tp / (tp + fp + positives) AS f1 FROM t WHERE positives > 0
         QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY f1 DESC, p DESC) = 1),
test AS (SELECT b.candidate_id, count(*) FILTER (WHERE label = 1) AS positives,
                count(*) FILTER (WHERE label = 1 AND probability > threshold) AS tp,
                count(*) FILTER (WHERE label = 0 AND probability > threshold) AS fp,
                count(*) FILTER (WHERE label = 1 AND probability > 0.5) AS tp_half,
                count(*) FILTER (WHERE label = 0 AND probability > 0.5) AS fp_half
         FROM best AS b JOIN scored_reviews AS r ON r.candidate_id = b.candidate_id AND r.split = 'test'
         GROUP BY b.candidate_id)
SELECT candidate_id, threshold, f1 AS validation_f1,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS test_precision,
       CASE WHEN positives > 0 THEN tp / positives END AS test_recall,
       CASE WHEN tp + fp + positives > 0 THEN 2 * tp / (tp + fp + positives) END AS test_f1,
       CASE WHEN tp_half + fp_half + positives > 0 THEN 2 * tp_half / (tp_half + fp_half + positives) END AS default_test_f1
FROM best LEFT JOIN test USING (candidate_id)
"""

MISCLASSIFIED_REVIEWS_SQL = f"""
WITH shown AS (
  SELECT * FROM product_reviews WHERE {USABLE}
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at, source_file) = 1)
SELECT s.candidate_id, s.review_id, s.label, s.raw_margin, s.probability, s.prediction,
       r.product_category, r.vine, r.verified_purchase, {clean('r.review_body')} AS clean_review_body
FROM scored_reviews AS s LEFT JOIN shown AS r USING (review_id)
WHERE s.split = 'test' AND s.prediction <> s.label
"""

_SCORED_COLUMNS = {
    "review_id": "string", "candidate_id": "int", "split": "string", "fold": "int",
    "label": "double", "raw_margin": "double", "probability": "double", "prediction": "double",
}


def _profile_part(position: int, name: str, kind: str) -> str:
    value = f"CASE WHEN NOT isnan({name}) THEN {name} END" if kind == "double" else name
    statistics = {
        "mean": "avg(v)", "stddev": "stddev_samp(v)", "min": "min(v)", "q1": "quantile_cont(v, 0.25)",
        "median": "quantile_cont(v, 0.5)", "q3": "quantile_cont(v, 0.75)", "max": "max(v)",
    }
    numeric = ", ".join(f"CAST({'NULL' if kind == 'string' else e} AS DOUBLE) AS {n}" for n, e in statistics.items())
    incomplete = " OR ".join(f"{c} IS NULL" + (f" OR isnan({c})" if k == "double" else "") for c, k in _SCORED_COLUMNS.items())
    return f"""
SELECT {position} AS position, '{name}' AS column_name, '{kind}' AS data_type, count(*) AS row_count,
       count(*) FILTER (WHERE incomplete) AS rows_with_nulls, count(v) AS non_null, count(*) - count(v) AS missing,
       {kind == 'int'} AS is_integer, {kind == 'double'} AS is_float, {numeric}
FROM (SELECT {value} AS v, {incomplete} AS incomplete FROM scored_reviews)"""


PROFILE_SCORED_REVIEWS_SQL = "\nUNION ALL".join(
    _profile_part(i + 1, name, kind) for i, (name, kind) in enumerate(_SCORED_COLUMNS.items())
)

COMPARE_CANDIDATES_SQL = """
WITH s AS (SELECT candidate_id AS c, review_id, max(raw_margin) AS score FROM scored_reviews WHERE split = 'test' GROUP BY ALL),
l AS (SELECT review_id, max(label) = 1.0 AS positive FROM scored_reviews WHERE split = 'test' GROUP BY ALL),
b AS (SELECT s.c, positive, s.score, o.score AS base
  FROM s JOIN s o ON s.review_id = o.review_id AND o.c = 0 JOIN l ON l.review_id = s.review_id),
t AS (SELECT c, count(*) FILTER (positive) AS p, count(*) FILTER (NOT positive) AS n FROM b GROUP BY ALL),
placed AS (
  SELECT c, positive,
    CASE WHEN positive THEN (rank_own - 1 + ties_own / 2) / nullif(n, 0) ELSE 1 - (rank_own - 1 + ties_own / 2) / nullif(p, 0) END AS own,
    CASE WHEN positive THEN (rank_base - 1 + ties_base / 2) / nullif(n, 0) ELSE 1 - (rank_base - 1 + ties_base / 2) / nullif(p, 0) END AS base
  FROM (
    SELECT c, positive, p, n,
      1 + (SELECT count(*) FROM b x WHERE x.c = b.c AND x.positive <> b.positive AND x.score < b.score) AS rank_own,
      (SELECT count(*) FROM b x WHERE x.c = b.c AND x.positive <> b.positive AND x.score = b.score) AS ties_own,
      1 + (SELECT count(*) FROM b x WHERE x.c = b.c AND x.positive <> b.positive AND x.base < b.base) AS rank_base,
      (SELECT count(*) FROM b x WHERE x.c = b.c AND x.positive <> b.positive AND x.base = b.base) AS ties_base
    FROM b JOIN t USING (c))),
e AS (SELECT c, count(*) AS reviews, avg(own) FILTER (positive) AS auc, avg(own - base) FILTER (positive) AS gain,
  1.96 * sqrt(var_samp(own) FILTER (positive) / count(*) FILTER (positive)
    + var_samp(own) FILTER (NOT positive) / count(*) FILTER (NOT positive)) AS w,
  1.96 * sqrt(var_samp(own - base) FILTER (positive) / count(*) FILTER (positive)
    + var_samp(own - base) FILTER (NOT positive) / count(*) FILTER (NOT positive)) AS v
  FROM placed GROUP BY c)
SELECT s.c, coalesce(reviews, 0), auc, auc - w, auc + w,
  CASE WHEN s.c <> 0 THEN gain END, CASE WHEN s.c <> 0 THEN gain - v END, CASE WHEN s.c <> 0 THEN gain + v END
FROM (SELECT DISTINCT c FROM s) s LEFT JOIN e USING (c)
"""
