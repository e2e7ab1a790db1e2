"""Physical plans: filters reach the scan, columns are pruned, no Python in the hot path."""

from __future__ import annotations

from stargaze.plans import cleaning, evaluation, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_usable_filter_and_pruning_reach_the_scan(spark, small_dir):
    plan = _plan(reports.yearly_review_counts(spark, small_dir))
    assert "PushedFilters: [IsNotNull(star_rating), IsNotNull(review_body)" in plan
    assert "ReadSchema: struct<star_rating:int,review_body:string,review_date:string>" in plan


def test_cleaning_and_profiling_stay_in_the_jvm(spark, small_dir):
    for df in (
        reports.cleaning_audit(spark, small_dir),
        cleaning.select_model_inputs(spark, small_dir),
        reports.profile_landing_files(spark, small_dir),
        evaluation.candidate_scorecard(spark, small_dir),
    ):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_confusion_counts_need_one_aggregation(spark, small_dir):
    plan = _plan(evaluation.classification_metrics(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") <= 1


def test_reports_work_from_counts_per_score(spark, small_dir):
    # The scores were read once, for the checkpointed counts that all later steps share.
    for job in (
        evaluation.candidate_scorecard,
        evaluation.grid_search_ranking,
        evaluation.best_candidate_report,
        evaluation.roc_curve,
    ):
        assert "scored_reviews.parquet" not in _plan(job(spark, small_dir))
