"""Running totals, AUC and ROC against brute force on made-up scores."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from stargaze.operators import metrics, ranking


def _scores(spark, n=400, seed=7):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        cand = i % 3
        label = float(rng.random() < 0.4)
        margin = round(rng.gauss(label * (cand + 0.5), 1.0), 1)  # rounding makes ties
        rows.append((cand, "test", label, margin, float(margin > 0)))
    # A group with one class only and a group whose scores are all equal.
    rows += [(9, "test", 1.0, 0.3, 1.0)] * 5
    rows += [(8, "test", float(i % 2), 1.5, 1.0) for i in range(6)]
    return spark.createDataFrame(rows, "candidate_id int, split string, label double, raw_margin double, prediction double")


def _brute_auc(rows):
    pos = [r[3] for r in rows if r[2] == 1.0]
    neg = [r[3] for r in rows if r[2] == 0.0]
    if not pos or not neg:
        return None
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("slices", [1, 7, 100, None])
def test_running_totals_match_brute_force(spark, slices):
    counts = metrics.score_label_counts(_scores(spark))
    ranked = ranking.running_totals(counts, ["candidate_id", "split"], "raw_margin", ["pos", "neg"], slices)
    got = ranked.collect()
    base = counts.collect()
    assert len(got) == len(base)
    for r in got:
        same = [b for b in base if b["candidate_id"] == r["candidate_id"] and b["raw_margin"] < r["raw_margin"]]
        assert r["pos_before"] == sum(b["pos"] for b in same)
        assert r["neg_before"] == sum(b["neg"] for b in same)


def test_exact_auc_matches_pair_counting(spark):
    df = _scores(spark)
    rows = [tuple(r) for r in df.collect()]
    got = {r["candidate_id"]: r["auc"] for r in metrics.area_under_roc(df).collect()}
    for cand in {r[0] for r in rows}:
        want = _brute_auc([r for r in rows if r[0] == cand])
        assert (got[cand] is None and want is None) or got[cand] == pytest.approx(want, rel=1e-12)
    assert got[9] is None and got[8] == 0.5


def test_auc_is_unchanged_by_a_monotone_transform(spark):
    df = _scores(spark)
    a = {r["candidate_id"]: r["auc"] for r in metrics.area_under_roc(df).collect()}
    b = {r["candidate_id"]: r["auc"] for r in metrics.area_under_roc(df.withColumn("raw_margin", F.exp("raw_margin"))).collect()}
    assert a == pytest.approx(b)


def test_binned_auc_is_close_to_exact(spark):
    df = _scores(spark)
    exact = {r["candidate_id"]: r["auc"] for r in metrics.area_under_roc(df).collect()}
    approx = {r["candidate_id"]: r["auc"] for r in metrics.area_under_roc_binned(df).collect()}
    for cand, value in exact.items():
        if value is None:
            assert approx[cand] is None
        else:
            assert approx[cand] == pytest.approx(value, rel=0.01)


def test_binned_auc_looks_closer_where_it_must(spark):
    """Made-up scores: nearly all in one bin, apart by one part in 10^12, tied, and perfectly reversed."""
    crowded = [(0, "a", float(k % 3 == 0), 5.0 + k * 1e-5) for k in range(1000)]
    closest = [(1, "a", float(k % 5 < 2), 5.0 + k * 1e-12) for k in range(1000)]
    tied = [(2, "a", float(k % 2), 0.0) for k in range(50)]
    reversed_ = [(3, "a", float(k < 500), float("-inf") if k == 0 else k / 7 - 70) for k in range(1000)]
    few = [(4, "a", 1.0, 3.0), (4, "a", 0.0, 1e308), (4, "a", 0.0, -1e308), (5, "a", 1.0, 1.0)]
    df = spark.createDataFrame(crowded + closest + tied + reversed_ + few, "candidate_id int, split string, label double, raw_margin double")
    exact = {r["candidate_id"]: tuple(r) for r in metrics.area_under_roc(df).collect()}
    found = {r["candidate_id"]: tuple(r) for r in metrics.area_under_roc_binned(df).collect()}
    assert found.keys() == exact.keys()
    for candidate, row in found.items():
        assert row[:4] == exact[candidate][:4] and row[4] == (exact[candidate][4] and pytest.approx(exact[candidate][4], rel=0.01))


def test_roc_curve_laws(spark):
    curve = metrics.roc_curve(_scores(spark)).where(F.col("candidate_id") < 3).collect()
    for cand in range(3):
        pts = sorted(
            [r for r in curve if r["candidate_id"] == cand],
            key=lambda r: float("inf") if r["threshold"] is None else -r["threshold"],
        )
        pts = [pts[-1]] + pts[:-1] if pts[-1]["threshold"] is None else pts
        assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0)
        assert (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
        assert all(a["fpr"] <= b["fpr"] and a["tpr"] <= b["tpr"] for a, b in zip(pts, pts[1:]))


def test_confusion_and_ratios_by_value(spark):
    # Counts TN 6, FP 4, FN 2, TP 8 (made up), including a class never predicted elsewhere.
    rows = [(0, "test", 0.0, 0.0)] * 6 + [(0, "test", 0.0, 1.0)] * 4 + [(0, "test", 1.0, 0.0)] * 2 + [(0, "test", 1.0, 1.0)] * 8
    rows += [(1, "test", 1.0, 1.0)] * 3
    df = spark.createDataFrame(rows, "candidate_id int, split string, label double, prediction double")
    fit = {r["candidate_id"]: r for r in metrics.label_prediction_fit(df).collect()}
    assert fit[0]["intercept"] == pytest.approx(-0.405465, abs=1e-6)
    assert fit[0]["slope"] == pytest.approx(1.791759, abs=1e-6)
    assert fit[1]["intercept"] is None and fit[1]["slope"] is None
    cm = {(r["candidate_id"], r["label"]): (r["pred_0"], r["pred_1"]) for r in metrics.confusion_matrix(df).collect()}
    assert cm[(0, 0.0)] == (6, 4) and cm[(0, 1.0)] == (2, 8) and cm[(1, 0.0)] == (0, 0) and cm[(1, 1.0)] == (0, 3)
    m = {r["candidate_id"]: r for r in metrics.classification_metrics(df).collect()}
    assert m[0]["accuracy"] == pytest.approx(0.7) and m[0]["precision"] == pytest.approx(8 / 12)
    assert m[1]["recall"] == 1.0 and m[1]["precision"] == 1.0 and m[1]["accuracy"] == 1.0


def test_sliced_totals_keep_null_groups_apart(spark):
    rows = [(None if i % 3 == 0 else i % 2, float(i % 17), 1, i % 2) for i in range(300)]
    df = spark.createDataFrame(rows, "g int, s double, pos int, neg int").groupBy("g", "s").agg(
        F.sum("pos").alias("pos"), F.sum("neg").alias("neg")
    )
    got = ranking.running_totals(df, ["g"], "s", ["pos", "neg"], slices=12).collect()
    base = df.collect()
    assert len(got) == len(base)
    for r in got:
        same = [b for b in base if b["g"] == r["g"] and b["s"] < r["s"]]
        assert r["pos_before"] == sum(b["pos"] for b in same) and r["neg_before"] == sum(b["neg"] for b in same)


def test_running_totals_without_groups(spark):
    df = spark.createDataFrame([(float(i), i) for i in range(50)], "s double, n int")
    got = ranking.running_totals(df, [], "s", ["n"], slices=5).collect()
    assert {r["n"]: r["n_before"] for r in got} == {i: i * (i - 1) // 2 for i in range(50)}


def test_inverted_scores_have_no_area(spark):
    rows = [(0, "test", float(i < 500), float(i)) for i in range(1000)]
    df = spark.createDataFrame(rows, "candidate_id int, split string, label double, raw_margin double")
    assert metrics.area_under_roc(df).first()["auc"] == 0.0
    assert metrics.area_under_roc_binned(df).first()["auc"] == 0.0
