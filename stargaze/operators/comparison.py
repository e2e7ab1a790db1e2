"""Whether one classifier ranks reviews better than another, beyond chance.

A positive review's placement is the share of negative reviews that score
lower, a negative one's the share of positive reviews that score higher.
Their means give the area under the ROC curve, their variances its standard
error; differences of placements under two classifiers do the same for the
difference of areas, and take into account that both saw the same reviews.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.operators.ranking import running_totals
from stargaze.sources.storage import stored

#: Standard errors on each side of a 95% confidence interval.
ERRORS = 1.96


def compare_with_baseline(scored: DataFrame, baseline: int = 0) -> DataFrame:
    """Area under ROC of every candidate and its difference from ``baseline``, with 95% intervals.

    ``scored`` has columns candidate_id, review_id, raw_margin and label. Only
    reviews that the baseline scored too are compared; their number is
    ``reviews``. A review counts once, with its greatest margin, and is
    positive if any candidate's row says so. What too few reviews leave
    undefined is null, and so is the baseline's difference from itself.
    """
    per_review = scored.groupBy("review_id", "candidate_id").agg(
        F.max("raw_margin").alias("score"), F.max(F.coalesce(F.col("label") == 1.0, F.lit(False))).alias("positive")
    )
    scores = F.collect_list(F.struct("candidate_id", "score"))
    # One row per review, with one entry per candidate: the labels and the baseline's score meet here.
    wide = per_review.groupBy("review_id").agg(scores.alias("scores"), F.max("positive").alias("positive"))
    base = F.get(F.filter("scores", lambda s: s["candidate_id"] == baseline), F.lit(0))["score"]
    pairs = wide.withColumn("base", base).select("positive", "base", F.inline("scores"))
    pairs = stored(pairs.withColumn("both", F.col("base").isNotNull()), "paired-scores")

    shared = pairs.where("both")
    sides = F.array(*[F.struct(F.lit(own).alias("own"), F.col(c).alias("score")) for own, c in ((True, "score"), (False, "base"))])
    counts = (
        shared.select("candidate_id", "positive", F.inline(sides).alias("own", "side"))
        .groupBy("candidate_id", "own", "side")
        .agg(F.count_if("positive").alias("pos"), F.count_if(~F.col("positive")).alias("neg"))
    )
    ranked = running_totals(counts, ["candidate_id", "own"], "side", ["pos", "neg"])
    totals = shared.groupBy("candidate_id").agg(
        F.count_if("positive").alias("P"), F.count_if(~F.col("positive")).alias("N")
    )
    placed = ranked.join(totals, "candidate_id").select(
        "candidate_id",
        "own",
        "side",
        F.when(F.col("N") > 0, (F.col("neg_before") + F.col("neg") / 2) / F.col("N")).alias("if_positive"),
        F.when(F.col("P") > 0, (F.col("P") - F.col("pos_before") - F.col("pos") / 2) / F.col("P")).alias("if_negative"),
    )
    # One row per candidate and distinct score; of known size, so that small tables are broadcast.
    placed = stored(placed, "placements")
    for own, score, name in ((True, "score", "placement"), (False, "base", "base_placement")):
        side = placed.where(F.col("own") == own).select(
            "candidate_id", F.col("side").alias(score), F.struct("if_positive", "if_negative").alias(name)
        )
        shared = shared.join(side, ["candidate_id", score])
        shared = shared.withColumn(name, F.when(F.col("positive"), F.col(name)["if_positive"]).otherwise(F.col(name)["if_negative"]))

    gain = F.col("placement") - F.col("base_placement")
    per_class = lambda f, value: [f(F.when(F.col("positive") == p, value)) for p in (True, False)]
    squared_error = lambda value: sum(
        v / n for v, n in zip(per_class(F.var_samp, value), per_class(F.count, F.lit(1)), strict=True)
    )
    compared = shared.groupBy("candidate_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        per_class(F.avg, F.col("placement"))[0].alias("auc"),
        F.sqrt(squared_error(F.col("placement"))).alias("auc_error"),
        per_class(F.avg, gain)[0].alias("difference"),
        F.sqrt(squared_error(gain)).alias("difference_error"),
    )
    other = F.col("candidate_id") != baseline
    ends = lambda value, shown: [
        F.when(shown, F.col(value) + sign * ERRORS * F.col(f"{value}_error")).alias(f"{value}_{end}") for end, sign in (("low", -1), ("high", 1))
    ]
    return pairs.select("candidate_id").distinct().join(compared, "candidate_id", "left").select(
        "candidate_id",
        F.coalesce("reviews", F.lit(0)).alias("reviews"),
        "auc",
        *ends("auc", F.lit(True)),
        F.when(other, F.col("difference")).alias("difference"),
        *ends("difference", other),
    )
