"""Calibrated probabilities: isotonic regression of outcomes on scores.

Scores are counted and cut into slices by range. Neighbouring scores whose
outcomes fall as the score rises are pooled within every slice first, then
across slices. Pooling in parts gives the same levels as pooling at once, and
since levels are different fractions of whole numbers of rows, n rows leave no
more than about n^(2/3) of them for the second pass.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.operators.ranking import running_totals
from stargaze.sources.storage import stored

# What runs in tasks travels by value, so executors need not have this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POOLS = "candidate_id int, low double, high double, n bigint, positives bigint"


def _pool(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Merge neighbours until levels rise; rows come by candidate and score."""
    pools: list[list] = []
    for part in parts:
        for candidate, low, high, n, positives in part.itertuples(index=False, name=None):
            if pools and pools[-1][0] != candidate:
                yield pd.DataFrame(pools, columns=part.columns)
                pools = []
            pools.append([candidate, low, high, n, positives])
            while len(pools) > 1 and pools[-2][4] * pools[-1][3] >= pools[-1][4] * pools[-2][3]:
                _, _, high, n, positives = pools.pop()
                pools[-1][2:] = [high, pools[-1][3] + n, pools[-1][4] + positives]
    if pools:
        yield pd.DataFrame(pools, columns=part.columns)


def calibration_curves(scored: DataFrame) -> DataFrame:
    """Each candidate's curve, learned from ``scored`` (candidate_id, probability, label).

    One row per level: candidate_id, ``step`` (from 1), ``low`` and ``high``
    (least and greatest probability on it), ``level``, and ``next_low`` and
    ``next_level`` of the step above. Levels never fall as the probability
    rises and are closest to the outcomes in squares. Null probabilities are
    left out.
    """
    probability = F.col("probability")
    counts = (
        scored.where(probability.isNotNull()).groupBy("candidate_id", "probability")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1.0).alias("positives"))
        .select(F.col("candidate_id").cast("int"), probability.alias("low"), probability.alias("high"), "n", "positives")
    )
    sliced = counts.repartitionByRange("candidate_id", "low").sortWithinPartitions("candidate_id", "low")
    pools = sliced.mapInPandas(_pool, POOLS)
    pools = pools.repartition("candidate_id").sortWithinPartitions("candidate_id", "low").mapInPandas(_pool, POOLS)
    order = Window.partitionBy("candidate_id").orderBy("low")
    curve = pools.select(
        "candidate_id", F.row_number().over(order).alias("step"), "low", "high", (F.col("positives") / F.col("n")).alias("level")
    )
    return curve.withColumns({"next_low": F.lead("low").over(order), "next_level": F.lead("level").over(order)})


def calibrate(scored: DataFrame, curves: DataFrame) -> DataFrame:
    """``scored`` with ``calibrated``, its candidate's curve at its probability.

    Between two steps the curve is linear. Below the lowest step it stays level,
    as above the highest. Null without a curve or a probability. ``curves``
    should be a stored table, since it is read twice.
    """
    # A score's step is the number of steps that start at or below it.
    starts = curves.select("candidate_id", F.col("low").alias("probability"), F.lit(1).cast("long").alias("starts"))
    asked = scored.where("probability IS NOT NULL").select("candidate_id", "probability", F.lit(0).cast("long").alias("starts"))
    scores = asked.unionByName(starts).groupBy("candidate_id", "probability").agg(F.sum("starts").alias("starts"))
    placed = running_totals(scores, ["candidate_id"], "probability", ["starts"]).select(
        "candidate_id", "probability", F.greatest(F.col("starts_before") + F.col("starts"), F.lit(1)).cast("int").alias("step")
    )
    p = F.col("probability")
    share = (p - F.col("high")) / (F.col("next_low") - F.col("high"))
    between = F.col("level") + (F.col("next_level") - F.col("level")) * share
    # Rounding must not lift a value above the next level.
    value = F.when((p > F.col("high")) & F.col("next_low").isNotNull(), F.least(between, "next_level")).otherwise(F.col("level"))
    values = placed.join(curves, ["candidate_id", "step"]).select("candidate_id", "probability", value.alias("calibrated"))
    return scored.join(stored(values, "calibrated-scores"), ["candidate_id", "probability"], "left").select(*scored.columns, "calibrated")
