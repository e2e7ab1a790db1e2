"""Repeatable sampling and train/test/fold assignment keyed by review_id.

Membership is a pure function of the key, so it is the same on every run,
partitioning and cluster size, copies of a review stay together, and the
assignment costs one projection (no shuffle). Sample, split and fold use
different salts, so the sample is not correlated with the split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargaze.functions.keys import key_bucket, key_fraction


def sample_by_key(df: DataFrame, key: str = "review_id", fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Rows whose key falls in the first ``fraction`` of the 'sample' buckets."""
    return df.where(key_fraction(key, "sample", seed) < F.lit(fraction))


def split_column(key: str = "review_id", train_fraction: float = 0.7, seed: int = 42) -> Column:
    """'train' for about ``train_fraction`` of keys, else 'test'."""
    return F.when(key_fraction(key, "split", seed) < F.lit(train_fraction), F.lit("train")).otherwise(F.lit("test"))


def fold_column(key: str = "review_id", folds: int = 3, seed: int = 42) -> Column:
    """Fold 1 to ``folds`` from the key's 'fold' bucket."""
    return (F.pmod(key_bucket(key, "fold", seed), F.lit(folds)) + 1).cast("int")


def assign_split(
    df: DataFrame, key: str = "review_id", train_fraction: float = 0.7, folds: int = 3, seed: int = 42
) -> DataFrame:
    """Add ``split`` ('train' or 'test') and ``fold`` (1..folds on train rows)."""
    split = split_column(key, train_fraction, seed)
    return df.withColumn("split", split).withColumn(
        "fold", F.when(F.col("split") == "train", fold_column(key, folds, seed))
    )


def train_test(
    df: DataFrame, key: str = "review_id", train_fraction: float = 0.7, folds: int = 3, seed: int = 42
) -> tuple[DataFrame, DataFrame]:
    """Disjoint training and test rows; training rows carry their fold."""
    assigned = assign_split(df, key, train_fraction, folds, seed)
    return assigned.where(F.col("split") == "train"), assigned.where(F.col("split") == "test").drop("fold")


def sample_rows(df: DataFrame, fraction: float = 0.1, seed: int = 42, key: str | None = None) -> DataFrame:
    """Bernoulli sample without replacement.

    With a key the sample is repeatable whatever the partitioning; without
    one it is Spark's seeded per-partition sample, which is only repeatable
    for the same partitioning of the same input.
    """
    if key is not None:
        return sample_by_key(df, key, fraction, seed)
    return df.sample(withReplacement=False, fraction=fraction, seed=seed)


def split_rows(
    df: DataFrame, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42, key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Disjoint two-way split; keyed by hash when a key is given, else ``randomSplit``."""
    if key is not None:
        assigned = df.withColumn("_split", split_column(key, weights[0] / sum(weights), seed))
        return (
            assigned.where(F.col("_split") == "train").drop("_split"),
            assigned.where(F.col("_split") == "test").drop("_split"),
        )
    first, second = df.randomSplit(list(weights), seed=seed)
    return first, second
