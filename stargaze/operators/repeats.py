"""Telling rows with repeated keys from the rest, which need not be moved."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.sources.storage import stored


def split_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key occurs once, and those whose key occurs again.

    Only the key columns are grouped. The repeated keys are written to a table
    of known size, so that while they are few they filter the wide rows where
    those are read. NULL keys equal each other.
    """
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    repeated = stored(repeated.select(*[F.col(k).alias(f"_key_{k}") for k in keys]), "repeated-keys")
    same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(repeated[f"_key_{k}"]) for k in keys])
    return df.join(repeated, same, "left_anti"), df.join(repeated, same, "left_semi")
