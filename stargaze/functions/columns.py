"""Null checks, casts and the binary label."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_missing(df: DataFrame, name: str) -> Column:
    """True when the value is NULL, or NaN for floating-point columns.

    NaN is only tested on float columns: text such as 'NaN' is a value.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def to_double(c) -> Column:
    """Cast to double, NULL on values that do not convert."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast("double")


def binary_label(rating="star_rating", threshold: int = 4) -> Column:
    """1.0 when the rating is at least the threshold, else 0.0 (NULL gives 0.0)."""
    rating = F.col(rating) if isinstance(rating, str) else rating
    return F.when(rating >= threshold, F.lit(1.0)).otherwise(F.lit(0.0))


def strict_integer(c, spark_type: str) -> Column:
    """Parse text made of an optional minus sign and digits; else NULL.

    Values outside the range of ``spark_type`` also give NULL.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(r"^-?[0-9]+\z"), c.try_cast(spark_type))
