"""Calendar columns and review counts by year, month and weekday."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label
from stargaze.functions.dates import calendar_columns, parse_review_date, utc_day
from stargaze.operators.cleaning import drop_missing


def add_calendar_columns(df: DataFrame, date_col: str = "review_date") -> DataFrame:
    """Add parsed date, year, month, year-month, day name and weekend flag."""
    return df.withColumns(calendar_columns(date_col))


def dated_usable_reviews(df: DataFrame, date_col: str = "review_date", min_year: int = 2000) -> DataFrame:
    """Usable reviews with a valid review date in ``min_year`` or later.

    Every row counts, repeats included; rows with an invalid date are left out.
    """
    d = parse_review_date(date_col)
    return drop_missing(df).where(F.year(d) >= min_year)


def yearly_counts(df: DataFrame, date_col: str = "review_date", min_year: int = 2000) -> DataFrame:
    """Usable reviews per calendar year from ``min_year`` on, ordered by year."""
    dated = dated_usable_reviews(df, date_col, min_year)
    year = F.year(parse_review_date(date_col)).alias("review_year")
    return (
        dated.groupBy(year)
        .agg(F.count(F.lit(1)).alias("review_count"))
        .orderBy("review_year")
    )


def monthly_counts(df: DataFrame, date_col: str = "review_date", min_year: int = 2000) -> DataFrame:
    """Usable and positive reviews per calendar month from ``min_year`` on."""
    dated = dated_usable_reviews(df, date_col, min_year)
    month = F.date_format(parse_review_date(date_col), "yyyy-MM").alias("review_yearmonth")
    positive = binary_label("star_rating") == 1.0
    return (
        dated.groupBy(month)
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(positive).alias("positive"))
        .withColumn("positive_share", F.col("positive") / F.col("reviews"))
        .orderBy("review_yearmonth")
    )


def weekday_counts(df: DataFrame, date_col: str = "review_date") -> DataFrame:
    """Usable reviews per day of week of a valid review date, with the weekend flag."""
    cal = calendar_columns(date_col)
    usable = drop_missing(df).where(cal["review_date_parsed"].isNotNull())
    positive = binary_label("star_rating") == 1.0
    return (
        usable.groupBy(cal["review_dayofweek"].alias("review_dayofweek"), cal["review_weekend"].alias("review_weekend"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg(positive.cast("double")).alias("positive_share"))
        .orderBy("review_dayofweek")
    )


def landing_lag_by_file(df: DataFrame, late_days: int = 30, date_col: str = "review_date") -> DataFrame:
    """Per landing file: how long after their review date its reviews landed.

    Counts rows with a valid date, the largest lag in days, and rows landing
    more than ``late_days`` after their date (with their share). One
    aggregation, partial per task, so a file holding most rows is not a hot spot.
    """
    d = parse_review_date(date_col)
    lag = F.datediff(utc_day("landed_at"), d)
    return df.groupBy("source_file").agg(
        F.max("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count(d).alias("rows_dated"),
        F.max(lag).alias("max_lag_days"),
        F.count_if(lag > late_days).alias("late_rows"),
    ).withColumn("late_share", F.when(F.col("rows_dated") > 0, F.col("late_rows") / F.col("rows_dated")))


def late_reviews_by_year(df: DataFrame, late_days: int = 30, min_year: int = 2000) -> DataFrame:
    """Per review year: usable reviews and those landing more than ``late_days`` late.

    The lag is the UTC landing day minus the review date. Works on batch and
    streaming input alike; the state of a stream is one counter per year.
    """
    d = parse_review_date("review_date")
    late = F.datediff(utc_day("landed_at"), d) > late_days
    dated = drop_missing(df).where(F.year(d) >= min_year)
    return dated.groupBy(F.year(d).alias("review_year")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(late).alias("late_reviews")
    )
