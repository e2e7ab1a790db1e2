"""Counting different reviewers over any span of months from stored sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.dates import parse_review_date
from stargaze.operators.cleaning import drop_missing

#: 2^14 registers: a standard error of 0.8%. Small sets are counted exactly.
REGISTERS_LOG2 = 14
FIRST_DATE = "2000-01-01"


def monthly_reviewers(df: DataFrame) -> DataFrame:
    """(product_id, review_month, reviewers): a sketch of each month's customers.

    Sketches are built in every task and merged, so a product or month may hold
    any share of the rows. Their union counts customers of several months once.
    """
    day = parse_review_date("review_date")
    dated = drop_missing(df).where("product_id IS NOT NULL AND customer_id IS NOT NULL").where(day >= FIRST_DATE)
    return dated.groupBy("product_id", F.trunc(day, "month").alias("review_month")).agg(
        F.hll_sketch_agg("customer_id", REGISTERS_LOG2).alias("reviewers")
    )


def reviewers_between(monthly: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """(product_id, reviewers): different customers of each product from one month to another."""
    span = monthly.where(F.col("review_month").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date")))
    return span.groupBy("product_id").agg(F.hll_sketch_estimate(F.hll_union_agg("reviewers")).alias("reviewers"))


def active_reviewers(monthly: DataFrame) -> DataFrame:
    """Different reviewers per product in each month, in the 12 months ending with it, and so far.

    A product has one row per month, so its window is small.
    """
    month = F.months_between("review_month", F.lit(FIRST_DATE).cast("date")).cast("int")
    upto = Window.partitionBy("product_id").orderBy(month)
    people = lambda window: F.hll_sketch_estimate(F.hll_union_agg("reviewers").over(window))
    return monthly.select(
        "product_id",
        "review_month",
        F.hll_sketch_estimate("reviewers").alias("month_reviewers"),
        people(upto.rangeBetween(-11, Window.currentRow)).alias("year_reviewers"),
        people(upto.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("total_reviewers"),
    )
