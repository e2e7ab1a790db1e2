"""How helpful readers find reviews."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.operators.cleaning import drop_missing


def helpfulness_by_rating(df: DataFrame) -> DataFrame:
    """Share of helpful votes among all votes per star rating and verified flag.

    Vote counts are running totals, so each review counts with its latest
    delivery only. Reviews without votes, or with an unknown number of helpful
    ones, are left out. Only narrow columns are folded per review.
    """
    flag = F.upper(F.trim("verified_purchase"))
    verified = F.when(flag == "Y", True).when(flag == "N", False)
    votes = F.struct("star_rating", verified.alias("verified"), "helpful_votes", "total_votes")
    latest = drop_missing(df).groupBy("review_id").agg(F.max_by(votes, F.struct("landed_at", "source_file")).alias("r"))
    counted = latest.select("r.*").where((F.col("total_votes") >= 1) & F.col("helpful_votes").isNotNull())
    return (
        counted.groupBy("star_rating", "verified")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.sum("helpful_votes").alias("helpful_votes"),
            F.sum("total_votes").alias("total_votes"),
        )
        .withColumn("helpful_share", F.col("helpful_votes") / F.col("total_votes"))
    )
