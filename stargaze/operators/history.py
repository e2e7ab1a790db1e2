"""What was known of a review's product and reviewer before it landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.operators.cleaning import drop_missing
from stargaze.sources.storage import stored

KEYS = ["product_id", "customer_id"]


def one_rating_per_review(df: DataFrame, first: bool = False, more: tuple[str, ...] = ()) -> DataFrame:
    """(review_id, product_id, customer_id, star_rating, landed_at, more...) of each usable review.

    A review counts once, as last delivered, or as ``first`` delivered. No text
    is moved.
    """
    columns = [*KEYS, "star_rating", "landed_at", *more]
    pick = F.min_by if first else F.max_by
    usable = drop_missing(df).select("review_id", "source_file", *columns)
    chosen = pick(F.struct(*columns), F.struct("landed_at", "source_file"))
    return usable.groupBy("review_id").agg(chosen.alias("r")).select("review_id", "r.*")


def ratings_before(reviews: DataFrame, key: str) -> DataFrame:
    """(key, landed_at, reviews, mean): ratings per key landed strictly before each instant.

    Reviews are folded to one row per key and landing instant first. There are
    as many instants as landing files, so the window of even the most reviewed
    product stays small.
    """
    landed = reviews.where(F.col(key).isNotNull()).groupBy(key, "landed_at").agg(
        F.count(F.lit(1)).alias("n"), F.sum("star_rating").alias("stars")
    )
    earlier = Window.partitionBy(key).orderBy("landed_at").rowsBetween(Window.unboundedPreceding, -1)
    n, stars = F.sum("n").over(earlier), F.sum("stars").over(earlier)
    return landed.select(key, "landed_at", F.coalesce(n, F.lit(0)).alias("reviews"), (stars / n).alias("mean"))


def rating_history(df: DataFrame) -> DataFrame:
    """Earlier ratings of every usable review's product and of its reviewer.

    Each review counts once, with its first delivery, and sees only reviews
    that landed strictly earlier. Without any, the number is 0 and the mean
    null, as for a missing product or customer.
    """
    # Written once: the reviews are read for themselves and for both histories.
    reviews = stored(one_rating_per_review(df, first=True), "first-ratings")
    out = reviews
    for key in KEYS:
        name = key.removesuffix("_id")
        before = ratings_before(reviews, key).withColumnsRenamed(
            {"reviews": f"{name}_prior_reviews", "mean": f"{name}_prior_mean"}
        )
        out = out.join(before, [key, "landed_at"], "left")
    number = lambda name: F.coalesce(f"{name}_prior_reviews", F.lit(0)).cast("bigint").alias(f"{name}_prior_reviews")
    return out.select(
        "review_id", "landed_at", number("product"), "product_prior_mean", number("customer"), "customer_prior_mean"
    )
