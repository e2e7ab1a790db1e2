"""When something happened to a product: rating shifts and bursts of reviews.

Reviews are folded to one row per product and review date before anything is
ordered. A product has at most one row per calendar day, however many reviews
it has, so windows over its days are small. Comparisons use whole numbers, so
that ties are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.dates import parse_review_date
from stargaze.operators.history import one_rating_per_review
from stargaze.sources.storage import stored

FIRST_DATE = "2000-01-01"


def dated_ratings(df: DataFrame) -> DataFrame:
    """(product_id, customer_id, star_rating, day) of each review with a product and a valid date from 2000 on.

    A review counts once, as last delivered.
    """
    latest = one_rating_per_review(df, more=("review_date",))
    day = parse_review_date("review_date")
    return latest.select("product_id", "customer_id", "star_rating", day.alias("day")).where(
        F.col("product_id").isNotNull() & (F.col("day") >= FIRST_DATE)
    )


def _daily(ratings: DataFrame) -> DataFrame:
    """Reviews and stars per product and day, with the sums before the day and in all."""
    product = Window.partitionBy("product_id")
    earlier = product.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = ratings.groupBy("product_id", "day").agg(F.count(F.lit(1)).alias("c"), F.sum("star_rating").alias("stars"))
    return days.withColumns(
        {
            "c_before": F.coalesce(F.sum("c").over(earlier), F.lit(0)),
            "stars_before": F.coalesce(F.sum("stars").over(earlier), F.lit(0)),
            "n": F.sum("c").over(product),
            "s": F.sum("stars").over(product),
            "first_day": F.min("day").over(product),
            "last_day": F.max("day").over(product),
        }
    )


def rating_shifts(df: DataFrame) -> DataFrame:
    """The day that parts each product's ratings best into an earlier and a later level.

    Strength is the squared difference of both means, weighted by the sizes of
    both parts. Products whose mean is the same before and after every day have
    no row.
    """
    days = _daily(dated_ratings(df)).where("c_before > 0")
    wide = lambda c: F.col(c).cast("decimal(19, 0)")
    difference = (wide("n") * wide("stars_before") - wide("c_before") * wide("s")).cast("double")
    n, before = F.col("n").cast("double"), F.col("c_before").cast("double")
    # The parts' sizes come last, so that equal fractions of whole numbers give equal results.
    strength = difference * difference / (before * (n - before)) / n
    best = F.max_by(F.struct("day", "strength", "n", "s", "c_before", "stars_before"), F.struct("strength", -F.unix_date("day")))
    found = days.withColumn("strength", strength).where("strength > 0").groupBy("product_id").agg(best.alias("b"))
    after = F.col("b.n") - F.col("b.c_before")
    return found.select(
        "product_id",
        F.col("b.day").alias("shift_date"),
        "b.strength",
        F.col("b.c_before").alias("reviews_before"),
        after.alias("reviews_after"),
        (F.col("b.stars_before") / F.col("b.c_before")).alias("mean_before"),
        ((F.col("b.s") - F.col("b.stars_before")) / after).alias("mean_after"),
    )


def review_bursts(df: DataFrame) -> DataFrame:
    """Each product's span of days with the most reviews beyond twice its usual rate.

    Ties go to the earliest start, then the earliest end. ``reviewers`` counts
    the different customers within the burst. Products without such an excess
    have no row.
    """
    ratings = stored(dated_ratings(df), "dated-ratings")
    days = _daily(ratings).withColumn("length", F.datediff("last_day", "first_day") + 1)
    # Both ends of the best span have reviews. Its excess, times the product's length in days, is the
    # difference of two terms: one that depends on its last day and one that depends on its first.
    at = F.datediff("day", "first_day")
    opening = F.struct(
        (F.col("length") * F.col("c_before") - 2 * F.col("n") * at).alias("level"), "day", "c_before", "stars_before"
    )
    so_far = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.col("length") * (F.col("c_before") + F.col("c")) - 2 * F.col("n") * (at + 1)
    spans = days.withColumn("o", F.min(opening).over(so_far)).withColumn("excess", closing - F.col("o.level"))
    order = F.struct(F.col("excess"), -F.unix_date("o.day"), -F.unix_date("day"))
    reviews = F.col("c_before") + F.col("c") - F.col("o.c_before")
    stars = F.col("stars_before") + F.col("stars") - F.col("o.stars_before")
    span = F.struct(
        F.col("o.day").alias("first_date"), F.col("day").alias("last_date"), reviews.alias("reviews"), stars.alias("stars"),
        (F.col("excess") / F.col("length")).alias("excess"), "n", "s",
    )
    bursts = spans.where("excess > 0").groupBy("product_id").agg(F.max_by(span, order).alias("b")).select("product_id", "b.*")
    # Of known size, so that the planner can tell whether the reviews must move.
    bursts = stored(bursts, "bursts")
    inside = ratings.join(bursts.select("product_id", "first_date", "last_date"), "product_id").where(
        "customer_id IS NOT NULL AND day BETWEEN first_date AND last_date"
    )
    # Customers are made distinct first, so that a product with most reviews is counted by many tasks.
    people = inside.select("product_id", "customer_id").distinct().groupBy("product_id").agg(F.count(F.lit(1)).alias("reviewers"))
    others = F.col("n") - F.col("reviews")
    return bursts.join(people, "product_id", "left").select(
        "product_id",
        "first_date",
        "last_date",
        "reviews",
        "excess",
        F.coalesce("reviewers", F.lit(0)).alias("reviewers"),
        (F.col("stars") / F.col("reviews")).alias("mean_rating"),
        F.when(others > 0, (F.col("s") - F.col("stars")) / others).alias("other_mean_rating"),
    )
