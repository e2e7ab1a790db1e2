"""Neighbouring words and what they tell about the rating."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label
from stargaze.functions.text import word_tokens
from stargaze.operators.cleaning import drop_missing
from stargaze.sources.storage import stored

MIN_REVIEWS = 5


def sentiment_pairs(df: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Pairs of neighbouring words in at least ``min_reviews`` reviews, with their share of positive reviews.

    ``first_share`` and ``second_share`` are the shares among all reviews with
    either word. Words and pairs are counted in one pass over the texts and
    folded in every task. Words hold no blank, so a pair is its two words with
    a blank between them.
    """
    words = F.col("words")
    neighbours = F.zip_with(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, 2, F.size(words)), lambda a, b: F.concat_ws(" ", a, b)
    )
    read = drop_missing(df).select(word_tokens("review_body").alias("words"), binary_label().alias("label"))
    terms = read.select("label", F.explode(F.array_distinct(F.concat(words, neighbours))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("label") == 1.0).alias("positive_reviews"))
    # Both words of a frequent pair are frequent themselves.
    counts = stored(counts.where(F.col("reviews") >= min_reviews).withColumn("share", F.col("positive_reviews") / F.col("reviews")), "terms")
    single = lambda name: counts.where(~F.contains("term", F.lit(" "))).select(
        F.col("term").alias(f"{name}_word"), F.col("share").alias(f"{name}_share")
    )
    pairs = counts.where(F.contains("term", F.lit(" "))).select(
        F.substring_index("term", " ", 1).alias("first_word"), F.substring_index("term", " ", -1).alias("second_word"),
        "reviews", "positive_reviews", F.col("share").alias("positive_share"),
    )
    return pairs.join(single("first"), "first_word").join(single("second"), "second_word").select(
        "first_word", "second_word", "reviews", "positive_reviews", "positive_share", "first_share", "second_share"
    )
