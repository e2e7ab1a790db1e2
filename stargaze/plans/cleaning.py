"""Cleaning, selection, tokenising and sampling jobs over the landed reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.functions.text import strip_non_ascii, word_count
from stargaze.operators import cleaning, features, sampling
from stargaze.functions.keys import key_bucket
from stargaze.plans.reports import landed_reviews
from stargaze.plans.sqlparts import USABLE, bucket, clean, words
from stargaze.sources.zones import session_workspace


def clean_table(spark: SparkSession, input_path: str, output_path: str, mode: str = "errorifexists") -> dict:
    """Clean one landed table and write it as Parquet; fails if it exists by default.

    Returns the audit: missing rating and body before the drop (a scan of
    those two columns of the input) and after it, with count, min and max of
    the clean texts (a scan of the written table's text columns).
    """
    df = spark.read.parquet(input_path)
    cleaning.clean_reviews(df).write.mode(mode).parquet(output_path)
    before = df.agg(
        F.count_if(F.col("star_rating").isNull()).alias("missing_star_rating"),
        F.count_if(F.col("review_body").isNull()).alias("missing_review_body"),
    ).first()
    written = spark.read.parquet(output_path)
    aggs = [
        F.count_if(F.col("star_rating").isNull()).alias("missing_star_rating"),
        F.count_if(F.col("review_body").isNull()).alias("missing_review_body"),
    ]
    for c in ("clean_review_headline", "clean_review_body"):
        aggs += [F.count(c).alias(f"count_{c}"), F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    after = written.agg(*aggs).first()
    return {"before": before.asDict(), "after": after.asDict()}


def clean_landing_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the landed reviews into the cleaned zone and read the table back."""
    zones = session_workspace(spark, "clean")
    target = zones.cleaned_table("product_reviews")
    clean_table(spark, f"{tables_dir.rstrip('/')}/product_reviews.parquet", target)
    return spark.read.parquet(target)


def select_model_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modelling columns of every usable review."""
    return cleaning.select_model_inputs(landed_reviews(spark, tables_dir))


def filter_short_bodies(spark: SparkSession, tables_dir: str, minimum: int = 10) -> DataFrame:
    """Usable reviews whose ASCII-only body is longer than ``minimum`` characters."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    clean = usable.select("review_id", "source_file", strip_non_ascii("review_body").alias("clean_review_body"))
    kept = cleaning.filter_min_chars(clean, "clean_review_body", minimum)
    return kept.withColumn("body_chars", F.length("clean_review_body"))


def filter_few_words(spark: SparkSession, tables_dir: str, minimum: int = 5) -> DataFrame:
    """Usable reviews whose raw body has more than ``minimum`` space-separated pieces."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    counted = usable.select("review_id", "source_file", word_count("review_body").alias("word_count"))
    return cleaning.filter_min_words(counted, "word_count", minimum)


def tokenize_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model's word tokens of each usable review's cleaned body."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir)).select("review_id", "source_file", "review_body")
    return features.word_tokens_column(usable).select("review_id", "source_file", "tokens")


def tokenize_whitespace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each usable review's cleaned body split at every white-space character."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir)).select("review_id", "source_file", "review_body")
    return features.whitespace_tokens_column(usable).select("review_id", "source_file", "tokens")


def sample_reviews(spark: SparkSession, tables_dir: str, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """The repeatable modelling sample of landed reviews, keyed by review_id."""
    df = sampling.sample_by_key(landed_reviews(spark, tables_dir), "review_id", fraction, seed)
    return df.select("review_id", "source_file", "landed_at", key_bucket("review_id", "sample", seed).alias("bucket"))


def split_train_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training/test split and training folds of every usable review."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    return sampling.assign_split(usable).select("review_id", "source_file", "split", "fold")


# Expected results as SQL (DuckDB) for the jobs above.

CLEAN_LANDING_REVIEWS_SQL = f"""
SELECT *, {clean('review_headline')} AS clean_review_headline, {clean('review_body')} AS clean_review_body
FROM product_reviews WHERE {USABLE}
"""

SELECT_MODEL_INPUTS_SQL = f"""
SELECT review_id, star_rating, CAST(total_votes AS DOUBLE) AS total_votes,
       CAST(helpful_votes AS DOUBLE) AS helpful_votes, vine, verified_purchase, product_category,
       {clean('review_headline')} AS clean_review_headline, {clean('review_body')} AS clean_review_body,
       CAST({words('review_body')} AS DOUBLE) AS review_body_wordcount,
       CASE WHEN star_rating >= 4 THEN 1.0 ELSE 0.0 END AS label
FROM product_reviews WHERE {USABLE}
"""

FILTER_SHORT_BODIES_SQL = f"""
SELECT review_id, source_file, c AS clean_review_body, CAST(length(c) AS INTEGER) AS body_chars
FROM (SELECT review_id, source_file, {clean('review_body')} AS c FROM product_reviews WHERE {USABLE})
WHERE length(c) > 10
"""

FILTER_FEW_WORDS_SQL = f"""
SELECT review_id, source_file, w AS word_count
FROM (SELECT review_id, source_file, {words('review_body')} AS w FROM product_reviews WHERE {USABLE})
WHERE w > 5
"""

TOKENIZE_REVIEWS_SQL = f"""
SELECT review_id, source_file,
       regexp_extract_all(lower(coalesce({clean('review_body')}, '')), '[a-z0-9_]+') AS tokens
FROM product_reviews WHERE {USABLE}
"""

SAMPLE_REVIEWS_SQL = f"""
SELECT review_id, source_file, landed_at, {bucket('sample')} AS bucket
FROM product_reviews WHERE {bucket('sample')} / 4294967296.0 < 0.1
"""

SPLIT_TRAIN_TEST_SQL = f"""
SELECT review_id, source_file,
       CASE WHEN {bucket('split')} / 4294967296.0 < 0.7 THEN 'train' ELSE 'test' END AS split,
       CASE WHEN {bucket('split')} / 4294967296.0 < 0.7 THEN CAST(1 + {bucket('fold')} % 3 AS INTEGER) END AS fold
FROM product_reviews WHERE {USABLE}
"""

# Lower-cased clean body split at each white-space character; trailing empty
# tokens are dropped, and an empty body gives one empty token.
TOKENIZE_WHITESPACE_SQL = f"""
WITH t AS (SELECT review_id, source_file, lower(coalesce({clean('review_body')}, '')) AS body
           FROM product_reviews WHERE {USABLE}),
s AS (SELECT *, regexp_split_to_array(body, '[ \\t\\n\\x0B\\f\\r]') AS parts FROM t)
SELECT review_id, source_file,
       CASE WHEN body = '' THEN [''] ELSE
         coalesce(parts[1:list_max(list_filter(list_transform(range(1, len(parts) + 1),
                  lambda i: CASE WHEN parts[i] <> '' THEN i END), lambda x: x IS NOT NULL))], []) END AS tokens
FROM s
"""
