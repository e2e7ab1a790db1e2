"""Cleaning landed reviews and deriving the model's input columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label, is_missing, to_double
from stargaze.functions.text import strip_non_ascii, word_count
from stargaze.schema import REQUIRED_COLUMNS

CLEAN_TEXT = {"review_headline": "clean_review_headline", "review_body": "clean_review_body"}


def drop_missing(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Keep rows where every required column is present (not NULL, not NaN).

    The empty string and blanks-only text count as present. The predicate
    is plain ``IS NOT NULL`` on text, so it pushes into the Parquet scan.
    """
    required = list(required or REQUIRED_COLUMNS)
    keep = None
    for name in required:
        present = ~is_missing(df, name)
        keep = present if keep is None else keep & present
    return df.where(keep)


def add_clean_text(df: DataFrame, text_cols: dict[str, str] | None = None) -> DataFrame:
    """Add ASCII-only copies of the text columns, keeping the originals."""
    text_cols = dict(text_cols or CLEAN_TEXT)
    return df.withColumns({out: strip_non_ascii(src) for src, out in text_cols.items()})


def clean_reviews(
    df: DataFrame, required: list[str] | None = None, text_cols: dict[str, str] | None = None
) -> DataFrame:
    """Drop rows missing a required column, then add ASCII-only text copies."""
    return add_clean_text(drop_missing(df, required), text_cols)


def missing_counts(df: DataFrame, columns: list[str]) -> dict:
    """Aggregate expressions counting missing values per column."""
    return {name: F.count_if(is_missing(df, name)) for name in columns}


def cleaning_audit(df: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Audit of a cleaning run as (stage, measure, value) rows, value as text.

    Stage 'before' counts missing required values over all rows; stage
    'after' counts them over the kept rows and reports count, min and max
    of each clean text column, comparing UTF-8 bytes. Computed in one
    aggregation over one scan.
    """
    required = list(required or REQUIRED_COLUMNS)
    kept = None
    for name in required:
        present = ~is_missing(df, name)
        kept = present if kept is None else kept & present
    aggs = []
    for name in required:
        miss = is_missing(df, name)
        aggs.append(F.count_if(miss).alias(f"before|missing_{name}"))
        aggs.append(F.count_if(kept & miss).alias(f"after|missing_{name}"))
    for src, out in CLEAN_TEXT.items():
        clean = F.when(kept, strip_non_ascii(src))
        aggs.append(F.count(clean).alias(f"after|count_{out}"))
        # Binary comparison orders by UTF-8 bytes whatever the session collation.
        aggs.append(F.min(clean.cast("binary")).alias(f"after|min_{out}"))
        aggs.append(F.max(clean.cast("binary")).alias(f"after|max_{out}"))
    wide = df.agg(*aggs)
    entries = []
    for name in wide.columns:
        stage, measure = name.split("|")
        value = F.col(f"`{name}`").cast("string")
        entries.append(F.struct(F.lit(stage).alias("stage"), F.lit(measure).alias("measure"), value.alias("value")))
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def select_model_inputs(df: DataFrame) -> DataFrame:
    """Modelling columns of each usable review.

    Votes and word count become doubles (each vote column from itself), the
    texts get ASCII-only copies, and ``label`` is 1.0 for a rating of 4 or
    more. Rows missing rating or body are dropped first.
    """
    usable = drop_missing(df)
    return usable.select(
        "review_id",
        "star_rating",
        to_double("total_votes").alias("total_votes"),
        to_double("helpful_votes").alias("helpful_votes"),
        "vine",
        "verified_purchase",
        "product_category",
        strip_non_ascii("review_headline").alias("clean_review_headline"),
        strip_non_ascii("review_body").alias("clean_review_body"),
        word_count("review_body").cast("double").alias("review_body_wordcount"),
        binary_label("star_rating").alias("label"),
    )


def filter_min_chars(df: DataFrame, text_col: str = "clean_review_body", minimum: int = 10) -> DataFrame:
    """Keep rows whose text is longer than ``minimum`` characters (NULL fails)."""
    return df.where(F.length(text_col) > minimum)


def filter_min_words(df: DataFrame, count_col: str = "word_count", minimum: int = 5) -> DataFrame:
    """Keep rows whose word count is above ``minimum``."""
    return df.where(F.col(count_col) > minimum)


def length_by_rating(df: DataFrame, min_chars: int = 10, min_words: int = 5) -> DataFrame:
    """Body length and word counts of usable reviews per star rating.

    For each rating: reviews, mean word count (pieces between single
    spaces of the raw body), mean length of the ASCII-only body, and the
    shares that a minimum-length filter (more than ``min_chars`` characters)
    and a minimum-words filter (more than ``min_words`` pieces) would drop.
    """
    usable = drop_missing(df)
    words = word_count("review_body")
    chars = F.coalesce(F.length(strip_non_ascii("review_body")), F.lit(0))
    return (
        usable.groupBy("star_rating")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.avg(words).alias("avg_word_count"),
            F.avg(chars).alias("avg_body_chars"),
            F.avg((chars <= min_chars).cast("double")).alias("short_body_share"),
            F.avg((words <= min_words).cast("double")).alias("few_words_share"),
        )
        .orderBy("star_rating")
    )
