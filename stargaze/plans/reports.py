"""Reporting jobs over the landed review table: calendar counts, audits,
profiles and correlations. Each reads ``product_reviews`` from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.functions.text import word_count
from stargaze.plans.sqlparts import USABLE, bucket, clean, valid_date, words
from stargaze.operators import calendar, cleaning, correlation, helpfulness, products, profiling, sampling
from stargaze.schema import INTEGER_COLUMNS, REVIEW_COLUMNS
from stargaze.sources.tables import read_table
from stargaze.sources.zones import session_workspace

REVIEWS = "product_reviews"


def landed_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed review table."""
    return read_table(spark, tables_dir, REVIEWS)


def yearly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable reviews per calendar year of review date, 2000 on, ordered by year."""
    return calendar.yearly_counts(landed_reviews(spark, tables_dir))


def monthly_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable and positive reviews per calendar month, 2000 on."""
    return calendar.monthly_counts(landed_reviews(spark, tables_dir))


def weekday_review_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable reviews per day of week of a valid review date."""
    return calendar.weekday_counts(landed_reviews(spark, tables_dir))


def review_length_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body length, word counts and filter drop shares per star rating."""
    return cleaning.length_by_rating(landed_reviews(spark, tables_dir))


def helpfulness_by_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of helpful votes per star rating and verified flag."""
    return helpfulness.helpfulness_by_rating(landed_reviews(spark, tables_dir))


def product_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per product: reviews, mean rating, positive share and first and last review date."""
    return products.rating_summary(landed_reviews(spark, tables_dir))


def late_reviews_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review year from 2000 on: usable reviews and those landing over 30 days late."""
    return calendar.late_reviews_by_year(landed_reviews(spark, tables_dir)).orderBy("review_year")


def landing_lag_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file: reviews landing long after their review date."""
    return calendar.landing_lag_by_file(landed_reviews(spark, tables_dir))


def calendar_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar columns of every landed review, keyed by review and file."""
    df = calendar.add_calendar_columns(landed_reviews(spark, tables_dir))
    return df.select(
        "review_id",
        "source_file",
        "review_date_parsed",
        "review_year",
        "review_month",
        "review_yearmonth",
        "review_dayofweek",
        "review_weekend",
    )


def cleaning_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing rating and body before and after cleaning; clean-text count, min, max."""
    return cleaning.cleaning_audit(landed_reviews(spark, tables_dir))


def profile_landing_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per column of the landed review table.

    The same scan profiles every landing file; those rows are written to
    ``landing_file_profiles`` in the trusted zone of a new workspace.
    """
    whole, files = profiling.profile_table_and_files(landed_reviews(spark, tables_dir))
    files.write.parquet(session_workspace(spark, "profile").trusted_table("landing_file_profiles"))
    return whole


def profile_landing_reviews_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same profile computed separately for each landing file."""
    return profiling.profile_table(landed_reviews(spark, tables_dir), group_cols=["source_file"])


def profile_landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing file and column: rows, values present and missing."""
    return profiling.profile_by_file(landed_reviews(spark, tables_dir))


def approx_numeric_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact count, min and max with sketch quartiles of the integer columns."""
    return profiling.approx_quartiles(landed_reviews(spark, tables_dir), INTEGER_COLUMNS)


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` landed rows by review_id (bytes), landed_at, source_file."""
    df = landed_reviews(spark, tables_dir).select(*REVIEW_COLUMNS)
    return profiling.preview(df, [F.col("review_id").cast("binary"), "landed_at", "source_file"], n)


def _numeric_variables() -> dict:
    return {
        "star_rating": F.col("star_rating"),
        "helpful_votes": F.col("helpful_votes"),
        "total_votes": F.col("total_votes"),
        "word_count": word_count("review_body"),
    }


def review_numeric_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson matrix of rating, helpful votes, total votes and word count."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    return correlation.correlation_matrix(usable, _numeric_variables())


def sampled_numeric_correlations(spark: SparkSession, tables_dir: str, fraction: float = 0.1) -> DataFrame:
    """The same matrix estimated on the repeatable 10% sample of usable reviews."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    sample = sampling.sample_by_key(usable, "review_id", fraction)
    return correlation.correlation_matrix(sample, _numeric_variables())


def feature_slot_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correlations between category one-hot slots, total votes and word count."""
    usable = cleaning.drop_missing(landed_reviews(spark, tables_dir))
    slots = correlation.category_slots(usable)
    numeric = {
        "total_votes": F.coalesce(F.col("total_votes"), F.lit(0)),
        "word_count": word_count("review_body"),
    }
    return correlation.slot_correlation_matrix(usable, slots, numeric)


# Expected results as SQL (DuckDB) for the reports above.

_DATED = f"""
  SELECT *, {valid_date('review_date')} AS d FROM product_reviews WHERE {USABLE}
"""

YEARLY_REVIEW_COUNTS_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS review_year, count(*) AS review_count
FROM ({_DATED}) WHERE year(d) >= 2000 GROUP BY 1 ORDER BY 1
"""

MONTHLY_REVIEW_COUNTS_SQL = f"""
SELECT strftime(d, '%Y-%m') AS review_yearmonth, count(*) AS reviews,
       count(*) FILTER (WHERE star_rating >= 4) AS positive,
       count(*) FILTER (WHERE star_rating >= 4) / count(*) AS positive_share
FROM ({_DATED}) WHERE year(d) >= 2000 GROUP BY 1 ORDER BY 1
"""

WEEKDAY_REVIEW_COUNTS_SQL = f"""
SELECT strftime(d, '%a') AS review_dayofweek,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1.0 ELSE 0.0 END AS review_weekend,
       count(*) AS reviews, avg(CASE WHEN star_rating >= 4 THEN 1.0 ELSE 0.0 END) AS positive_share
FROM ({_DATED}) WHERE d IS NOT NULL GROUP BY 1, 2 ORDER BY 1
"""

CALENDAR_COLUMNS_SQL = f"""
SELECT review_id, source_file, d AS review_date_parsed, CAST(year(d) AS INTEGER) AS review_year,
       CAST(month(d) AS INTEGER) AS review_month, strftime(d, '%Y-%m') AS review_yearmonth,
       strftime(d, '%a') AS review_dayofweek,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 1.0 ELSE 0.0 END AS review_weekend
FROM (SELECT *, {valid_date('review_date')} AS d FROM product_reviews)
"""

CLEANING_AUDIT_SQL = f"""
WITH k AS (SELECT {clean('review_headline')} AS h, {clean('review_body')} AS b
           FROM product_reviews WHERE {USABLE})
SELECT 'before' AS stage, 'missing_star_rating' AS measure,
       CAST(count(*) FILTER (WHERE star_rating IS NULL) AS VARCHAR) AS value FROM product_reviews
UNION ALL SELECT 'before', 'missing_review_body',
       CAST(count(*) FILTER (WHERE review_body IS NULL) AS VARCHAR) FROM product_reviews
UNION ALL SELECT 'after', 'missing_star_rating', '0'
UNION ALL SELECT 'after', 'missing_review_body', '0'
UNION ALL SELECT 'after', 'count_clean_review_headline', CAST(count(h) AS VARCHAR) FROM k
UNION ALL SELECT 'after', 'min_clean_review_headline', min(h) FROM k
UNION ALL SELECT 'after', 'max_clean_review_headline', max(h) FROM k
UNION ALL SELECT 'after', 'count_clean_review_body', CAST(count(b) AS VARCHAR) FROM k
UNION ALL SELECT 'after', 'min_clean_review_body', min(b) FROM k
UNION ALL SELECT 'after', 'max_clean_review_body', max(b) FROM k
"""

_TYPES = {"customer_id": "bigint", "product_parent": "bigint", "star_rating": "int", "helpful_votes": "int",
          "total_votes": "int", "landed_at": "timestamp"}


def _profile_sql() -> str:
    parts = []
    any_null = " OR ".join(f"{c} IS NULL" for c in REVIEW_COLUMNS)
    for i, c in enumerate(REVIEW_COLUMNS):
        t = _TYPES.get(c, "string")
        integer = t in ("int", "bigint")
        if integer:
            stats = (
                f"avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
                f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
                f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max"
            )
        else:
            stats = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in ("mean", "stddev", "min", "q1", "median", "q3", "max"))
        parts.append(
            f"SELECT {i + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, count(*) AS row_count, "
            f"(SELECT count(*) FILTER (WHERE {any_null}) FROM product_reviews) AS rows_with_nulls, "
            f"count({c}) AS non_null, count(*) - count({c}) AS missing, {str(integer).lower()} AS is_integer, "
            f"false AS is_float, {stats} FROM product_reviews"
        )
    return "\nUNION ALL ".join(parts)


PROFILE_LANDING_REVIEWS_SQL = _profile_sql()

PROFILE_LANDING_FILES_SQL = "\nUNION ALL ".join(
    f"SELECT source_file, '{c}' AS column_name, count(*) AS row_count, count({c}) AS non_null, "
    f"count(*) - count({c}) AS missing FROM product_reviews GROUP BY source_file"
    for c in REVIEW_COLUMNS
    if c != "source_file"
)

PREVIEW_ROWS_SQL = """
SELECT * FROM product_reviews ORDER BY review_id, landed_at, source_file LIMIT 20
"""

_NUMERIC = {
    "star_rating": "star_rating",
    "helpful_votes": "helpful_votes",
    "total_votes": "total_votes",
    "word_count": words("review_body"),
}


def _corr_sql(where: str) -> str:
    names = list(_NUMERIC)
    cols = ", ".join(f"CAST({e} AS DOUBLE) AS {n}" for n, e in _NUMERIC.items())
    complete = " AND ".join(f"{n} IS NOT NULL" for n in names)
    pairs = "\nUNION ALL ".join(
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        + (f"CASE WHEN stddev_samp({a}) > 0 THEN 1.0 END" if a == b else
           f"CASE WHEN stddev_samp({a}) > 0 AND stddev_samp({b}) > 0 THEN covar_samp({a}, {b}) / (stddev_samp({a}) * stddev_samp({b})) END")
        + " AS corr FROM v"
        for a in names
        for b in names
    )
    return f"WITH v AS (SELECT * FROM (SELECT {cols} FROM product_reviews WHERE {where}) WHERE {complete})\n{pairs}"


REVIEW_NUMERIC_CORRELATIONS_SQL = _corr_sql(USABLE)


def _profile_by_file_sql() -> str:
    columns = [c for c in REVIEW_COLUMNS if c != "source_file"]
    any_null = " OR ".join(f"{c} IS NULL" for c in columns)
    parts = []
    for c in columns:
        t = _TYPES.get(c, "string")
        integer = t in ("int", "bigint")
        if integer:
            stats = (
                f"avg({c}) AS mean, stddev_samp({c}) AS stddev, CAST(min({c}) AS DOUBLE) AS min, "
                f"quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS median, "
                f"quantile_cont({c}, 0.75) AS q3, CAST(max({c}) AS DOUBLE) AS max"
            )
        else:
            stats = ", ".join(f"CAST(NULL AS DOUBLE) AS {n}" for n in ("mean", "stddev", "min", "q1", "median", "q3", "max"))
        parts.append(
            f"SELECT source_file, {REVIEW_COLUMNS.index(c) + 1} AS position, '{c}' AS column_name, '{t}' AS data_type, "
            f"count(*) AS row_count, n.rows_with_nulls, count({c}) AS non_null, count(*) - count({c}) AS missing, "
            f"{str(integer).lower()} AS is_integer, false AS is_float, {stats} "
            f"FROM product_reviews JOIN n USING (source_file) GROUP BY source_file, n.rows_with_nulls"
        )
    body = "\nUNION ALL ".join(parts)
    return (
        f"WITH n AS (SELECT source_file, count(*) FILTER (WHERE {any_null}) AS rows_with_nulls "
        f"FROM product_reviews GROUP BY source_file)\n{body}"
    )


PROFILE_LANDING_REVIEWS_BY_FILE_SQL = _profile_by_file_sql()


REVIEW_LENGTH_BY_RATING_SQL = f"""
SELECT star_rating, count(*) AS reviews, avg(w) AS avg_word_count, avg(c) AS avg_body_chars,
       avg(CASE WHEN c <= 10 THEN 1.0 ELSE 0.0 END) AS short_body_share,
       avg(CASE WHEN w <= 5 THEN 1.0 ELSE 0.0 END) AS few_words_share
FROM (SELECT star_rating, {words('review_body')} AS w, coalesce(length({clean('review_body')}), 0) AS c
      FROM product_reviews WHERE {USABLE})
GROUP BY star_rating ORDER BY star_rating
"""

LANDING_LAG_BY_FILE_SQL = f"""
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows, count(d) AS rows_dated,
       max(lag) AS max_lag_days, count(*) FILTER (WHERE lag > 30) AS late_rows,
       CASE WHEN count(d) > 0 THEN (count(*) FILTER (WHERE lag > 30)) / count(d) END AS late_share
FROM (SELECT source_file, landed_at, d, CAST(date_diff('day', d, CAST(landed_at AS DATE)) AS INTEGER) AS lag
      FROM (SELECT *, {valid_date('review_date')} AS d FROM product_reviews))
GROUP BY source_file
"""


SAMPLED_NUMERIC_CORRELATIONS_SQL = _corr_sql(f"{USABLE} AND {bucket('sample')} / 4294967296.0 < 0.1")


def _slot_corr_sql() -> str:
    from stargaze.plans.features import INDEX_CATEGORIES_SQL

    return f"""
WITH u AS (SELECT row_number() OVER () AS rid, * FROM product_reviews WHERE {USABLE}),
idx AS ({INDEX_CATEGORIES_SQL}),
widths AS (SELECT column_name, max(category_index) + 1 AS w FROM idx GROUP BY column_name),
offs AS (SELECT column_name,
                CASE column_name WHEN 'product_category' THEN 0
                                 WHEN 'vine' THEN (SELECT w FROM widths WHERE column_name = 'product_category')
                                 ELSE (SELECT sum(w) FROM widths WHERE column_name IN ('product_category', 'vine')) END AS o
         FROM widths),
slots AS (SELECT i.column_name, i.value, CAST(o.o + i.category_index AS INTEGER) AS pos,
                 CASE WHEN i.value IS NULL THEN i.column_name || '___unknown' ELSE i.column_name || '_' || i.value END AS name
          FROM idx AS i JOIN offs AS o USING (column_name)),
n AS (SELECT CAST(sum(w) AS INTEGER) AS k FROM widths),
vals AS (
  SELECT u.rid, s.pos, s.name,
         CASE WHEN (CASE s.column_name WHEN 'product_category' THEN u.product_category
                                       WHEN 'vine' THEN u.vine ELSE u.verified_purchase END) IS NOT DISTINCT FROM s.value
              THEN 1.0 ELSE 0.0 END AS x
  FROM u, slots AS s
  UNION ALL SELECT rid, (SELECT k FROM n), 'total_votes', CAST(coalesce(total_votes, 0) AS DOUBLE) FROM u
  UNION ALL SELECT rid, (SELECT k FROM n) + 1, 'word_count', CAST({words('review_body')} AS DOUBLE) FROM u)
SELECT a.name AS slot_a, b.name AS slot_b, a.pos AS pos_a, b.pos AS pos_b,
       CASE WHEN stddev_samp(a.x) > 0 AND stddev_samp(b.x) > 0
            THEN CASE WHEN a.pos = b.pos THEN 1.0 ELSE covar_samp(a.x, b.x) / (stddev_samp(a.x) * stddev_samp(b.x)) END
       END AS corr
FROM vals AS a JOIN vals AS b ON a.rid = b.rid
GROUP BY a.name, b.name, a.pos, b.pos
"""


FEATURE_SLOT_CORRELATIONS_SQL = _slot_corr_sql()


# Reviews and usable reviews per UTC landing day (the stream's batch result).
DAILY_LANDINGS_SQL = f"""
SELECT CAST(landed_at AS DATE) AS landing_day, count(*) AS reviews,
       count(*) FILTER (WHERE {USABLE}) AS usable_reviews
FROM product_reviews GROUP BY 1 ORDER BY 1
"""


# Per review year: usable reviews and those landing more than 30 days after their date.
LATE_REVIEWS_BY_YEAR_SQL = f"""
SELECT CAST(year(d) AS INTEGER) AS review_year, count(*) AS reviews,
       count(*) FILTER (WHERE date_diff('day', d, CAST(landed_at AS DATE)) > 30) AS late_reviews
FROM ({_DATED}) WHERE year(d) >= 2000 GROUP BY 1 ORDER BY 1
"""

HELPFULNESS_BY_RATING_SQL = f"""
WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, source_file DESC) AS n
  FROM product_reviews WHERE {USABLE})
SELECT star_rating,
  CASE upper(trim(verified_purchase)) WHEN 'Y' THEN true WHEN 'N' THEN false END AS verified,
  count(*) AS reviews, CAST(sum(helpful_votes) AS BIGINT) AS helpful_votes,
  CAST(sum(total_votes) AS BIGINT) AS total_votes, sum(helpful_votes) / sum(total_votes) AS helpful_share
FROM latest WHERE n = 1 AND total_votes >= 1 AND helpful_votes IS NOT NULL
GROUP BY 1, 2
"""

PRODUCT_RATING_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT *, {valid_date('review_date')} AS d FROM product_reviews WHERE {USABLE}
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY landed_at DESC, source_file DESC) = 1)
SELECT product_id, count(*) AS reviews, avg(star_rating) AS mean_rating,
       count(*) FILTER (WHERE star_rating >= 4) / count(*) AS positive_share,
       min(d) AS first_review_date, max(d) AS last_review_date
FROM latest GROUP BY product_id
"""
