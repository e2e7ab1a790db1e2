"""Jobs about products and their reviewers over the landed review table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stargaze.operators import history, product_days, rating_levels, reviewers
from stargaze.plans.reports import landed_reviews
from stargaze.plans.sqlparts import USABLE, valid_date
from stargaze.sources.zones import session_workspace


def rating_history_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier ratings of every review's product and reviewer, as model features without leaks."""
    return history.rating_history(landed_reviews(spark, tables_dir))


def adjusted_product_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's level, freed from how generous its reviewers are."""
    return rating_levels.adjusted_ratings(landed_reviews(spark, tables_dir))


def product_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The day on which each product's rating level shifted most."""
    return product_days.rating_shifts(landed_reviews(spark, tables_dir))


def review_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product's strongest burst of reviews beside its other reviews."""
    return product_days.review_bursts(landed_reviews(spark, tables_dir))


def active_product_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Different reviewers per product and month, from monthly sketches kept in the trusted zone."""
    path = session_workspace(spark, "reviewers").trusted_table("monthly_reviewers")
    reviewers.monthly_reviewers(landed_reviews(spark, tables_dir)).write.parquet(path)
    return reviewers.active_reviewers(spark.read.parquet(path))


def _one_delivery(order: str) -> str:
    """Usable reviews, each with its first (ASC) or latest (DESC) delivery."""
    return f"""SELECT DISTINCT ON (review_id) review_id, product_id, customer_id, star_rating, landed_at, review_date
    FROM product_reviews WHERE {USABLE} ORDER BY review_id, landed_at {order}, source_file {order}"""


RATING_HISTORY_FEATURES_SQL = f"""
WITH r AS ({_one_delivery("ASC")})
SELECT review_id, landed_at,
  count(product_id) OVER p, avg(star_rating) FILTER (product_id IS NOT NULL) OVER p,
  count(customer_id) OVER c, avg(star_rating) FILTER (customer_id IS NOT NULL) OVER c
FROM r
WINDOW p AS (PARTITION BY product_id ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
  c AS (PARTITION BY customer_id ORDER BY landed_at RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
"""

_DATED = f"""r AS ({_one_delivery("DESC")}),
d AS (SELECT product_id, customer_id, star_rating AS stars, {valid_date("review_date")} AS day FROM r
  WHERE product_id IS NOT NULL AND {valid_date("review_date")} >= DATE '2000-01-01')"""

PRODUCT_RATING_SHIFTS_SQL = f"""
WITH {_DATED},
splits AS (
  SELECT x.product_id, x.day, count(*) FILTER (d.day < x.day) AS n1, count(*) FILTER (d.day >= x.day) AS n2,
    coalesce(sum(stars) FILTER (d.day < x.day), 0) AS s1, sum(stars) AS s
  FROM (SELECT DISTINCT product_id, day FROM d) x JOIN d USING (product_id) GROUP BY ALL),
rated AS (SELECT *, (((n1 + n2) * s1 - n1 * s) ** 2)::DOUBLE / (n1 * n2) / (n1 + n2) AS strength FROM splits WHERE n1 > 0)
SELECT DISTINCT ON (product_id) product_id, day, strength, n1, n2, s1 / n1, (s - s1) / n2
FROM rated WHERE strength > 0 ORDER BY product_id, strength DESC, day
"""

REVIEW_BURSTS_SQL = f"""
WITH {_DATED},
days AS (SELECT product_id, day, count(*) AS c FROM d GROUP BY ALL),
p AS (SELECT product_id, count(*) AS n, max(day) - min(day) + 1 AS length, sum(stars) AS s FROM d GROUP BY ALL),
spans AS (
  SELECT a.product_id, a.day AS first, b.day AS last, sum(x.c) AS c
  FROM days a JOIN days b ON a.product_id = b.product_id AND a.day <= b.day
  JOIN days x ON x.product_id = a.product_id AND x.day BETWEEN a.day AND b.day GROUP BY ALL),
best AS (
  SELECT DISTINCT ON (product_id) *, c * length - 2 * (last - first + 1) * n AS excess
  FROM spans JOIN p USING (product_id) WHERE c * length > 2 * (last - first + 1) * n
  ORDER BY product_id, excess DESC, first, last)
SELECT product_id, first, last, any_value(c), any_value(excess / length),
  count(DISTINCT customer_id) FILTER (day BETWEEN first AND last),
  avg(stars) FILTER (day BETWEEN first AND last), avg(stars) FILTER (day NOT BETWEEN first AND last)
FROM best JOIN d USING (product_id) GROUP BY product_id, first, last
"""

#: Exact numbers, which the sketches approach.
ACTIVE_PRODUCT_REVIEWERS_SQL = f"""
WITH d AS (SELECT DISTINCT product_id, customer_id, date_trunc('month', {valid_date("review_date")})::DATE AS month
  FROM product_reviews WHERE {USABLE} AND product_id IS NOT NULL AND customer_id IS NOT NULL
  AND {valid_date("review_date")} >= DATE '2000-01-01')
SELECT m.product_id, m.month, count(DISTINCT customer_id) FILTER (d.month = m.month),
  count(DISTINCT customer_id) FILTER (d.month > m.month - INTERVAL 12 MONTH), count(DISTINCT customer_id)
FROM (SELECT DISTINCT product_id, month FROM d) m JOIN d ON d.product_id = m.product_id AND d.month <= m.month GROUP BY ALL
"""
