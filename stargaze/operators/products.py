"""What reviewers think of each product."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.columns import binary_label
from stargaze.functions.dates import parse_review_date
from stargaze.operators.cleaning import drop_missing
from stargaze.operators.ingest import latest_deliveries


def rating_summary(df: DataFrame) -> DataFrame:
    """Per product: reviews, mean rating, share of positive ones, first and last review date.

    Each review counts once, as last delivered. Reviews without a product form
    a group of their own; invalid dates are ignored. Review texts are not read
    beyond the test for null, and products are folded in every task.
    """
    columns = ["review_id", "product_id", "star_rating", "review_date", "landed_at", "source_file"]
    date = parse_review_date("review_date")
    return latest_deliveries(drop_missing(df).select(*columns)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("star_rating").alias("mean_rating"),
        F.avg(binary_label()).alias("positive_share"),
        F.min(date).alias("first_review_date"),
        F.max(date).alias("last_review_date"),
    )
