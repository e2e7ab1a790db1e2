"""Where the classifier errs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.functions.text import strip_non_ascii
from stargaze.operators.cleaning import drop_missing
from stargaze.operators.ingest import first_deliveries
from stargaze.schema import CATEGORY_COLUMNS
from stargaze.sources.storage import stored

SCORES = ["candidate_id", "review_id", "label", "raw_margin", "probability", "prediction"]


def misclassified(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Test rows whose prediction differs from their label, beside the review.

    A review is shown as first delivered, since its label comes from there;
    scored rows without a usable review have null columns. Only reviews that
    some candidate got wrong are looked at, so the other texts are not moved.
    """
    wrong = scored.where((F.col("split") == "test") & (F.col("prediction") != F.col("label"))).select(*SCORES)
    ids = stored(wrong.select("review_id").distinct(), "misclassified")
    columns = ["review_id", *CATEGORY_COLUMNS, "review_body", "landed_at", "source_file"]
    shown = first_deliveries(drop_missing(reviews).select(*columns).join(ids, "review_id", "left_semi"))
    shown = shown.select("review_id", *CATEGORY_COLUMNS, strip_non_ascii("review_body").alias("clean_review_body"))
    return wrong.join(shown, "review_id", "left").select(*SCORES, *CATEGORY_COLUMNS, "clean_review_body")
