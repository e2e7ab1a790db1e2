"""Column names and schemas of the review tables."""

from pyspark.sql import types as T

# The 15 fields of a landing file, in file order.
LANDING_FIELDS = [
    "marketplace",
    "customer_id",
    "review_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
]

# Types of the landing fields; the rest are strings.
LANDING_TYPES = {
    "customer_id": "bigint",
    "product_parent": "bigint",
    "star_rating": "int",
    "helpful_votes": "int",
    "total_votes": "int",
}

# The landed review table: the landing fields plus delivery provenance.
REVIEW_COLUMNS = [
    "review_id",
    "marketplace",
    "customer_id",
    "product_id",
    "product_parent",
    "product_title",
    "product_category",
    "star_rating",
    "helpful_votes",
    "total_votes",
    "vine",
    "verified_purchase",
    "review_headline",
    "review_body",
    "review_date",
    "source_file",
    "landed_at",
]

# Columns a review must have to be usable for reporting and modelling.
REQUIRED_COLUMNS = ["star_rating", "review_body"]

# Categorical model inputs, in feature order.
CATEGORY_COLUMNS = ["product_category", "vine", "verified_purchase"]

# Integer columns of the landed review table.
INTEGER_COLUMNS = ["customer_id", "product_parent", "star_rating", "helpful_votes", "total_votes"]

_SPARK_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}


def landing_schema() -> T.StructType:
    """Explicit schema of a landing file, so reads never infer types."""
    return T.StructType(
        [T.StructField(name, _SPARK_TYPES[LANDING_TYPES.get(name, "string")], True) for name in LANDING_FIELDS]
    )


def review_schema() -> T.StructType:
    """Schema of the landed review table (landing fields plus provenance)."""
    fields = {f.name: f for f in landing_schema().fields}
    fields["source_file"] = T.StructField("source_file", T.StringType(), False)
    fields["landed_at"] = T.StructField("landed_at", T.TimestampType(), False)
    return T.StructType([fields[name] for name in REVIEW_COLUMNS])
