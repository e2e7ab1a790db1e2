"""Column expressions shared by the jobs; all are built-in Spark SQL."""

from stargaze.functions.columns import binary_label, is_missing, to_double, strict_integer
from stargaze.functions.dates import calendar_columns, parse_review_date
from stargaze.functions.keys import key_bucket, key_fraction
from stargaze.functions.text import strip_non_ascii, word_count

__all__ = [
    "binary_label",
    "calendar_columns",
    "is_missing",
    "key_bucket",
    "key_fraction",
    "parse_review_date",
    "strict_integer",
    "strip_non_ascii",
    "to_double",
    "word_count",
]
