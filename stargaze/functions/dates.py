"""Review-date parsing and calendar columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_review_date(c) -> Column:
    """The date when the text is exactly yyyy-MM-dd and a real calendar date.

    Anything else (other layouts, surrounding spaces, impossible days) is NULL.
    The length test plus an anchored prefix match makes the layout exact.
    """
    c = F.col(c) if isinstance(c, str) else c
    exact = (F.length(c) == 10) & c.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}")
    return F.when(exact, F.try_to_date(c, "yyyy-MM-dd"))


def valid_review_date(c) -> Column:
    """True when ``parse_review_date`` gives a date."""
    return parse_review_date(c).isNotNull()


def utc_day(instant) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86400).cast("int"))


def calendar_columns(date_col: str = "review_date") -> dict[str, Column]:
    """Calendar columns derived from a review-date text column.

    Returns expressions for review_date_parsed, review_year, review_month,
    review_yearmonth ('2015-08'), review_dayofweek ('Sat') and
    review_weekend (1.0 on Saturday and Sunday, else 0.0, also for NULL).
    """
    d = parse_review_date(date_col)
    return {
        "review_date_parsed": d,
        "review_year": F.year(d),
        "review_month": F.month(d),
        "review_yearmonth": F.date_format(d, "yyyy-MM"),
        "review_dayofweek": F.date_format(d, "E"),
        "review_weekend": F.when(F.dayofweek(d).isin(1, 7), F.lit(1.0)).otherwise(F.lit(0.0)),
    }
