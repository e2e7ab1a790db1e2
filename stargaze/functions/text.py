"""Text expressions: ASCII cleaning, word counts and tokens."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any code point above 127.
NON_ASCII = r"[^\x00-\x7F]"
# Runs of ASCII letters, digits and underscore.
WORD_RUN = r"[A-Za-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_non_ascii(c) -> Column:
    """Delete every character above code point 127.

    NULL and '' give NULL; text made only of such characters gives ''.
    """
    c = _col(c)
    return F.when(c != F.lit(""), F.regexp_replace(c, NON_ASCII, ""))


def word_count(c) -> Column:
    """Number of pieces when the text is split at every single space.

    Empty pieces count, so '' gives 1 and each extra space adds one; tabs and
    line breaks do not split. NULL gives NULL.
    """
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.split(c, " ", -1)))


def word_tokens(c) -> Column:
    """Lower-cased runs of ASCII word characters after deleting non-ASCII text.

    A NULL or empty body gives an empty list. Cleaning happens before
    lower-casing so that no non-ASCII letter can lower-case into ASCII.
    """
    clean = F.coalesce(strip_non_ascii(c), F.lit(""))
    return F.regexp_extract_all(F.lower(clean), F.lit(WORD_RUN), 0)
