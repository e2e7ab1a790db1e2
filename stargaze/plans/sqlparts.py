"""SQL fragments (DuckDB dialect) shared by the expected-result queries of the jobs.

The expected-result queries state each job's result in plain SQL over the same
tables, registered as views under their table names; the tests run them
in DuckDB and compare with the Spark jobs.
"""

USABLE = "star_rating IS NOT NULL AND review_body IS NOT NULL"


def valid_date(expr: str) -> str:
    """The date when the text is exactly yyyy-MM-dd and a real date, else NULL."""
    return (
        f"CASE WHEN length({expr}) = 10 AND regexp_matches({expr}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"
    )


def clean(expr: str) -> str:
    """Text with code points above 127 deleted; NULL and '' give NULL."""
    return f"CASE WHEN {expr} <> '' THEN regexp_replace({expr}, '[^\\x00-\\x7F]', '', 'g') END"


def words(expr: str) -> str:
    """Pieces of the text split at single spaces."""
    return f"CAST(len(string_split({expr}, ' ')) AS INTEGER)"


def bucket(salt: str, key: str = "review_id", seed: int = 42) -> str:
    """Unsigned 32-bit MD5 bucket of a key."""
    return f"CAST(concat('0x', substr(md5(concat('{salt}:{seed}:', {key})), 1, 8)) AS BIGINT)"
