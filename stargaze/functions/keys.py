"""Repeatable per-key hashing for samples, splits and folds.

A row's bucket is the first 8 hexadecimal digits of the MD5 digest of
``salt + ':' + seed + ':' + key``, read as an unsigned 32-bit integer. It
depends only on the key, so membership does not change with partitioning,
row order or the number of executors, and copies of a review share it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_RANGE = 2**32


def key_bucket(key, salt: str, seed: int = 42) -> Column:
    """Unsigned 32-bit bucket of a key for one salt and seed."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{salt}:{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def key_fraction(key, salt: str, seed: int = 42) -> Column:
    """The bucket scaled to [0, 1)."""
    return key_bucket(key, salt, seed) / F.lit(float(BUCKET_RANGE))
