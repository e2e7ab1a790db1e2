"""Placing documents on shards through a permutation-filled lookup table.

Each shard prefers the slots of a prime-sized table in an order of its own.
Shards take turns claiming their best free slot until the table is full, so
all hold nearly the same number of slots, and adding or removing a shard
moves few of them. A document's key is hashed to a slot; a broadcast of the
table, whose size is fixed, gives its shard in constant time without moving
the document.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.sources.tables import read_table

#: Prime, and over a hundred times the usual number of shards.
SLOTS = 65_537
SHARDS = 64


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """Index of the shard that owns each slot. ``slots`` must be prime."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard and no more than slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, math.isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be prime, not {slots}")
    place, step = [], []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        place.append(int.from_bytes(digest[:8], "big") % slots)
        step.append(int.from_bytes(digest[8:16], "big") % (slots - 1) + 1)
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[place[shard]] >= 0:
            place[shard] = (place[shard] + step[shard]) % slots
        table[place[shard]] = shard
    return table


def assign_shards(
    docs: DataFrame, shards: Sequence[str] | int = SHARDS, key: str = "doc_id", slots: int = SLOTS
) -> DataFrame:
    """``docs`` with ``shard``, the name of the shard that holds the row.

    Rows with equal keys share a shard. Rows with a null key are spread by
    all their columns. A column named ``shard`` is replaced.
    """
    names = [f"shard-{k:05d}" for k in range(shards)] if isinstance(shards, int) else list(shards)
    slot = "__slot"
    owners = F.split(F.lit(",".join(map(str, lookup_table(names, slots)))), ",")
    named = F.element_at(F.array(*map(F.lit, names)), F.col("owner").cast("int") + 1)
    table = docs.sparkSession.range(1).select(F.posexplode(owners).alias(slot, "owner")).select(slot, named.alias("shard"))
    docs = docs.drop("shard")
    hashed = F.when(F.col(key).isNull(), F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])).otherwise(F.xxhash64(key))
    placed = docs.withColumn(slot, F.pmod(hashed, F.lit(slots)).cast("int"))
    return placed.join(F.broadcast(table), slot).drop(slot)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the shard that holds it."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
