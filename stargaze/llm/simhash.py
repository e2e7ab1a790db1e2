"""Near-duplicate detection with SimHash and covering masks.

A text's fingerprint holds, for each of 64 bits, what most of its word
shingles' hashes say. Texts link when their fingerprints differ in few bits.
Candidates come from covering locality-sensitive hashing: each bit gets a
non-zero label of ``radius + 1`` binary digits, and table ``v`` keeps the bits
whose label has an odd inner product with ``v``. However two fingerprints
differ, in at most ``radius`` bits, some ``v`` is orthogonal to all those
bits' labels, so the pair shares a bucket in that table: none is missed.

Bucket mates are confirmed without comparing all pairs. Fingerprints within
two bits of each other share a neighbour one flip away, and at most 65
fingerprints surround any such point, so each point links its few members to
one of them.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.llm.batches import annotate
from stargaze.llm.components import connected_components
from stargaze.sources.storage import checkpointed
from stargaze.sources.tables import read_table

BITS = 64
HASH_SEED = 42
#: Shingles hashed at a time, so that a very long text needs little memory.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of ``text`` as a signed 64-bit integer; 0 without words.

    Words are separated by ASCII white space and A-Z are lower-cased. A text
    of fewer than ``shingle`` words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, total, BLOCK):
        block = words[at : at + BLOCK + width - 1]
        grams = map(b" ".join, zip(*(block[k:] for k in range(width)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total).view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text)."""

    start = lambda: lambda texts: [[fingerprint(text, shingle) for text in texts]]
    return annotate(docs, "fingerprint bigint", start, keep=["doc_id"])


def _signed(bits: int) -> int:
    return bits - (1 << BITS) if bits >> (BITS - 1) else bits


def covering_masks(radius: int) -> list[int]:
    """Masks such that any ``radius`` bits are all dropped by one of them."""
    labels = [1 + i % ((1 << (radius + 1)) - 1) for i in range(BITS)]
    return [
        sum(1 << i for i, label in enumerate(labels) if (label & v).bit_count() % 2)
        for v in range(1, 1 << (radius + 1))
    ]


def _literals(values: list[int]) -> Column:
    return F.array(*[F.lit(_signed(v)).cast("long") for v in values])


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Links between nodes whose fingerprints differ in 1 to ``max_bits`` bits.

    ``prints`` has one row (fingerprint, node) per distinct fingerprint. Not
    every such pair gets its own row, but each is connected by the links, and
    every link is such a pair. ``max_bits`` may be 0, 1 or 2.
    """
    if max_bits not in (0, 1, 2):
        raise ValueError("max_bits must be 0, 1 or 2")
    if max_bits == 0:
        return prints.select(F.col("node").alias("a"), F.col("node").alias("b")).where(F.lit(False))
    keys = prints.select("fingerprint", "node", F.explode(_literals(covering_masks(max_bits))).alias("mask")).withColumn(
        "kept", F.col("fingerprint").bitwiseAND(F.col("mask"))
    )
    crowded = keys.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1").select("mask", "kept")
    # Bits in which a fingerprint may differ from a bucket mate.
    candidates = (
        keys.join(crowded, ["mask", "kept"], "left_semi")
        .groupBy("fingerprint", "node")
        .agg(F.bit_or(F.bitwise_not("mask")).alias("free"))
    )
    flips = F.explode(_literals([0, *(1 << i for i in range(BITS))])).alias("flip")
    around = candidates.select("fingerprint", "node", "free", flips).where(
        F.col("flip").bitwiseAND(F.col("free")) == F.col("flip")
    )
    centre = F.min("node") if max_bits == 2 else F.min(F.when(F.col("flip") == 0, F.col("node")))
    return (
        around.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("point"))
        .agg(centre.alias("a"), F.collect_list("node").alias("members"))
        .where(F.size("members") > 1)
        .select("a", F.explode("members").alias("b"))
        .where("a <> b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links of at most
    ``max_bits`` differing bits. Texts without words (null, empty, blank) all
    have fingerprint 0 and so form one group. Rows with a null doc_id get the
    group of their fingerprint, null if no other row has one. Repeated rows
    are all returned.
    """
    prints = checkpointed(fingerprints(docs, shingle))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    members = connected_components(near_links(nodes.where("node IS NOT NULL"), max_bits))
    labels = nodes.join(members, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return prints.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document, with its fingerprint in hexadecimal."""
    groups = near_duplicates(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
