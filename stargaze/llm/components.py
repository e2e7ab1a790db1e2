"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stargaze.sources.storage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node on a link; component is its smallest node.

    ``links`` has two columns of node ids. Alternates between two steps until
    nothing changes: each node hands its larger neighbours, then its smaller
    ones, to the smallest node it knows. Every step keeps components intact,
    never adds links, and the number of steps grows with the logarithm of the
    graph. Self-links and null ends are ignored.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns[:2])
    edges = checkpointed(
        links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
        edges = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = edges.groupBy("u").agg(F.min("v").alias("low"))
        edges = checkpointed(
            edges.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
            .union(lowest)
            .distinct()
        )
