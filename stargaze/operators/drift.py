"""How unlike each landing file is to everything landed before it.

Comparing every file with all earlier ones value by value would grow with the
square of their number. Files are numbered instead, and counts of values are
kept for blocks of 1, 2, 4... files: all files before a given one are a few
such blocks, at most one of each size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargaze.functions.text import word_count
from stargaze.operators.ranking import running_totals
from stargaze.sources.storage import stored

#: A file's own values, beside blocks of 2^0, 2^1, ... files.
OWN = -1


def review_measures() -> dict[str, Column]:
    """The numbers that deliveries are compared by."""
    votes = ("star_rating", "helpful_votes", "total_votes")
    return {**{c: F.col(c) for c in votes}, "word_count": word_count("review_body")}


def landing_drift(df: DataFrame, measures: dict[str, Column] | None = None) -> DataFrame:
    """Per landing file but the first, and measure: greatest distance between the shares up to any value.

    ``drift`` compares the file's values with those of all files landed
    earlier (by their earliest landed_at, ties by source_file): 0 for the same
    distribution, 1 for values that don't overlap, null where either side has
    none. Exact.
    """
    measures = measures or review_measures()
    entries = F.array(*[F.struct(F.lit(m).alias("measure"), c.cast("double").alias("value")) for m, c in measures.items()])
    counts = (
        df.select("source_file", "landed_at", F.inline(entries)).groupBy("source_file", "measure", "value")
        .agg(F.count("value").alias("n"), F.min("landed_at").alias("landed_at"))
    )
    counts = stored(counts, "value-counts")
    # One row per landing file.
    order = Window.orderBy("landed_at", "source_file")
    files = counts.groupBy("source_file").agg(F.min("landed_at").alias("landed_at"))
    files = stored(files.select("source_file", (F.row_number().over(order) - 1).alias("at")), "file-order")
    sizes = F.sequence(F.lit(0), F.lit(max(files.count() - 1, 0).bit_length()))
    numbered = counts.where("value IS NOT NULL").join(files, "source_file").select("at", "measure", "value", "n")

    # Only every other block of a size ever ends where a larger one begins.
    block = lambda size: F.call_function("shiftright", F.col("at"), size)
    held = F.filter(F.transform(sizes, lambda k: F.struct(k.alias("size"), block(k).alias("block"))), lambda b: b["block"] % 2 == 0)
    needed = F.filter(F.transform(sizes, lambda k: F.struct(k.alias("size"), (block(k) - 1).alias("block"))), lambda b: b["block"] % 2 == 0)
    own = F.array(F.struct(F.lit(OWN).alias("size"), F.col("at").alias("block")))
    parts = ["measure", "size", "block"]
    given = numbered.select("measure", "value", "n", F.inline(F.concat(own, held)))
    asked = numbered.select("at", "measure", "value", F.inline(F.concat(own, needed)))
    sums = given.unionByName(asked.drop("at").withColumn("n", F.lit(0).cast("long"))).groupBy(*parts, "value").agg(F.sum("n").alias("n"))
    ranked = running_totals(sums, parts, "value", ["n"])

    # Shares differ most at a value of the file, or just below one.
    is_own = F.col("size") == OWN
    at_value = asked.join(ranked, [*parts, "value"]).groupBy("at", "measure", "value").agg(
        *[F.sum(F.when(side, amount)).alias(f"{name}_{upto}")
          for name, side in (("own", is_own), ("earlier", ~is_own))
          for upto, amount in (("below", F.col("n_before")), ("upto", F.col("n_before") + F.col("n")))]
    )
    totals = numbered.groupBy("at", "measure").agg(F.sum("n").alias("file_values"))
    every = files.select("*", F.explode(F.array(*map(F.lit, measures))).alias("measure"))
    before = Window.partitionBy("measure").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    totals = every.join(totals, ["at", "measure"], "left").withColumn("file_values", F.coalesce("file_values", F.lit(0)))
    totals = stored(totals.withColumn("earlier_values", F.sum("file_values").over(before)).where("at > 0"), "file-totals")
    gap = lambda upto: F.abs(F.col(f"own_{upto}") / F.col("file_values") - F.col(f"earlier_{upto}") / F.col("earlier_values"))
    compared = at_value.join(totals.where("earlier_values > 0"), ["at", "measure"])
    drift = compared.groupBy("at", "measure").agg(F.max(F.greatest(gap("below"), gap("upto"))).alias("drift"))
    return totals.join(drift, ["at", "measure"], "left").select("source_file", "measure", "file_values", "earlier_values", "drift")
