"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target size. Every document first gets the whole copies
that are certain; the rest of the target is a fixed-size sample of the
source's documents, ranked by random odds divided by inclusion odds and taken
in that order until the size is reached. Random numbers are hashes of the
document's key, so a rerun takes the same documents.

The order is never sorted. Counts of words in 1,024 slices of the ranking
show in which slice the target is reached, and looking twice more into that
slice alone fixes the cut to a billionth of the ranking. Sources thus need no
task of their own, however large they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
SLICES = 1024
ROUNDS = 3


def text_size(text: str = "text") -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with ``target``, sharing the total size by weight.

    Sources take the weights in turn, in code point order with null last. No
    target exceeds ``max_copies`` times its source; what is cut off is shared
    by weight among the others, until none is above. Works on one row per
    source.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1)
    # Sources reach their limits in the order of limit over weight.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    after = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("limit", max_copies * F.col("source_size"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("level", level)
        # The first source that stays under its limit sets the level for all that follow.
        .withColumn("level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select(
            "source", "source_size",
            F.least(F.col("limit").cast("double"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit").cast("double"))).alias("target"),
        )
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_copies: int = MAX_COPIES,
    key: str = "doc_id",
    preference: Column | None = None,
    seed: int = 8,
) -> DataFrame:
    """``docs`` (with columns source and text) and how often the mix takes each row.

    Adds ``size`` (words), ``source_size``, ``target`` and ``copies``.
    ``preference`` (positive, may use ``size``; 1 by default) raises a
    document's inclusion odds within its source. Rows with equal keys in a
    source are taken together, as are rows without a key that agree in every
    column; a null source is a source of its own. No row is taken more than
    ``max_copies`` times. Texts without words count nothing and are taken as
    their place in the ranking says.
    """
    added = ["size", "source_size", "target", "copies"]
    docs = docs.drop(*added)
    preference = F.lit(1.0) if preference is None else preference
    anonymous = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in docs.columns])
    drawn = F.when(F.col(key).isNull(), anonymous).otherwise(F.xxhash64(F.lit(seed), F.col(key)))
    draw = (F.pmod("__key", F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    sized = docs.withColumns({"size": text_size(), "__key": drawn}).withColumns({"__preference": preference, "__draw": draw})
    narrow = stored(sized.select("source", "__key", "size", "__preference", "__draw"), "mix-sizes")

    totals = narrow.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * F.col("__preference")).alias("preferred")
    )
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plans = (
        source_targets(totals.select("source", "source_size"), weights, max_copies)
        .withColumnRenamed("source", "s").join(totals.select("source", "preferred"), F.col("s").eqNullSafe(F.col("source")))
        .select(
            "source", "source_size", "target", F.floor(rate).alias("certain"),
            (F.col("target") - F.floor(rate) * F.col("source_size")).alias("rest"), "preferred",
        )
    )
    # Plans are written as tables, so their size tells the planner whether to broadcast them.
    plans = plans.withColumns({"low": F.lit(0.0), "width": F.lit(1.0), "taken": F.lit(0).cast("long")})
    plans = stored(plans, "mix-plans")
    for _ in range(ROUNDS):
        plans = stored(_narrowed(narrow, plans), "mix-plans")

    # The document that best fills what is left of the target, if any does.
    gap = F.col("rest") - F.col("taken")
    after = _with_plans(narrow, plans).where((_place() >= F.col("low")) & (F.col("size") > 0) & (F.col("size") < 2 * gap))
    # Rows with equal keys are taken together, so what counts is their size in all.
    after = after.groupBy("source", "__key").agg(F.sum("size").alias("size"), F.first(gap).alias("gap")).where("size < 2 * gap")
    fits = after.groupBy("source").agg(F.min_by("__key", F.struct(F.abs(F.col("size") - F.col("gap")), "__key")).alias("filler"))
    plans = stored(
        plans.withColumnRenamed("source", "s")
        .join(fits, F.col("s").eqNullSafe(F.col("source")), "left")
        .drop("source").withColumnRenamed("s", "source"),
        "mix-plans",
    )
    taken = (_place() < F.col("low")) | F.coalesce(F.col("filler") == F.col("__key"), F.lit(False))
    copies = F.least(F.col("certain") + F.when(taken, 1).otherwise(0), F.lit(max_copies)).cast("long")
    return _with_plans(sized, plans).select(*[f"`{c}`" for c in docs.columns], "size", "source_size", "target", copies.alias("copies"))


def _place() -> Column:
    """Place of a document in its source's ranking, from 0 to 1."""
    chance = F.when(F.col("preferred") > 0, F.col("rest") * F.col("__preference") / F.col("preferred")).otherwise(0.5)
    chance = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    odds = F.col("__draw") / (1 - F.col("__draw")) / (chance / (1 - chance))
    return odds / (1 + odds)


def _with_plans(docs: DataFrame, plans: DataFrame) -> DataFrame:
    """Rows with the plan of their source, of which there is one row each."""
    plans = plans.withColumnsRenamed({"source": "__source", "source_size": "source_size"})
    return docs.join(plans, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")


def _narrowed(narrow: DataFrame, plans: DataFrame) -> DataFrame:
    """Plans whose cut lies in a slice 1,024 times narrower."""
    at = F.floor((_place() - F.col("low")) / F.col("width") * SLICES)
    slices = (
        _with_plans(narrow, plans).withColumn("slice", at).where((F.col("slice") >= 0) & (F.col("slice") < SLICES))
        .groupBy("source", "slice").agg(F.sum("size").alias("words"))
    )
    upto = Window.partitionBy("source").orderBy("slice")
    reached = (
        slices.withColumn("upto", F.sum("words").over(upto)).withColumnRenamed("source", "s")
        .join(plans.select("source", F.col("rest").alias("r"), F.col("taken").alias("t")), F.col("s").eqNullSafe(F.col("source")))
        .groupBy("source")
        .agg(
            F.min(F.when(F.col("t") + F.col("upto") > F.col("r"), F.col("slice"))).alias("cut"),
            F.max(F.when(F.col("t") + F.col("upto") <= F.col("r"), F.col("upto"))).alias("more"),
        )
        .withColumnRenamed("source", "s")
    )
    cut = F.coalesce("cut", F.lit(SLICES - 1))
    return (
        plans.join(reached, F.col("source").eqNullSafe(F.col("s")), "left")
        .withColumns({
            "low": F.col("low") + F.col("width") * cut / SLICES,
            "width": F.col("width") / SLICES,
            "taken": F.col("taken") + F.coalesce("more", F.lit(0)),
        })
        .select(*plans.columns)
    )


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target.

    Longer documents are preferred: the odds of one grow with the logarithm of
    its number of words.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mix(documents, preference=F.log(F.col("size") + 2))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
