"""Preparing a text corpus for language-model training, stage by stage.

``STAGES`` lists the stages in order. Each takes (spark, docs, sf_dir), works
on all rows that its predecessor kept, and returns the columns of
``documents``; the last adds the shard. ``run`` applies them to the documents
of a folder and writes each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.llm import decontamination, language, mixing, sharding, simhash
from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2


def _beside(docs: DataFrame, operator, added: list[str], condition) -> DataFrame:
    """Rows of ``docs`` for which ``condition`` holds on the columns that ``operator`` adds.

    Columns of ``docs`` that share a name with an added one keep their values.
    """
    aside = {name: f"__own_{name}" for name in docs.columns if name in added}
    kept = operator(docs.withColumnsRenamed(aside)).where(condition)
    return kept.select(*[F.col(f"`{aside.get(name, name)}`").alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told.

    Texts without a letter, null and empty ones too, go. A short text may look
    unlike every language and still be clean, so low scores alone reject none.
    Where no document has a known language, all texts with a letter stay.
    """
    profiles = language.learn_profiles(docs.where(F.col("lang") != language.UNKNOWN))
    if not profiles.languages:
        return docs.where(language.has_letter())
    return _beside(
        docs,
        lambda rows: language.identify(rows, profiles),
        ["lang_pred", "score"],
        F.col("lang_pred") != language.UNKNOWN,
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group.

    Repeated rows count as one document. Rows without a doc_id cannot be
    matched to a group and all stay.
    """
    groups = simhash.near_duplicates(docs.select("doc_id", "text"), SHINGLE_WORDS, MAX_BITS)
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(stored(first, "distinct-documents"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in which no run of words from the benchmark occurs."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return _beside(
        docs,
        lambda rows: decontamination.find_leaks(rows, benchmark),
        ["n_words", "leaks", "leaked_items"],
        F.size("leaks") == 0,
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    added = ["size", "source_size", "target", "copies"]
    repeated = lambda rows: mixing.mix(rows).withColumn("copies", F.explode(F.sequence(F.lit(0), F.col("copies"))))
    return _beside(docs, repeated, added, F.col("copies") > 0)


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document with the shard that holds it; copies share one."""
    return sharding.assign_shards(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The documents of ``sf_dir`` after all stages, with their shards."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
