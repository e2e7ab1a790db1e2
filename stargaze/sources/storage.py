"""Intermediate results in the cluster's shared folder.

Both helpers cut the lineage, so a lost executor costs a re-read instead of
a recomputation, and both write only below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stargaze.sources.zones import shared_folder


def new_location(spark: SparkSession, label: str) -> str:
    """An unused path below the shared folder."""
    return f"{shared_folder(spark).rstrip('/')}/stargaze/{label}-{uuid.uuid4().hex[:12]}"


def checkpointed(frame: DataFrame) -> DataFrame:
    """``frame`` computed once and read from the checkpoint folder from then on."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stored(frame: DataFrame, label: str) -> DataFrame:
    """``frame`` written as Parquet and read back.

    Unlike a checkpoint the result has a known size, from which the planner
    decides whether a later join may broadcast it.
    """
    path = new_location(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def spread(scanned: DataFrame) -> DataFrame:
    """Rows of a scan over at least as many tasks as there are cores.

    For work that costs more than moving its input. Large tables are read by
    enough tasks as they are and don't move.
    """
    cores = scanned.sparkSession.sparkContext.defaultParallelism
    return scanned if scanned.rdd.getNumPartitions() >= cores else scanned.repartition(cores)
