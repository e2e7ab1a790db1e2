"""Storage zones and the shared working folder of a session.

The review data moves through zones under one root: ``landing`` (as
delivered), ``cleaned`` (usable rows with ASCII-only text), ``trusted``
(model features), ``models`` (saved pipelines), plus ``quarantine`` for
rejected landing lines and ``checkpoints`` for streaming progress. Every
location is passed in by the caller; nothing is read from globals.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Zones:
    """Zone locations under one root URI or folder."""

    root: str

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def landing(self) -> str:
        return self._join("landing")

    @property
    def cleaned(self) -> str:
        return self._join("cleaned")

    @property
    def trusted(self) -> str:
        return self._join("trusted")

    @property
    def models(self) -> str:
        return self._join("models")

    @property
    def quarantine(self) -> str:
        return self._join("quarantine")

    @property
    def checkpoints(self) -> str:
        return self._join("checkpoints")

    def cleaned_table(self, name: str) -> str:
        return self._join("cleaned", f"cleaned_{name}.parquet")

    def trusted_table(self, name: str) -> str:
        return self._join("trusted", f"trusted_{name}")

    def model(self, name: str) -> str:
        return self._join("models", name)


def _checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        found = spark.sparkContext.getCheckpointDir()
    except Exception:
        found = None
    if found:
        return found
    return spark.conf.get("spark.checkpoint.dir", None) or None


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder, named by ``spark.checkpoint.dir``.

    When the setting is unset and Spark runs in local mode (one machine), a
    fresh local folder is created and registered as the checkpoint folder.
    On a cluster the setting is required, since a machine-local folder would
    not be visible to the executors.
    """
    found = _checkpoint_dir(spark)
    if found:
        return found
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="stargaze-")
    spark.sparkContext.setCheckpointDir(folder)
    return _checkpoint_dir(spark) or folder


def session_workspace(spark: SparkSession, label: str = "run") -> Zones:
    """Zones under a new, uniquely named folder inside the shared folder."""
    root = "/".join([shared_folder(spark).rstrip("/"), "stargaze", f"{label}-{uuid.uuid4().hex[:12]}"])
    if "://" not in root or root.startswith("file:"):
        os.makedirs(root.removeprefix("file:"), exist_ok=True)
    return Zones(root)
