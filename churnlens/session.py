"""Session-level helpers: where jobs keep durable intermediate data.

Jobs that save models, write tables or cut lineage need a folder that every
executor can reach. On a cluster that is the shared folder named by
``spark.checkpoint.dir``, or set with ``SparkContext.setCheckpointDir``; this
module reads it from the session and never makes up a folder of its own.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(_CHECKPOINT_KEY, None)
    if value:
        return value
    value = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    return value or None


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared folder; raises when the session names none."""
    current = spark.sparkContext.getCheckpointDir()
    root = _configured_dir(spark) or current
    if root is None:
        raise RuntimeError(
            "no shared folder: start the session with spark.checkpoint.dir set, or call "
            "spark.sparkContext.setCheckpointDir, with a folder that every executor can reach"
        )
    if current is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, e.g. ``shared_path(spark, "models", "gbt")``."""
    return os.path.join(checkpoint_root(spark), "churnlens", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return shared_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and return it.

    Reliable checkpoints survive the loss of executors, unlike cached or
    locally checkpointed data.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
